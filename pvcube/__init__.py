"""pvcube: weather-forecast and solar-generation data preparation on Spark.

The package turns landed numerical weather prediction (NWP) files and
half-hourly solar generation readings into clean, queryable tables and
training samples.  Every job is a composition of Spark DataFrame operators:

* ``pvcube.sources``   - reading the landed tables, the archive and file stores
* ``pvcube.functions`` - column expressions (time parsing, solar geometry, projections)
* ``pvcube.operators`` - DataFrame -> DataFrame building blocks
* ``pvcube.plans``     - whole jobs of ``(spark, folder)`` that read tables and run operators
* ``pvcube.streaming`` - incremental (Structured Streaming) versions of the archive and latest-reading jobs
"""

from pvcube.session import build_session, scratch_folder

__all__ = ["build_session", "scratch_folder"]
