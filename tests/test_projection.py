"""The equal-area projection against its published example, and grids with and without attributes."""

from __future__ import annotations

from pyspark.sql import functions as F

from pvcube.functions.projection import EqualArea

CLARKE = 6378206.4, 6356583.8


def test_published_example(spark):
    """Snyder (1987), p. 333: centre 40 N, 100 W on the Clarke 1866 ellipsoid; 30 N, 110 W."""
    one, projection = spark.range(1), EqualArea.of(40, -100, *CLARKE)
    x, y = one.select(*projection.forward(F.lit(30.0), F.lit(-110.0))).first()
    assert abs(x + 965932.1) < 0.2 and abs(y + 1056814.9) < 0.2
    latitude, longitude = one.select(*projection.inverse(F.lit(-965932.1), F.lit(-1056814.9))).first()
    assert abs(latitude - 30) < 1e-5 and abs(longitude + 110) < 1e-5
