"""Comparing the two weather models where generation is forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes
from pvcube.operators import geo
from pvcube.operators.cells import forecast_cells
from pvcube.operators.cube import cube_cells
from pvcube.operators.joins import broadcast_bounded
from pvcube.session import saved
from pvcube.settings import GFS_CHANNELS
from pvcube.sources.tables import read_table

CELL = ["init_time", "step_minutes", "latitude", "longitude"]
#: Each quantity's channels in the global and in the regional model; several are summed.
QUANTITIES = {
    "shortwave": (["dswrf"], ["ASWDIR_S", "ASWDIFD_S"]),
    "temperature": (["t"], ["T_2M"]),
    "cloud": (["tcc"], ["CLCT"]),
    "humidity": (["r"], ["RELHUM_2M"]),
    "wind_east": (["u10"], ["U_10M"]),
    "wind_north": (["v10"], ["V_10M"]),
}


def quantity_values(cells: DataFrame, channels: dict[str, list[str]]) -> DataFrame:
    """A column for each quantity at every grid point, run and lead time; a sum needs all of its parts."""
    def summed(parts: list[str]) -> Column:
        own = F.when(F.col("channel").isin(*parts), F.col("value"))
        return F.when(F.count(own) == len(parts), F.sum(own))

    return cells.groupBy(*CELL).agg(*[summed(parts).alias(q) for q, parts in channels.items()])


def provider_values(grid: DataFrame, landed: DataFrame, locations: DataFrame, provider: str, channels: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """The grid point of ``provider`` nearest each supply point, and the quantities at these grid points for every run and lead time."""
    own = grid.where(F.col("provider") == provider)
    near = saved(geo.site_cells(own, locations, provider).select(
        "gsp_id", F.col("grid_latitude").alias("latitude"), F.col("grid_longitude").alias("longitude")).distinct(), "nearest-cells")
    wanted = own.where(F.col("channel").isin(*[c for parts in channels.values() for c in parts]))
    cells = forecast_cells(wanted, landed, points=near.select(F.lit(provider).alias("provider"), "latitude", "longitude"),
                           points_bound=near.count(), by=CELL)
    return near, quantity_values(cells, channels)


def compare_providers(spark: SparkSession, folder: str) -> DataFrame:
    """How far the global and the regional model disagree at the supply points, per quantity and lead time.

    A pair is a supply point, run and lead time for which both models have a value.
    Supply points that share both grid points are compared once and counted each.
    """
    grid, landed, locations = (read_table(spark, folder, t) for t in ("grid_fields", "landed_files", "gsp_locations"))
    near, ours = provider_values(grid, landed, locations, "gfs", {q: parts[0] for q, parts in QUANTITIES.items()})
    other_near, theirs = provider_values(grid, landed, locations, "icon_eu", {q: parts[1] for q, parts in QUANTITIES.items()})
    places = {"latitude": "other_latitude", "longitude": "other_longitude"}
    points = saved(near.join(other_near.withColumnsRenamed(places), "gsp_id").groupBy(*places, *places.values()).agg(
        F.count(F.lit(1)).alias("sites")), "point-pairs")
    theirs = theirs.withColumnsRenamed({**places, **{q: f"other_{q}" for q in QUANTITIES}})
    pairs = ours.join(broadcast_bounded(points, points.count()), list(places)).join(theirs, ["init_time", "step_minutes", *places.values()])
    each = F.array(*[F.struct(F.lit(q).alias("quantity"), (F.col(q) - F.col(f"other_{q}")).alias("difference")) for q in QUANTITIES])
    found = pairs.select("step_minutes", "sites", F.inline(each)).where("difference is not null")
    n, difference = F.sum("sites"), F.col("difference")
    return found.groupBy("quantity", "step_minutes").agg(
        n.alias("n"), (F.sum(difference * F.col("sites")) / n).alias("mean_difference"),
        (F.sum(F.abs(difference) * F.col("sites")) / n).alias("mean_abs_difference"))


def weather_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """How the weather forecast worsens with lead time: older runs against the newest for the same time and place.

    The runs that reach one valid time are few, so they are compared within a
    group for each channel, cell and time, in which the newest value is the truth.
    """
    cells = cube_cells(read_table(spark, folder, "uk_cube")).withColumn("time", add_minutes("init_time", "step_minutes"))
    values = cells.unpivot(["init_time", "step_minutes", "latitude", "longitude", "time"], list(GFS_CHANNELS), "channel", "value").where("value is not null")
    runs = values.groupBy("channel", "latitude", "longitude", "time").agg(
        F.sort_array(F.collect_list(F.struct("init_time", "step_minutes", "value")), asc=False).alias("runs")).where(F.size("runs") > 1)
    older = runs.select("channel", F.get("runs", F.lit(0))["value"].alias("truth"), F.explode(F.slice("runs", F.lit(2), F.size("runs") - 1)).alias("run"))
    error = F.col("run.value") - F.col("truth")
    return older.groupBy("channel", F.col("run.step_minutes").alias("step_minutes")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
