"""The coordinate grid that readings are requested on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """Inclusive grid: latitudes lat_start..lat_stop, longitudes
    lon_start..lon_stop, both by ``step`` degrees. The default is the
    0.25 degree grid over Vietnam: 63 x 35 = 2,205 cells."""

    lat_start: float = 8.0
    lat_stop: float = 23.5
    lon_start: float = 102.0
    lon_stop: float = 110.5
    step: float = 0.25

    @property
    def n_lat(self) -> int:
        return int(round((self.lat_stop - self.lat_start) / self.step)) + 1

    @property
    def n_lon(self) -> int:
        return int(round((self.lon_stop - self.lon_start) / self.step)) + 1

    def latitudes(self) -> list[float]:
        return [self.lat_start + i * self.step for i in range(self.n_lat)]

    def longitudes(self) -> list[float]:
        return [self.lon_start + i * self.step for i in range(self.n_lon)]

    def lat_of(self, index) -> F.Column:
        return F.lit(self.lat_start) + index.cast("double") * F.lit(self.step)

    def lon_of(self, index) -> F.Column:
        return F.lit(self.lon_start) + index.cast("double") * F.lit(self.step)


def coordinate_grid(spark: SparkSession, grid: GridSpec | None = None) -> DataFrame:
    """One row (lat, lon) per grid cell, generated in parallel by
    ``spark.range``: a cell's coordinates are computed from its index."""
    grid = grid or GridSpec()
    cells = spark.range(grid.n_lat * grid.n_lon)
    return cells.select(
        grid.lat_of(F.floor(F.col("id") / grid.n_lon)).alias("lat"),
        grid.lon_of(F.pmod(F.col("id"), F.lit(grid.n_lon))).alias("lon"),
    )


def on_grid(grid: GridSpec, lat: str = "lat", lon: str = "lon") -> F.Column:
    """True where (lat, lon) is exactly a grid point."""
    return F.col(lat).isin(grid.latitudes()) & F.col(lon).isin(grid.longitudes())
