"""Ellipsoidal Lambert azimuthal equal-area projection as column expressions.

Formulas from Snyder (1987), *Map Projections: A Working Manual*, pp. 187-190,
with the authalic-latitude series for the inverse; x and y in metres.  The
centre and the ellipsoid may be numbers or columns, so that every row can have
a projection of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Centre (degrees) and semi-axes (metres) of a grid whose files do not state them.
DEFAULT_PROJECTION = {
    "latitude_of_projection_origin": 52.0,
    "longitude_of_projection_origin": -2.0,
    "semi_major_axis": 6378137.0,
    "semi_minor_axis": 6356752.314245,
}


def _authalic(e: Column, phi: Column) -> Column:
    """Snyder's q, which grows with latitude as the area below it does."""
    s = F.sin(phi)
    return (1 - e * e) * (s / (1 - e * e * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))


@dataclass
class EqualArea:
    """A projection's centre and the constants that follow from it and the ellipsoid."""

    lat0: Column
    lon0: Column
    e: Column
    qp: Column
    rq: Column
    beta1: Column
    d: Column

    @classmethod
    def of(cls, latitude: Column | float, longitude: Column | float, major: Column | float, minor: Column | float) -> EqualArea:
        """The projection centred at a place (degrees) on an ellipsoid with the given semi-axes."""
        latitude, longitude, major, minor = (c if isinstance(c, Column) else F.lit(float(c)) for c in (latitude, longitude, major, minor))
        lat0, e = F.radians(latitude), F.sqrt(1 - (minor / major) * (minor / major))
        qp = _authalic(e, F.lit(math.pi / 2))
        rq, beta1 = major * F.sqrt(qp / 2), F.asin(_authalic(e, lat0) / qp)
        d = major * F.cos(lat0) / F.sqrt(1 - e * e * F.sin(lat0) * F.sin(lat0)) / (rq * F.cos(beta1))
        return cls(lat0, F.radians(longitude), e, qp, rq, beta1, d)

    def columns(self, prefix: str = "_") -> list[Column]:
        """The constants as named columns, to compute them once for each projection of a table."""
        return [getattr(self, f.name).alias(prefix + f.name) for f in fields(self)]

    @classmethod
    def from_columns(cls, prefix: str = "_") -> EqualArea:
        return cls(*[F.col(prefix + f.name) for f in fields(cls)])

    def forward(self, latitude: Column, longitude: Column) -> tuple[Column, Column]:
        """(x, y) in metres of geodetic latitude and longitude in degrees."""
        east = F.radians(longitude) - self.lon0
        beta = F.asin(_authalic(self.e, F.radians(latitude)) / self.qp)
        b = self.rq * F.sqrt(2 / (1 + F.sin(self.beta1) * F.sin(beta) + F.cos(self.beta1) * F.cos(beta) * F.cos(east)))
        x = b * self.d * F.cos(beta) * F.sin(east)
        return x, (b / self.d) * (F.cos(self.beta1) * F.sin(beta) - F.sin(self.beta1) * F.cos(beta) * F.cos(east))

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """(latitude, longitude) in degrees, the latter above -180 and up to 180, of x and y in metres."""
        rho = F.sqrt((x / self.d) * (x / self.d) + self.d * y * self.d * y)
        ce = 2 * F.asin(F.least(rho / (2 * self.rq), F.lit(1.0)))
        at_centre = rho < 1e-9
        beta = F.when(at_centre, self.beta1).otherwise(
            F.asin(F.cos(ce) * F.sin(self.beta1) + self.d * y * F.sin(ce) * F.cos(self.beta1) / rho))
        east = F.when(at_centre, F.lit(0.0)).otherwise(F.atan2(
            x * F.sin(ce), self.d * rho * F.cos(self.beta1) * F.cos(ce) - self.d * self.d * y * F.sin(self.beta1) * F.sin(ce)))
        e2 = self.e * self.e
        phi = (beta + (e2 / 3 + 31 * e2 * e2 / 180 + 517 * e2 * e2 * e2 / 5040) * F.sin(2 * beta)
               + (23 * e2 * e2 / 360 + 251 * e2 * e2 * e2 / 3780) * F.sin(4 * beta) + 761 * e2 * e2 * e2 / 45360 * F.sin(6 * beta))
        longitude = F.degrees(self.lon0 + east)
        return F.degrees(phi), F.when(longitude > 180, longitude - 360).when(longitude <= -180, longitude + 360).otherwise(longitude)
