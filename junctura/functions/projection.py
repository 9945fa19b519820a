"""The Lambert conformal conic projection, after Snyder, "Map Projections: A Working Manual" (1987), chapter 15."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from junctura.functions.sql import with_columns_evaluated_once, literal

WGS84_SRID = 4326


def is_projectable(lon: str, lat: str) -> str:
    """Test whether the coordinates can be projected. Never evaluates to NULL."""
    return f"coalesce({lon} >= -180 AND {lon} <= 180 AND {lat} > -90 AND {lat} < 90, false)"


@dataclass(frozen=True)
class LambertConic:
    """A projection with two standard parallels. Angles are in degrees; the false origin is in projected units."""

    parallel_1: float
    parallel_2: float
    origin_lat: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    @cached_property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _m(self, lat: float) -> float:
        phi = math.radians(lat)
        return math.cos(phi) / math.sqrt(1 - (self._eccentricity * math.sin(phi)) ** 2)

    def _t(self, lat: float) -> float:
        phi, e = math.radians(lat), self._eccentricity
        return math.tan(math.pi / 4 - phi / 2) / (
            (1 - e * math.sin(phi)) / (1 + e * math.sin(phi))
        ) ** (e / 2)

    @cached_property
    def _cone(self) -> float:
        lat1, lat2 = self.parallel_1, self.parallel_2
        return math.log(self._m(lat1) / self._m(lat2)) / math.log(
            self._t(lat1) / self._t(lat2)
        )

    @cached_property
    def _scale(self) -> float:
        metres = (
            self.semi_major_axis
            * self._m(self.parallel_1)
            / (self._cone * self._t(self.parallel_1) ** self._cone)
        )
        return metres / self.metres_per_unit

    @cached_property
    def _apex_y(self) -> float:
        return (
            self.false_northing + self._scale * self._t(self.origin_lat) ** self._cone
        )

    def _radius_sql(self, lat: str) -> str:
        e_sin = f"{literal(self._eccentricity)} * sin(radians({lat}))"
        ellipsoid_correction = (
            f"pow((1 - {e_sin}) / (1 + {e_sin}), {literal(self._eccentricity / 2)})"
        )
        t = f"tan(pi() / 4 - radians({lat}) / 2) / {ellipsoid_correction}"
        return f"{literal(self._scale)} * pow({t}, {literal(self._cone)})"

    def _angle_sql(self, lon: str) -> str:
        delta_lon = f"({lon} - {literal(self.origin_lon)})"
        return f"{literal(self._cone)} * radians({delta_lon} - 360 * rint({delta_lon} / 360))"

    def _xy_sql(self, radius: str, angle: str) -> tuple[str, str]:
        return (
            f"{literal(self.false_easting)} + {radius} * sin({angle})",
            f"{literal(self._apex_y)} - {radius} * cos({angle})",
        )

    def point(self, lon: float, lat: float) -> tuple[float, float]:
        """Project a single point in Python. Intended for config values, such as a corner of the service area."""
        radius = self._scale * self._t(lat) ** self._cone
        angle = self._cone * math.radians(math.remainder(lon - self.origin_lon, 360))
        return self.false_easting + radius * math.sin(
            angle
        ), self._apex_y - radius * math.cos(angle)

    def project(
        self,
        df: DataFrame,
        lon: str = "lon",
        lat: str = "lat",
        x: str = "x",
        y: str = "y",
    ) -> DataFrame:
        """Add or replace the ``x`` and ``y`` columns, which are NULL where the coordinates cannot be projected."""
        easting, northing = self._xy_sql("_radius", "_angle")
        polar_df = df.selectExpr(
            "*",
            f"IF({is_projectable(lon, lat)}, {self._radius_sql(lat)}, NULL) AS _radius",
            f"{self._angle_sql(lon)} AS _angle",
        )
        return with_columns_evaluated_once(
            polar_df.drop(x, y), **{x: easting, y: northing}
        ).drop("_radius", "_angle")

    def project_points(self, points: str) -> str:
        """Return SQL that projects an array of points, dropping those that cannot be projected."""
        easting, northing = self._xy_sql("polar.radius", "polar.angle")
        return f"""transform(
            transform(
                filter({points}, p -> {is_projectable("p.x", "p.y")}),
                p -> named_struct('radius', {self._radius_sql("p.y")}, 'angle', {self._angle_sql("p.x")})),
            polar -> named_struct('x', {easting}, 'y', {northing}))"""


# EPSG:2913, NAD83(HARN) / Oregon North in international feet: the CRS for all positions, lengths and areas.
STATE_PLANE = LambertConic(
    parallel_1=46.0,
    parallel_2=44 + 20 / 60,
    origin_lat=43 + 40 / 60,
    origin_lon=-120.5,
    false_easting=8202099.738,
    metres_per_unit=0.3048,
)
STATE_PLANE_WKT = (
    'PROJCS["NAD83(HARN) / Oregon North (ft)",GEOGCS["NAD83(HARN)",DATUM["NAD83_High_Accuracy_Reference_Network",'
    'SPHEROID["GRS 1980",6378137,298.257222101]],PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]],'
    'PROJECTION["Lambert_Conformal_Conic_2SP"],PARAMETER["standard_parallel_1",46],'
    'PARAMETER["standard_parallel_2",44.3333333333333],PARAMETER["latitude_of_origin",43.6666666666667],'
    'PARAMETER["central_meridian",-120.5],PARAMETER["false_easting",8202099.738],PARAMETER["false_northing",0],'
    'UNIT["foot",0.3048],AUTHORITY["EPSG","2913"]]'
)
