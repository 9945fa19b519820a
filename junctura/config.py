"""Default service area and boundary sources. Operators take these as arguments, so callers can override them."""

from __future__ import annotations

from dataclasses import dataclass

from junctura.functions.projection import STATE_PLANE

Corners = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees, with inclusive bounds."""

    lon_min: float
    lat_min: float
    lon_max: float
    lat_max: float

    def extent(self, margin: float) -> Corners:
        """Pad each side by ``margin`` times the span and return four projected corners, joined by straight edges."""
        lon_pad = (self.lon_max - self.lon_min) * margin
        lat_pad = (self.lat_max - self.lat_min) * margin
        west = self.lon_min - lon_pad
        east = self.lon_max + lon_pad
        south = self.lat_min - lat_pad
        north = self.lat_max + lat_pad
        return tuple(
            STATE_PLANE.point(*corner)
            for corner in ((west, south), (east, south), (east, north), (west, north))
        )


SERVICE_BOX = Box(lon_min=-123.8, lat_min=44.68, lon_max=-121.5, lat_max=45.8)
# Ways are not clipped to the bounding box, so boundaries are compiled slightly beyond it.
EXTENT_MARGIN = 0.05
SERVICE_EXTENT = SERVICE_BOX.extent(EXTENT_MARGIN)
# In square feet. Smaller areas are digitising noise.
MIN_AREA = 1.0


@dataclass(frozen=True)
class PolygonLayer:
    """A polygon source: where it is stored and how its labels are read."""

    name: str
    kind: str
    table: str
    column: str
    shapefile_field: str
    suffix: str = ""
    required_prefix: str = ""


@dataclass(frozen=True)
class LayerGroup:
    """Layers to merge, highest priority first, and the label column names for polygons and points."""

    name: str
    area_column: str
    point_column: str
    layers: tuple[PolygonLayer, ...]


REGIONS = LayerGroup(
    name="region",
    area_column="reg_name",
    point_column="region",
    layers=(
        PolygonLayer("city_a", "city", "city_limits", "city_name", "CITYNAME"),
        PolygonLayer("city_b", "city", "city_limits", "city_name", "CITY_NAME"),
        PolygonLayer("city_c", "city", "city_limits", "city_name", "NAME"),
        PolygonLayer(
            "county_a", "county", "county_lines", "county", "COUNTY", suffix=" County"
        ),
        PolygonLayer(
            "county_b", "county", "county_lines", "county", "NAME", suffix=" County"
        ),
    ),
)
ZIPS = LayerGroup(
    name="zip",
    area_column="zip_code",
    point_column="zip_code",
    layers=(
        PolygonLayer("zip_a", "zip", "zip_areas", "zipcode", "ZIPCODE"),
        # The state's layer fills gaps with placeholder codes; all valid ZIP codes in the area start with 9.
        PolygonLayer("zip_b", "zip", "zip_areas", "zip", "ZIP", required_prefix="9"),
        PolygonLayer("zip_c", "zip", "zip_areas", "zip", "ZCTA5CE10"),
    ),
)
LAYER_GROUPS = (REGIONS, ZIPS)
VALID_ZIP_PATTERN = r"\A9[0-9]{4}\z"
