"""Column expressions: missing values, splits, grid positions, activations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole years define the splits; a year outside them belongs to none.
SPLIT_YEARS = {1940: "train", 1941: "val", 1942: "test"}
SPLITS = ("train", "val", "test")

# Variables the wind jobs pair, in channel order, and the static channel.
WIND_VARS = ("u10", "v10")
STATIC_VAR = "land_mask"


def nan_to_null(c: Column | str) -> Column:
    """NaN and null both mean a missing value; keep one of them: null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def split_of_year(year: Column | str) -> Column:
    """'train' for 1940, 'val' for 1941, 'test' for 1942, else null."""
    year = F.col(year) if isinstance(year, str) else year
    expr = None
    for y, name in SPLIT_YEARS.items():
        expr = F.when(year == y, name) if expr is None else expr.when(year == y, name)
    return expr


def grid_row(latitude: Column, lat_north: Column, step_deg: Column) -> Column:
    """Row index y of a latitude on a grid whose row 0 lies at lat_north."""
    return F.round((lat_north - latitude) / step_deg).cast("int")


def grid_col(longitude: Column, lon_west: Column, step_deg: Column) -> Column:
    """Column index x of a longitude on a grid whose column 0 lies at lon_west."""
    return F.round((longitude - lon_west) / step_deg).cast("int")


def on_grid(latitude: Column, longitude: Column, lat_north: Column, lon_west: Column,
            step_deg: Column, n_lat: Column, n_lon: Column) -> Column:
    """True when integers 0 <= y < n_lat, 0 <= x < n_lon give exactly
    latitude = lat_north - y*step_deg and longitude = lon_west + x*step_deg."""
    y = grid_row(latitude, lat_north, step_deg)
    x = grid_col(longitude, lon_west, step_deg)
    return (
        (y >= 0) & (y < n_lat) & (x >= 0) & (x < n_lon)
        & (lat_north - y * step_deg == latitude)
        & (lon_west + x * step_deg == longitude)
    )


def axes_agree(y: Column, x: Column, latitude: Column, longitude: Column,
               lat_north: Column, lon_west: Column, step_deg: Column) -> Column:
    """A static point's stored coordinates match its domain's axes."""
    return (latitude == lat_north - y * step_deg) & (longitude == lon_west + x * step_deg)


def relu(c: Column) -> Column:
    """Rectify without hiding nulls (greatest(NULL, 0) would give 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def safe_sd(sd: Column) -> Column:
    """Divisor for standardising: a zero (or missing) spread divides by 1."""
    return F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
