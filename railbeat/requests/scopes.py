"""Scopes: join keys that identify the part of the network a request covers.

A scope is a station-route pair, a station, a route or the whole network. Each of its two fields is
either a struct wrapping a name (which may be null), or a null wildcard that matches any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: Column) -> Column:
    """Build a scope field that matches only `name`."""
    return F.struct(name.alias("name"))


def scope_wildcard() -> Column:
    """Build a scope field that matches any name."""
    return F.lit(None).cast("struct<name: string>")


def scope(station: Column, route: Column) -> Column:
    """Build a scope struct from its station and route fields."""
    return F.struct(station.alias("station"), route.alias("route")).alias("scope")


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into the four scopes it belongs to."""
    stations = named(F.col("station_uri")), scope_wildcard()
    routes = named(F.col("route_uri")), scope_wildcard()
    scopes = [scope(station, route) for station in stations for route in routes]
    return df.withColumn("scope", F.explode(F.array(*scopes)))
