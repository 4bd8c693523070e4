"""Optional station and route filters."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from railbeat.model import PAIR_KEY
from railbeat.parameters import NameFilter, name_list


def is_one_of(column: Column, values: Collection[object]) -> Column:
    """Build an `isin` predicate that supports pushdown and in which None matches null."""
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def matches_stations_and_routes(
    stations: NameFilter = None, routes: NameFilter = None
) -> Column:
    """Build a predicate for the given stations and routes; an empty filter matches all values."""
    at_station, on_route = (
        F.col(column).isin(names) if names else F.lit(True)
        for column, names in zip(PAIR_KEY, map(name_list, (stations, routes)))
    )
    return at_station & on_route
