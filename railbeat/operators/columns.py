"""Control where column expressions are evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent predicate pushdown on them.

    Catalyst pushes a filter down by inlining the expressions of the columns it references, which
    re-evaluates expensive expressions. It does not do this for generator output.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline_outer(F.array(values)))
