"""Mean, standard deviation and z-score of a sample of integers.

All statistics derive from three exact sums. Equal values therefore have a standard deviation of
exactly zero, and a value exactly three standard deviations from the mean has an absolute z-score
of exactly 3, regardless of row order.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_LARGEST_EXACT_DOUBLE = 2.0**53


@dataclass(frozen=True)
class Sample:
    """Summary statistics of a sample: size, sum and spread (size * sum of squares - sum ** 2)."""

    size: Column
    total: Column
    spread: Column

    @classmethod
    def of_group(cls, value_col: str) -> Sample:
        """Build aggregate expressions over an integer column."""
        decimal_value = F.col(value_col).cast("decimal(19, 0)")
        size = F.count(value_col)
        total = F.sum(decimal_value)
        scaled_sum_sq = F.try_multiply(size, F.try_sum(decimal_value * decimal_value))
        spread = (scaled_sum_sq - F.try_multiply(total, total)).cast("double")
        return cls(
            size,
            total.cast("double"),
            F.coalesce(spread, F.var_pop(value_col) * size * size),
        )

    @classmethod
    def of_frame(cls, value_col: str, frame: WindowSpec) -> Sample:
        """Build window expressions over a column of integer-valued doubles."""
        size = F.count(value_col).over(frame)
        total = F.sum(value_col).over(frame)
        scaled_sum_sq = size * F.sum(F.col(value_col) * F.col(value_col)).over(frame)
        spread = F.when(
            scaled_sum_sq < _LARGEST_EXACT_DOUBLE, scaled_sum_sq - total * total
        )
        return cls(
            size,
            total,
            spread.otherwise(F.var_pop(value_col).over(frame) * size * size),
        )

    @classmethod
    def of_offsets(
        cls, size: Column, origin_col: str, offset_cols: Collection[str]
    ) -> Sample:
        """Build expressions for `size` integers stored as offsets from one of them, `origin_col`.

        Unused offset columns must be zero. When the values are close together, offsets keep the
        sums small enough to stay exact.
        """
        offset_sum = F.expr(" + ".join(offset_cols))
        sum_sq = F.expr(" + ".join(f"{name} * {name}" for name in offset_cols))
        return cls(
            size,
            size * F.col(origin_col) + offset_sum,
            size * sum_sq - offset_sum * offset_sum,
        )

    @classmethod
    def stored(cls, struct_col: str) -> Sample:
        """Read a sample from a struct column created by `packed`."""
        column = F.col(struct_col)
        return cls(column["size"], column["total"], column["spread"])

    def packed(self) -> Column:
        """Return the size, total and spread as a single struct column."""
        return F.struct(
            self.size.alias("size"),
            self.total.alias("total"),
            self.spread.alias("spread"),
        )

    def mean(self, unit: int = 1) -> Column:
        """Return the mean divided by `unit`, or null for an empty sample."""
        return F.try_divide(self.total, self.size * unit)

    def std(self, unit: int = 1) -> Column:
        """Return the sample standard deviation divided by `unit`, or null if `size` is below 2."""
        return F.sqrt(F.try_divide(self.spread, self.size * (self.size - 1.0))) / unit

    def z(self, value: Column) -> Column:
        """Return the z-score of `value`, or null if the standard deviation is zero or undefined."""
        scaled_diff = self.size * value.cast("double") - self.total
        z_squared = F.try_divide(
            scaled_diff * scaled_diff * (self.size - 1), self.size * self.spread
        )
        return F.signum(scaled_diff) * F.sqrt(z_squared)


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
