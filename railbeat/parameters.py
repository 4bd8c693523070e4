"""Parameters of the report service, with their defaults and allowed ranges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

NameFilter = str | Iterable[str] | None


@dataclass(frozen=True)
class Parameter:
    """A numeric parameter; `bounds` are inclusive, and None allows any value."""

    name: str
    default: float
    bounds: tuple[float, float] | None = None

    def check(self, value: float) -> None:
        """Raise ValueError if `value` is out of bounds."""
        if self.bounds and not self.bounds[0] <= value <= self.bounds[1]:
            low, high = self.bounds
            raise ValueError(
                f"{self.name} must be between {low} and {high}, not {value}"
            )


HEALTH_THRESHOLD = Parameter("threshold_min", 10)
SUMMARY_LOOKBACK = Parameter("lookback_min", 180)
FRESHNESS_THRESHOLD = Parameter("threshold_min", 15, (1, 240))
GAP_LOOKBACK = Parameter("lookback_min", 120, (5, 1440))
Z_LIMIT = Parameter("z_limit", 3.0, (2.0, 5.0))
GAP_FACTOR = Parameter("gap_factor", 2.0, (1.2, 5.0))
TOP_N = Parameter("top_n", 5, (1, 20))

# Each endpoint's parameters, in validation order.
ENDPOINTS = {
    "health": (HEALTH_THRESHOLD,),
    "summary": (SUMMARY_LOOKBACK,),
    "freshness": (FRESHNESS_THRESHOLD,),
    "gap": (GAP_LOOKBACK, Z_LIMIT, GAP_FACTOR, TOP_N),
}


def name_list(names: NameFilter) -> list[str]:
    """Parse a filter (None, an iterable or a comma-separated string) into its non-empty entries."""
    entries = names.split(",") if isinstance(names, str) else names or ()
    return list(filter(None, entries))


@dataclass(frozen=True)
class GapCheckConfig:
    """Gap check settings. Specifying stations or routes overrides the `top_n` busiest pairs."""

    lookback_min: int = GAP_LOOKBACK.default
    z_limit: float = Z_LIMIT.default
    gap_factor: float = GAP_FACTOR.default
    top_n: int = TOP_N.default
    stations: NameFilter = None
    routes: NameFilter = None

    def __post_init__(self) -> None:
        for parameter in ENDPOINTS["gap"]:
            parameter.check(getattr(self, parameter.name))

    def since(self, now: int) -> int:
        """Return the start of the lookback window ending at `now`, in epoch seconds."""
        return now - 60 * self.lookback_min


DEFAULT_CHECK = GapCheckConfig()
