"""Apply the service's parameter defaults and bounds checks to a DataFrame of requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.parameters import ENDPOINTS, Parameter

PARAMETER_COLUMNS = ("lookback_min", "threshold_min", "z_limit", "gap_factor", "top_n")

_ENDPOINT_PARAMETERS = [
    (endpoint, parameter)
    for endpoint, parameters in ENDPOINTS.items()
    for parameter in parameters
]


def _resolve_parameter(name: str) -> Column:
    """Return the supplied value or endpoint default, or null if the parameter does not apply."""
    values = (
        F.when(
            F.col("endpoint") == endpoint, F.coalesce(name, F.lit(parameter.default))
        )
        for endpoint, parameter in _ENDPOINT_PARAMETERS
        if parameter.name == name
    )
    return F.coalesce(*values)


def _check_parameter(endpoint: str, parameter: Parameter) -> Column:
    in_bounds = F.col(parameter.name).between(*parameter.bounds)
    return F.when((F.col("endpoint") == endpoint) & ~in_bounds, parameter.name)


def validate(requests: DataFrame) -> DataFrame:
    """Apply parameter defaults and add `accepted` and `rejected_for` (the first invalid field)."""
    errors = [
        F.when(~F.col("endpoint").isin(*ENDPOINTS), "endpoint"),
        *[
            _check_parameter(endpoint, parameter)
            for endpoint, parameter in _ENDPOINT_PARAMETERS
            if parameter.bounds
        ],
    ]
    return (
        requests.withColumn("rejected_for", F.coalesce(*errors))
        .withColumn("accepted", F.col("rejected_for").isNull())
        .withColumns({name: _resolve_parameter(name) for name in PARAMETER_COLUMNS})
    )


def accepted(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the valid requests to the given endpoints, with parameter defaults applied."""
    return validate(requests.filter(F.col("endpoint").isin(*endpoints))).filter(
        "accepted"
    )
