"""Stateful statistics computed as recurrences over each pair's full gap history.

Each recurrence is parallelised as a three-phase prefix scan: summarise every time block's state
transition, propagate the state across the pair's block summaries, and evaluate every block from
its actual entry state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.model import ROLLING_WINDOW_SIZE, PAIR_KEY
from railbeat.operators.histograms import histogram, percentile
from railbeat.operators.series import (
    BLOCK_COL,
    ITEMS_COL,
    SERIES_COL,
    block_index,
    pack_blocks,
)
from railbeat.sources.folders import materialize

# Both values are multiples of the median gap. Each gap adds its length minus the allowance to the
# cumulative excess, and an alarm is raised when that excess is above the threshold.
_CUSUM_ALLOWANCE = 2
_CUSUM_THRESHOLD = 3

# CUSUM state: (cumulative excess, number of gaps since it was last zero).
_INITIAL_STATE = (0, 0)


def _arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    return F.udf(func, return_type, useArrow=True)


def _blocks(gaps: DataFrame) -> DataFrame:
    """Group gaps into time blocks with arrays of departure `times` and gap `lengths`."""
    packed = pack_blocks(
        gaps, PAIR_KEY, F.struct("dep_ts", "gap_sec"), block_index("dep_ts")
    )
    times = F.col(ITEMS_COL)["dep_ts"]
    lengths = F.col(ITEMS_COL)["gap_sec"]
    return materialize(
        packed.select(
            BLOCK_COL, SERIES_COL, times.alias("times"), lengths.alias("lengths")
        )
    )


def _with_entry_state(
    blocks: DataFrame, summary: Column, chain: Callable[[Column], Column]
) -> DataFrame:
    """Add each block's `entry` state; `chain` maps a pair's block summaries to these states."""
    entry_states = (
        blocks.select(
            SERIES_COL, F.struct(BLOCK_COL, summary.alias("summary")).alias("link")
        )
        .groupBy(SERIES_COL)
        .agg(F.sort_array(F.collect_list("link")).alias("links"))
        .select(
            SERIES_COL,
            f"links.{BLOCK_COL}",
            chain(F.col("links.summary")).alias("entry"),
        )
        .select(SERIES_COL, F.inline_outer(F.arrays_zip(BLOCK_COL, "entry")))
    )
    return blocks.join(entry_states, [BLOCK_COL, SERIES_COL])


def _scan_states(
    inputs: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of the `initial` state followed by the state after each input."""

    def append_next_state(states: Column, value: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), value))

    return F.aggregate(
        inputs, F.array(initial).cast("array<double>"), append_next_state
    )


def smoothed_headways(gaps: DataFrame, span: int = ROLLING_WINDOW_SIZE) -> DataFrame:
    """Return the exponentially weighted mean before and after each gap, with `span` in gaps."""
    alpha = 2 / (span + 1)
    null_mean = F.lit(None).cast("double")

    def update_with_gap(mean: Column, gap: Column) -> Column:
        return F.coalesce(mean + alpha * (gap - mean), gap)

    def update_with_block(mean: Column, block: Column) -> Column:
        """Advance the mean by one block. Its offset from the first gap decays by a fixed factor."""
        return block.exit + F.zeroifnull(mean - block.first_gap) * F.pow(
            1 - alpha, block.gaps
        )

    summary = F.struct(
        F.col("lengths")[0].alias("first_gap"),
        F.size("lengths").alias("gaps"),
        F.aggregate("lengths", null_mean, update_with_gap).alias("exit"),
    )
    return (
        _with_entry_state(
            _blocks(gaps),
            summary,
            lambda blocks: _scan_states(blocks, null_mean, update_with_block),
        )
        .withColumn(
            "means", _scan_states(F.col("lengths"), F.col("entry"), update_with_gap)
        )
        .withColumn("after", F.slice("means", 2, F.size("lengths")))
        .withColumn("before", F.slice("means", 1, F.size("lengths")))
        .select(
            f"{SERIES_COL}.*",
            F.inline_outer(F.arrays_zip("times", "lengths", "before", "after")),
        )
        .toDF(*PAIR_KEY, "dep_ts", "gap_sec", "expected_sec", "smoothed_sec")
        .withColumn("gap_ratio", F.col("gap_sec") / F.col("expected_sec"))
    )


def _run_cusum(
    lengths: Sequence[int], state: Sequence[int], typical: int
) -> tuple[list, tuple]:
    """Run CUSUM from `state`. Return alarms as (index, excess, run length), and the final state."""
    excess, run_length = state
    alarms = []
    for index, gap in enumerate(lengths):
        excess = excess + gap - _CUSUM_ALLOWANCE * typical
        run_length = run_length + 1
        if excess > _CUSUM_THRESHOLD * typical:
            alarms.append((index, excess, run_length))
        if not 0 < excess <= _CUSUM_THRESHOLD * typical:
            excess, run_length = _INITIAL_STATE
    return alarms, (excess, run_length)


def _summarise_cusum_block(lengths: Sequence[int], typical: int) -> tuple:
    """Summarise a block by its exit state if independent of the entry state, or else by its gaps.

    The state always resets once the upper bound on the excess reaches zero or a single gap raises
    an alarm. Three typical gaps are enough, so summaries rarely need to include the raw gaps.
    """
    max_excess = _CUSUM_THRESHOLD * typical
    for index, gap in enumerate(lengths):
        delta = gap - _CUSUM_ALLOWANCE * typical
        max_excess = min(max_excess + delta, _CUSUM_THRESHOLD * typical)
        if max_excess <= 0 or delta > _CUSUM_THRESHOLD * typical:
            return (
                typical,
                list(_run_cusum(lengths[index + 1 :], _INITIAL_STATE, typical)[1]),
                [],
            )
    return typical, None, lengths


def _propagate_cusum_states(summaries: Sequence[tuple]) -> list[list[int]]:
    entry_states = [list(_INITIAL_STATE)]
    for typical, exit_state, lengths in summaries[:-1]:
        entry_states.append(
            list(exit_state or _run_cusum(lengths, entry_states[-1], typical)[1])
        )
    return entry_states


def detect_drift(gaps: DataFrame) -> DataFrame:
    """Return CUSUM alarms on the cumulative excess of gaps over twice the pair's median gap."""
    blocks = _blocks(gaps)
    median_gaps = (
        histogram(
            blocks.select(SERIES_COL, F.explode("lengths").alias("gap")),
            [SERIES_COL],
            "gap",
        )
        .groupBy(SERIES_COL)
        .agg(percentile("gap", 50).alias("typical_sec"))
    )
    summary_udf = _arrow_udf(
        _summarise_cusum_block, "typical BIGINT, exit ARRAY<BIGINT>, gaps ARRAY<BIGINT>"
    )
    alarms_udf = _arrow_udf(
        lambda lengths, entry_state, typical_sec: _run_cusum(
            lengths, entry_state, typical_sec
        )[0],
        "ARRAY<STRUCT<index: INT, excess_sec: BIGINT, run_gaps: BIGINT>>",
    )
    blocks_with_state = _with_entry_state(
        blocks.join(median_gaps, SERIES_COL),
        summary=summary_udf("lengths", "typical_sec"),
        chain=_arrow_udf(_propagate_cusum_states, "ARRAY<ARRAY<BIGINT>>"),
    )
    return (
        blocks_with_state.withColumn(
            "alarm", alarms_udf("lengths", "entry", "typical_sec")
        )
        .withColumn(
            "dep_ts", F.transform("alarm", lambda alarm: F.get("times", alarm["index"]))
        )
        .select(
            f"{SERIES_COL}.*", "typical_sec", F.inline(F.arrays_zip("dep_ts", "alarm"))
        )
        .select(
            *PAIR_KEY, "dep_ts", "typical_sec", "alarm.excess_sec", "alarm.run_gaps"
        )
    )
