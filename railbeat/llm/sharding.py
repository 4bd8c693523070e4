"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots, and a small persisted map assigns each slot to a shard. Rebalancing,
including changing the shard count, writes a new version of the map while keeping data movement low.
Earlier versions stay readable, so in-flight readers can keep using the layout they started with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.llm.frames import with_group_row_number
from railbeat.sources.tables import VersionedTable

MAX_SLOTS = 1 << 16

_HEAVY_SHARE_OF_SHARD = 0.25
_TOLERANCE = 0.001
_MAX_LOAD_RATIO = 1.005


def balance_shards(
    assignments: np.ndarray, sizes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Reassign slots until shard loads are balanced or no move reduces the imbalance.

    Slots without a valid assignment go to the least loaded shard, largest first. Empty slots are
    assigned round-robin, ready for future records.
    """
    assignments = np.where(sizes > 0, assignments, np.arange(len(sizes)) % num_shards)
    is_assigned = (assignments >= 0) & (assignments < num_shards)
    loads = np.bincount(
        assignments[is_assigned], sizes[is_assigned], num_shards
    ).astype(float)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
        assignments[slot] = loads.argmin()
        loads[assignments[slot]] += sizes[slot]

    mean_load = loads.mean()
    while (imbalance := np.ptp(loads)) > _TOLERANCE * mean_load:
        source, target = loads.argmax(), loads.argmin()
        movable = np.flatnonzero(
            (assignments == source) & (sizes > 0) & (sizes < imbalance)
        )
        if not len(movable):
            break
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        slot = movable[np.abs(sizes[movable] - ideal_size).argmin()]
        assignments[slot] = target
        loads[[source, target]] += -sizes[slot], sizes[slot]
    return assignments


def select_slots_to_scatter(
    assignments: np.ndarray, sizes: np.ndarray, scattered: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return the `scattered` mask, extended with skewed slots on shards that would be overloaded."""
    mean_load = sizes.sum() / num_shards
    is_skewed = sizes > _HEAVY_SHARE_OF_SHARD * mean_load
    while (is_skewed & ~scattered).any():
        expected_sizes = np.where(scattered, 0, sizes) + sizes[scattered].sum() // len(
            sizes
        )
        plan = balance_shards(assignments, expected_sizes, num_shards)
        is_overloaded = (
            np.bincount(plan, expected_sizes, num_shards) > _MAX_LOAD_RATIO * mean_load
        )
        to_scatter = is_skewed & ~scattered & is_overloaded[plan]
        if not to_scatter.any():
            break
        scattered = scattered | to_scatter
    return scattered


class SlotMap:
    """A versioned slot-to-shard map, stored at `path`.

    Records with the same value in the `group` column share a slot, and therefore a shard. The
    exception is a slot too large for the shards to be balanced: it is marked as scattered, and its
    records are rehashed across all slots by `key`. The first version fixes the number of slots.

    Nulls are hashed like any other value, and a null `size` counts as zero. Duplicate rows are all
    assigned and counted. With empty input, slots are assigned round-robin. Ties go to the lowest
    slot or shard, and a record larger than the target shard size is not split. Output columns
    overwrite existing columns of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slots: int = 4096,
        group: str = "text",
        key: str = "doc_id",
        size: str = "size",
    ) -> None:
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}")
        self._table = VersionedTable(spark, path)
        self._group = group
        self._key = key
        self._size = size
        self.slots = self.read().count() if self._table.exists() else slots

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or given version: `virtual_slot`, `shard`, `scattered` and `bytes`."""
        return self._table.read(before=None if version is None else version + 1)

    def _slot(self, scattered: list[int]) -> Column:
        base_slot = F.pmod(F.xxhash64(self._group), F.lit(self.slots))
        salted_slot = F.pmod(F.xxhash64(base_slot, self._key), F.lit(self.slots))
        return (
            F.when(base_slot.isin(scattered), salted_slot).otherwise(base_slot)
            if scattered
            else base_slot
        )

    def _bytes_per_slot(self, records: DataFrame, scattered: list[int]) -> np.ndarray:
        sizes = np.zeros(self.slots, np.int64)
        for slot, size in (
            records.groupBy(self._slot(scattered)).agg(F.sum(self._size)).collect()
        ):
            sizes[slot] = size or 0
        return sizes

    def rebalance(self, records: DataFrame, shards: int) -> int:
        """Measure slot sizes, commit a map balanced over `shards` shards, and return its version."""
        if not 1 <= shards <= self.slots:
            raise ValueError(f"shards must be between 1 and {self.slots}")
        sizes = self._bytes_per_slot(records, [])
        assignments = np.full(self.slots, -1)
        scattered = np.zeros(self.slots, bool)
        if self._table.exists():
            current_layout = self.read().toArrow().sort_by("virtual_slot")
            assignments, scattered = (
                current_layout[name].to_numpy() for name in ("shard", "scattered")
            )
        scattered = select_slots_to_scatter(assignments, sizes, scattered, shards)
        if scattered.any():
            sizes = self._bytes_per_slot(records, np.flatnonzero(scattered).tolist())

        new_layout = {
            "virtual_slot": np.arange(self.slots),
            "shard": balance_shards(assignments, sizes, shards).astype(np.int32),
            "scattered": scattered,
            "bytes": sizes,
        }
        version = self._table.next_commit()
        layout_df = records.sparkSession.createDataFrame(pa.table(new_layout))
        self._table.replace(layout_df.coalesce(1), version)
        return version

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return the rows of `new_version` for slots moved or scattered since `old_version`."""
        return self.read(new_version).join(
            self.read(old_version), ["virtual_slot", "shard", "scattered"], "anti"
        )

    def assign(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add each record's `virtual_slot` and `shard`, without a shuffle."""
        layout_df = self.read(version)
        scattered = [
            row.virtual_slot for row in layout_df.filter("scattered").collect()
        ]
        slotted_df = records.withColumn("virtual_slot", self._slot(scattered)).drop(
            "shard"
        )
        return slotted_df.join(
            F.broadcast(layout_df.select("virtual_slot", "shard")), "virtual_slot"
        )

    def arrange(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Apply `assign` and add each record's shuffled, zero-based `position` within its shard."""
        return with_group_row_number(
            self.assign(records, version), "shard", [self._key], "position"
        )

    def write(self, records: DataFrame, path: str, version: int | None = None) -> None:
        """Write Parquet files partitioned by shard. Multiple tasks can write each shard."""
        assigned_df = self.assign(records, version).hint("rebalance", "shard")
        assigned_df.write.partitionBy("shard").parquet(path)
