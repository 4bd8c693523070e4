"""Tests for virtual-slot sharding and the versioned slot map."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railbeat.llm.sharding import SlotMap, balance_shards, select_slots_to_scatter
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

DUPLICATED_TEXT = "one text of which a third of the rows are copies " * 20


def _make_sized_documents(spark, rows):
    return make_documents_df(spark, rows).withColumn("size", F.octet_length("text"))


def _compute_skew(assigned_rows):
    shard_sizes = Counter()
    for row in assigned_rows:
        shard_sizes[row.shard] += row.size or 0
    return max(shard_sizes.values()) / min(shard_sizes.values()) - 1


@pytest.fixture(scope="module")
def records(spark):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(1000)] * 2 + [
        DUPLICATED_TEXT
    ] * 1000
    return _make_sized_documents(
        spark, [*enumerate(texts), *make_edge_case_rows()]
    ).cache()


def test_shards_are_balanced_and_positions_are_contiguous(spark, records, tmp_path):
    slot_map = SlotMap(spark, f"{tmp_path}/map")
    slot_map.rebalance(records, 8)
    assigned_rows = slot_map.arrange(records).collect()
    assert (
        len(assigned_rows) == records.count() and _compute_skew(assigned_rows) < 0.002
    )

    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        positions_by_shard[row.shard].append(row.position)
        shards_by_text[row.text].add(row.shard)
        assert (row["_lane"], row["a.b"]) == ("_lane", "a.b")
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert shards_by_text[DUPLICATED_TEXT] == set(range(8))

    scattered_slots = {
        row.virtual_slot for row in slot_map.read().filter("scattered").collect()
    }
    slot_by_text = dict(
        records.select("text", F.pmod(F.xxhash64("text"), F.lit(4096))).collect()
    )
    assert len(scattered_slots) == 1, "only the copies are too many for a shard"
    assert {
        len(shards_by_text[text])
        for text, slot in slot_by_text.items()
        if slot not in scattered_slots
    } == {1}


def test_adding_a_shard_causes_near_minimal_data_movement(spark, records, tmp_path):
    old_version = SlotMap(spark, f"{tmp_path}/map").rebalance(records, 8)
    slot_map = SlotMap(spark, f"{tmp_path}/map", slots=64)
    before = slot_map.assign(records).collect()
    new_version = slot_map.rebalance(records, 9)
    after = slot_map.assign(records).collect()

    assert (old_version, new_version, slot_map.slots) == (0, 1, 4096) and _compute_skew(
        after
    ) < 0.002
    moved_bytes = sum(a.size or 0 for a, b in zip(before, after) if a.shard != b.shard)
    assert moved_bytes < 1.1 * sum(row.size or 0 for row in before) / 9
    assert (
        slot_map.changes(old_version, new_version).agg(F.sum("bytes")).first()[0]
        == moved_bytes
    )
    assert slot_map.assign(records, old_version).collect() == before
    assert slot_map.changes(new_version, slot_map.rebalance(records, 9)).isEmpty()


def test_written_shards_contain_all_records(spark, records, tmp_path):
    slot_map = SlotMap(spark, f"{tmp_path}/map")
    slot_map.rebalance(records, 3)
    slot_map.write(records, f"{tmp_path}/shards")
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard").collect()
    )
    assert Counter(written_rows) == Counter(
        slot_map.assign(records).select("doc_id", "shard").collect()
    )


def test_scaling_down_moves_only_slots_of_removed_shards():
    sizes = np.random.default_rng(0).integers(1, 1000, 4096)
    assignments = balance_shards(np.full(4096, -1), sizes, 16)
    assert np.array_equal(
        balance_shards(assignments, sizes, 12) != assignments, assignments >= 12
    )


@pytest.mark.parametrize(
    ("heavy", "whole"),
    [([100_000] * 3, 3), ([100_000, 1_000_000], 1), ([300_000] * 17, 15)],
    ids=["all fit", "one exceeds a shard", "two would share a shard"],
)
def test_large_slots_are_scattered_only_when_needed_for_balance(heavy, whole):
    sizes = np.random.default_rng(1).integers(1, 1000, 4096)
    assignments = np.full(4096, -1)
    sizes[: len(heavy)] = heavy
    scatter_mask = select_slots_to_scatter(assignments, sizes, np.zeros(4096, bool), 16)
    assert scatter_mask.sum() == scatter_mask[: len(heavy)].sum() == len(heavy) - whole


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    slot_map = SlotMap(spark, f"{tmp_path}/map")
    empty_df = _make_sized_documents(spark, [])
    slot_map.rebalance(empty_df, 16)
    assert {
        row["count"] for row in slot_map.read().groupBy("shard").count().collect()
    } == {256}
    assert slot_map.arrange(empty_df).isEmpty()
