"""Tests for the built-in corpus jobs and the pipeline, using sample tables and synthetic cases."""

from __future__ import annotations

import zlib
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railbeat.llm import jobs, jobs_sql
from railbeat.llm.frames import materialise
from railbeat.llm.inputs import table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

TABLES = ("documents", "labels", "benchmark", "embeddings")


@pytest.fixture(scope="module")
def given(folders, tmp_path_factory):
    """Return a directory of the sample tables, plus a null text and near-duplicate embeddings."""
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{folders['sf0.01']}/{name}.parquet") for name in TABLES
    }
    noise = np.random.default_rng(20).normal(0, 0.02, (100, 64))
    extra_rows = {
        "documents": [{"doc_id": -1}],
        "embeddings": [
            {
                **row,
                "vec_id": -1 - n,
                "embedding": (row["embedding"] + noise[n]).tolist(),
            }
            for n, row in enumerate(tables["embeddings"][:25].to_pylist() * 4)
        ],
    }
    for name, source_table in tables.items():
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION),
        (jobs.near_duplicate_documents, jobs_sql.NEAR_DUPLICATE_DOCUMENTS),
        (jobs.near_duplicate_embeddings, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["contamination", "documents", "embeddings"],
)
def test_job_matches_reference_sql(spark, given, job, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{given}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        result_df = job(spark, given)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "accuracy"),
    [
        (jobs.quality_scores, "quality", 2, 4, 0.97),
        (jobs.toxicity_scores, "toxic", 1, 3, 0.95),
    ],
)
def test_predicts_held_out_labels(spark, given, job, label, fold, folds, accuracy):
    rows = (
        job(spark, given)
        .join(table(spark, given, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == table(spark, given, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    eval_rows = [row for row in rows if row.held_out and row[label] is not None]
    assert np.mean([row.predicted == row[label] for row in eval_rows]) > accuracy


@pytest.mark.parametrize(
    "job",
    [jobs.benchmark_contamination, jobs.token_counts, jobs.pseudonymised_documents],
)
def test_map_side_job_prunes_columns_and_evaluates_python_once(
    spark, given, job, capsys
):
    job(spark, given).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, given
):
    held_out_df = jobs.language_model_scores(spark, given).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_shard_assignments_report_document_sizes_and_checksums(spark, given):
    docs = table(spark, given, "documents").collect()
    texts = {row.doc_id: (row.text or "").encode() for row in docs}
    assignments_df = jobs.shard_assignments(spark, given)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = dict(assignments_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_each_pipeline_stage_affects_only_targeted_rows(spark, tmp_path):
    rng = Random(21)
    clean_texts = [generate_text(rng, 150) for _ in range(120)]
    low_quality_texts = [" | ".join(generate_text(rng, 80).split()) for _ in range(40)]
    benchmark_text = generate_text(rng, 30)
    # The email address and date of birth are synthetic.
    pii_text = f"{generate_text(rng, 150)} jo.bloggs@example.com born May 5, 1990"
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(rng, 100)} {benchmark_text}",
        pii_text,
    ]
    rows = [
        *enumerate(clean_texts + low_quality_texts + injected_texts),
        (2, clean_texts[2]),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n < 120)) for n in range(0, 160, 2)]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([(0, benchmark_text)], ["item_id", "text"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes = docs_df.dtypes
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        rows_by_stage[name] = docs_df.filter("doc_id < 200").orderBy("doc_id").collect()

    ids = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids["quality"] == sorted([*range(120), 2, 160, 161, 162, 163])
    assert ids["near_dedup"] == [*range(120), 162, 163]
    assert ids["decontamination"] == ids["pii"] == ids["packing"] == [*range(120), 163]
    *unchanged_rows, masked_row = rows_by_stage["pii"]
    assert [row.text for row in unchanged_rows] == clean_texts
    assert "bloggs" not in masked_row.text and "May 5, 1990" not in masked_row.text
    assert masked_row.n_chars == len(masked_row.text) and all(
        masked_row[name] == name for name in CONFLICTING_COLUMNS
    )


def test_pipeline_handles_empty_tables(spark, given, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{given}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_near_dedup_keeps_distinct_texts_with_duplicate_or_null_ids(spark, given):
    rng = Random(23)
    a, b, c, d, e = (generate_text(rng, 150) for _ in range(5))
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (None, f"{a} more"),
        (None, c),
        (None, d),
        (None, d),
    ]
    rows += [(2, e), (2, f"{e} more"), (3, None), (4, None), (5, "")]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_documents_df(spark, rows), given
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", F.regexp_replace("text", " more$", "")),
        [(1, a), (1, b), (None, c), (None, d), (2, e), (3, None), (4, None), (5, "")],
    )


def test_near_dedup_reuses_join_shuffle_to_drop_duplicate_rows(spark, given, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    corpus_pipeline.drop_near_duplicates(
        session, make_documents_df(session, [(1, "a")]), given
    ).explain()
    plan_above_join, join_node, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join_node and "Exchange" not in plan_above_join
