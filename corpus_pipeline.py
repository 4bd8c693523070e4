"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns, and all accept an empty DataFrame. Text is never
truncated, and null text is treated as empty but stays null. Extra columns pass through unchanged,
regardless of their names or values. Duplicate rows are treated identically until the second stage
deduplicates them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.llm.decontamination import mark_contamination
from railbeat.llm.frames import materialise
from railbeat.llm.inputs import documents, table
from railbeat.llm.jobs import PACKING_TOKENIZER
from railbeat.llm.near_duplicates import near_duplicate_groups
from railbeat.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from railbeat.llm.pretokens import tokenizer_path
from railbeat.llm.pseudonyms import pseudonymise, get_session_key
from railbeat.llm.quality import QualityClassifier
from railbeat.session import cluster_session


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct, so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents scoring below 0.7.

    The input is returned unchanged unless the labels include both good and bad documents.
    """
    classifier = QualityClassifier.fit(docs, table(spark, sf_dir, "labels"))
    if not classifier.informed:
        return docs
    return classifier.score(_nest_row(docs)).filter("predicted = 1").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each group that shares 80 percent of its five-word shingles.

    Null and blank texts are not grouped and are kept. Rows are the same document only if both id
    and text match. Null ids sort last, and the text hash breaks ties between equal ids.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).alias("key")
    retained_keys = (
        near_duplicate_groups(docs.select(key, "text"), key="key")
        .filter("kept")
        .select("key")
    )
    # Match the join key type on both sides so that deduplication can reuse the join's shuffle.
    key = key.cast(retained_keys.schema["key"].dataType).alias("key")
    retained_docs = docs.select(key, F.struct("*").alias("row")).join(
        retained_keys, "key", "semi"
    )
    return retained_docs.dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5 percent of the text is copied from benchmark items."""
    flagged_docs = mark_contamination(
        _nest_row(docs), table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII and adjust `n_chars`, if present, by the change in text length."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return (
        pseudonymise(_nest_row(docs), get_session_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token `ids` and position in a 2,048-token sequence."""
    packed_pieces = pack_pieces(
        split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared directory."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline under `spark-submit`, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("out", help="new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(cluster_session(), options.data)).write.parquet(options.out)


if __name__ == "__main__":
    main()
