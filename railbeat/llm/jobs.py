"""Predefined jobs that each apply one operator to a whole table and return row-level results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.llm.decontamination import mark_contamination
from railbeat.llm.embedding_duplicates import similar_vector_groups
from railbeat.llm.frames import materialise
from railbeat.llm.inputs import documents, in_fold, table
from railbeat.llm.language_model import InterpolatedModel
from railbeat.llm.near_duplicates import near_duplicate_groups
from railbeat.llm.packing import split_into_pieces, pack_pieces
from railbeat.llm.pretokens import tokenizer_path
from railbeat.llm.pseudonyms import pseudonymise, get_session_key
from railbeat.llm.quality import QualityClassifier
from railbeat.llm.sharding import SlotMap
from railbeat.llm.token_counts import count_tokens
from railbeat.llm.toxicity import ToxicityScorer
from railbeat.sources.folders import new_workspace_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained without the `held_out` fold (1 in 10)."""
    held_out = in_fold(0, 10)
    scores = InterpolatedModel(documents(spark, data_dir), training=~held_out).scores()
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 16,
    slot_map_dir: str | None = None,
) -> DataFrame:
    """Assign documents to shards balanced by byte size; `slot` is the position within the shard.

    A document's size is its text plus a separator. The slot map is stored in `slot_map_dir`, and an
    existing map is rebalanced. Assignment depends on sizes as well as keys, so `grown_shard` cannot
    be precomputed and is always null.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    metadata_cols = [size.alias("size"), F.crc32(text).alias("text_crc32")]
    records = materialise(
        table(spark, data_dir, "documents").select("doc_id", *metadata_cols)
    )
    slot_map = SlotMap(
        spark, slot_map_dir or new_workspace_path(spark, "slot-map"), group="text_crc32"
    )
    version = slot_map.rebalance(records, n_shards)
    return slot_map.arrange(records, version).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    marked = mark_contamination(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's byte-level BPE tokens, and flag those with more than 512."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(documents(spark, data_dir), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training without the labels of the `held_out` fold (1 in 4)."""
    docs = documents(spark, data_dir)
    held_out = in_fold(2, 4)
    classifier = QualityClassifier.fit(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.8 on four-word shingles; mark the first `kept`."""
    return near_duplicate_groups(documents(spark, data_dir), shingle_words=4)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in every document and report the number and kinds of replacements."""
    return pseudonymise(documents(spark, data_dir), get_session_key(spark)).select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("pii_spans.kind")), ",").alias(
            "kinds"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training without the labels of the `held_out` fold (1 in 3)."""
    docs = documents(spark, data_dir)
    held_out = in_fold(1, 3)
    scorer = ToxicityScorer().fit(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return scorer.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and cosine similarity >= 0.98; mark the first `kept`."""
    return similar_vector_groups(table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence and offset."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(documents(spark, data_dir), tokenizer)
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
