"""Tests for cached tokenisation and token counts, using uncached library output as the reference."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from railbeat.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from railbeat.llm.pretokens import CachedTokenizer, tokenizer_path
from railbeat.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

# Fragments whose tokens would change if the text were split at the wrong boundary.
EDGE_CASE_FRAGMENTS = (
    *("a", "Ab", "é", "é", "İ", "Σ", "ß", "漢", "क़", "ᄀ", "ᅡ", "\U0001f600"),
    *(" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "\u0085", " ", "\x1c", "\x00", "​"),
    *(
        "'",
        "'s",
        "'ll",
        "'S",
        "’",
        ".",
        ",",
        "=",
        "̸",
        "€",
        "1",
        "23",
        "²",
        "٣",
        "Ⅳ",
        "_",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>", "<|ENDOFTEXT|>"),
)


def _generate_edge_case_texts(count):
    rng = Random(4)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def _encode_with_library(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def _encode_with_cache(tokenizer, texts, batch_size=500):
    batches = (
        pa.array(texts[start : start + batch_size])
        for start in range(0, len(texts), batch_size)
    )
    return [ids.tolist() for batch in batches for ids in tokenizer.encode(batch)]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_token_ids_match_library_when_cache_overflows(name):
    path = tokenizer_path(name)
    texts = _generate_edge_case_texts(20_000)
    assert _encode_with_cache(
        CachedTokenizer(path, capacity=4000), texts
    ) == _encode_with_library(path, texts)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_token_boundaries_match_library_across_unicode_ranges(name):
    chars = map(chr, [*range(0x3400), *range(0xF900, 0x10100)])
    path = tokenizer_path(name)
    texts = [f"th{c}e.{c}.1{c}1 {c} '{c}\n\n{c}" for c in chars]
    assert _encode_with_cache(CachedTokenizer(path), texts) == _encode_with_library(
        path, texts
    )


def test_splits_plain_text_into_individual_pretokens():
    pretokens = CachedTokenizer(tokenizer_path(COUNTING_TOKENIZER)).split(
        pa.array(["Café, 42x «ok»"])
    )
    assert pretokens.spelled(slice(None)) == ["Café", ",", " 42", "x", " «", "ok", "»"]


def test_unsupported_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = str(tmp_path / "other.json")
    texts = _generate_edge_case_texts(500)
    Path(path).write_text(json.dumps(config))
    assert _encode_with_cache(CachedTokenizer(path), texts) == _encode_with_library(
        path, texts
    )


@pytest.mark.parametrize("entries", [0, 50, 100_000])
def test_token_counts_are_independent_of_lookup_table_size(spark, entries):
    path = tokenizer_path(COUNTING_TOKENIZER)
    rng = Random(5)
    texts = [
        " a" * 512,
        " a" * 513,
        *_generate_edge_case_texts(200),
        *(generate_text(rng, 90) for _ in range(50)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected_counts = map(
        len, _encode_with_library(path, [text or "" for _, text in rows])
    )
    counts_df = count_tokens(
        make_documents_df(spark, rows), path, table_entries=entries, probed_rows=100
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "_fields"),
        [
            (k, len((t or "").encode()), n, n > 512, "_fields")
            for (k, t), n in zip(rows, expected_counts)
        ],
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
