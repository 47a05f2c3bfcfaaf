"""Tests that token counts computed from BPE merges match the tokenizers library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fleetodds.llm import segments
from fleetodds.llm.encoding import Encoder
from fleetodds.llm.token_counts import TokenCounter, count_merges, with_token_counts
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose

FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n\n",
        "\n",
        "\t",
        " ",
        "　",
        "'s",
        "'",
        "the",
        "7",
        ".",
        "<",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def counter(byte_tokenizer):
    return TokenCounter(Path(byte_tokenizer).read_text(encoding="utf-8"))


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def encoders(request):
    tokenizer = Tokenizer.from_file(request.getfixturevalue(request.param))
    return Encoder(tokenizer.to_str()), tokenizer


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges({("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}, "abcd") == 1
    assert count_merges({("a", "a"): 0, ("aa", "a"): 1}, "aaa") == 2
    assert count_merges({("a", "a"): 0, ("a", "aa"): 1}, "aaa") == 1
    assert count_merges({}, "") == 0


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_counts_match_tokenizers_library(counter, library, texts):
    assert list(counter.count(pa.array(texts))) == [
        len(get_token_ids(library, text)) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(texts=TEXTS)
def test_segmented_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    encoded = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert encoded == [get_token_ids(tokenizer, text) for text in texts]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    (ids,) = Encoder(tokenizer.to_str()).encode(pa.array(["one\ntwo three"]))
    assert ids.tolist() == get_token_ids(tokenizer, "one\ntwo three")


def test_cache_evicts_unused_segments(monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED", 2)
    computed = []
    cache = segments.SegmentCache(
        lambda misses: computed.extend(misses) or map(len, misses), pa.int64()
    )
    for batch in (["a", "bb", "a"], ["a", "ccc"], ["a", "bb"]):
        assert cache.values(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert computed == ["a", "bb", "ccc", "bb"]


def test_counts_tokens_for_every_row_without_truncation(spark, byte_tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000), "ab" * 100_000]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    docs = create_documents_df(spark, rows).withColumn("n_tokens", F.lit("stale"))
    counts_df = with_token_counts(docs, byte_tokenizer)
    assert counts_df.columns == docs.columns
    result = counts_df.collect()
    assert len(result) == len(rows)
    assert all(row.n_tokens == len(get_token_ids(library, row.text)) for row in result)


def test_accepts_empty_input_and_requires_byte_level_tokenizer(
    spark, byte_tokenizer, word_tokenizer
):
    assert (
        with_token_counts(create_documents_df(spark, []), byte_tokenizer).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(create_documents_df(spark, []), word_tokenizer)
