"""Tests for source mixing: per-source targets, block layout and even interleaving."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetodds.llm import mixing
from fleetodds.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, words

WEIGHTS = {"web": 5, "books": 3, None: 2}
SETTINGS = MixSettings(volume=1.0, max_epochs=3, block_words=16)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["web"] * 6 + ["books", None, "unwanted"]
    return documents(
        spark,
        [(n, "w " * rng.randrange(60), "en", rng.choice(sources)) for n in range(400)],
    )


@pytest.fixture(scope="module")
def pieces(docs):
    mix = plan_mix(docs, named_weights(WEIGHTS), SETTINGS)
    pieces_df = mix.pieces.join(mix.documents.select("row", "source", "target"), "row")
    return (
        pieces_df.toPandas().fillna({"source": "none"}).sort_values(["slot", "offset"])
    )


def test_computes_expected_targets_for_edge_case_rows(spark):
    # In code point order, the sources have weights 3, 1, 2, 3 and 1 and share a 300-word budget.
    # "Z", the empty source and the bus emoji hit the epoch cap; "a" and null split the other 160.
    sizes = {"Z": 10, "a": 70, "～": 0, "\U0001f68c": 60, None: 60}
    rows = [
        (None, "w\n" * 10, None, name)
        for name in sizes
        for _ in range(sizes[name] // 10)
    ]
    rows += [(1, None, None, "～"), (2, " \t", None, "a")]
    extra_columns = dict.fromkeys(
        ["row", "size", "weight", "target", "slot"], F.lit("extra")
    )
    mix = plan_mix(
        documents(spark, rows).withColumns(extra_columns),
        cyclic_weights([3, 1, 2]),
        MixSettings(1.5),
    )
    usage = mix.usage().collect()
    targets = {"Z": 20, "a": 80, "～": 0, "\U0001f68c": 120, None: 80}
    assert len(usage) == len(rows)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == sizes
    assert {
        s: sum(row.taken for row in usage if row.source == s) for s in sizes
    } == targets
    assert all(0 <= row.taken <= 2 * row.size for row in usage)


def test_counts_all_words_in_edge_case_and_long_texts_without_udfs(spark, plan_of):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000, "\U0001f69ax" * 100_000]
    docs_df = documents(spark, [(n, text, None, "one") for n, text in enumerate(texts)])
    usage_df = plan_mix(docs_df, named_weights({}, 1), MixSettings(volume=5)).usage()
    assert not any(
        node in plan_of(usage_df)
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
    expected = [
        (n, len(words(text)), 2 * len(words(text))) for n, text in enumerate(texts)
    ]
    assert sorted(usage_df.select("doc_id", "size", "taken").collect()) == expected


def test_blocks_are_full_and_contiguous_and_sources_meet_targets(pieces):
    assert set(pieces.source) == {"web", "books", "none"}
    by_slot = pieces.groupby("slot")
    assert (by_slot.source.nunique() == 1).all()
    assert (by_slot.words.cumsum() - pieces.words == pieces.offset).all()
    assert (
        pieces.groupby(["row", "epoch"]).words.cumsum() - pieces.words == pieces.start
    ).all()
    for _, group in pieces.groupby("source"):
        assert group.words.sum() == int(group.target.iloc[0] + 0.5)
        assert set(group.groupby("slot").words.sum().iloc[:-1]) == {16}
        assert (
            group.epoch.is_monotonic_increasing
            and not group.doc_id.is_monotonic_increasing
        )


def test_source_proportions_are_stable_across_schedule(pieces):
    schedule = pieces.groupby("slot").source.first().to_numpy()
    assert len(schedule) > 700
    for source in set(schedule):
        drift = np.cumsum((schedule == source) - np.mean(schedule == source))
        assert np.ptp(drift) < 5


def test_document_order_matches_plan_regardless_of_partitioning(
    docs, pieces, monkeypatch
):
    monkeypatch.setattr(mixing, "_LEAST_WORDS_PER_TASK", 3000)
    midpoint = (pieces["size"] - 1) // 2
    expected = pieces.doc_id[
        (pieces.start <= midpoint) & (midpoint < pieces.start + pieces.words)
    ]
    repartitioned_df = docs.repartition(5).withColumn("slot", F.lit("extra"))
    mixed_df = mix_documents(repartitioned_df, named_weights(WEIGHTS), SETTINGS)
    assert mixed_df.columns == repartitioned_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == expected.tolist()


def test_duplicate_rows_count_as_separate_documents(spark):
    docs_df = documents(spark, [(None, "two words", None, None)] * 3)
    assert (
        mix_documents(docs_df, cyclic_weights([1]), MixSettings(volume=2)).count() == 6
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).usage().collect() == []
