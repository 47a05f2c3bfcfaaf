"""Tests for text quality signals, binomial tests and the cutoffs' false rejection guarantee."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetodds.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from fleetodds.llm.quality import (
    choose_cutoff,
    evaluate_quality,
    filter_quality_documents,
)
from fleetodds.operators.staging import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, words


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def generate_prose_with_symbols(seed, symbol_ratio):
    """Generate synthetic prose with a symbol appended to the given fraction of words."""
    return " ".join(
        w + "#" * (n < 100 * symbol_ratio)
        for n, w in enumerate(words(prose(seed, 100)))
    )


def compute_base_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def test_computes_base_signals_for_edge_cases_without_labels(spark):
    repeated_text = f"{prose(0, 15)} x {prose(0, 15)} "
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(1, size) for size in (7, 8, 19, 20, 400_000)),
        *("ha " * size for size in (8, 9, 50_000)),
        repeated_text + prose(2, 69),
        repeated_text + prose(2, 68),
        "a\nb\na\n \n \na \n\na\r\na",
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [(None, repeated_text, "en", None), rows[-1], rows[-1]]
    verdicts = evaluate_quality(
        documents(spark, rows), create_labels_df(spark, [])
    ).verdicts.collect()
    signal_names = list(compute_base_signals(""))
    actual = Counter(
        (row.doc_id, *(row[name] for name in signal_names)) for row in verdicts
    )
    assert actual == Counter(
        (row[0], *compute_base_signals(row[1]).values()) for row in rows
    )
    assert all(row.kept != row.base_failed for row in verdicts)


def test_computes_extended_signals_and_worst_rule(spark):
    docs = documents(
        spark, [(1, "so so so A ÉTÉ! 42 - so", "en", None), (2, "so", "en", None)]
    )
    verdicts = evaluate_quality(docs.coalesce(1), create_labels_df(spark, [])).verdicts
    columns = "doc_id n_capital_words n_letterless_words n_top_word n_echo_words worst_rule severity"
    assert sorted(verdicts.select(columns.split()).collect()) == [
        (1, 1, 2, 4, 2, "top_word", 2.5),
        (2, 0, 0, 1, 0, "top_word", 5.0),
    ]


def test_binomial_cdf_and_clopper_pearson_upper_bound():
    exact = sum(math.comb(60, k) * 0.05**k * 0.95 ** (60 - k) for k in range(3))
    assert binomial_cdf(2, 60, 0.05) == pytest.approx(exact)
    assert binomial_cdf(0, 0, 0.05) == 1
    assert binomial_cdf(50_000, 1_000_000, 0.05) == pytest.approx(0.5, abs=0.01)
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert clopper_pearson_upper_bound(3, 100, 0.025) == pytest.approx(
        0.08518, abs=1e-5
    )


def test_cutoff_requires_at_least_59_good_labels():
    levels = np.array([-8, 25])
    bad_counts = np.array([0, 10])
    assert (
        choose_cutoff(levels, np.array([59, 0]), bad_counts, 0.05, 0.05)["max_level"]
        == 8
    )
    assert "max_level" not in choose_cutoff(
        levels, np.array([58, 0]), bad_counts, 0.05, 0.05
    )


def test_false_rejection_bound_holds_when_bad_labels_lower_cutoff():
    rng = np.random.default_rng(0)
    levels = np.arange(-8, 26)
    level_probs = 0.85 ** np.arange(len(levels))
    level_probs /= level_probs.sum()
    bad_counts = np.full(len(levels), 1000)
    samples = rng.multinomial(400, level_probs, size=300)
    cutoffs = [
        choose_cutoff(levels, good_counts, bad_counts, 0.05, 0.1)["max_level"]
        for good_counts in samples
    ]
    true_rates = np.array([level_probs[levels > cutoff].sum() for cutoff in cutoffs])
    assert np.mean(true_rates > 0.05) <= 0.1
    assert true_rates.mean() > 0.025


def test_cutoffs_are_calibrated_per_stratum(spark):
    source_specs = {
        "plain": ("prose", 0, 1, 120),
        "spam": ("prose", 0.3, 0, 20),
        "code": (None, 0.3, 1, 120),
        "noise": (None, 1, 0, 20),
        "rare": ("rare", 0, 1, 70),
        "rare spam": ("rare", 1, 0, 5),
        "unlabelled spam": ("prose", 0.3, None, 5),
    }
    rows, labels = [], [(None, 1), (-1, 0)]
    for source, (lang, symbol_ratio, quality, count) in source_specs.items():
        for doc_id in range(len(rows), len(rows) + count):
            rows.append(
                (
                    doc_id,
                    generate_prose_with_symbols(doc_id, symbol_ratio),
                    lang,
                    source,
                )
            )
            labels += [(doc_id, quality)] * 2
    rows += [
        (1000 + n, generate_prose_with_symbols("copy", 0), "rare", "copies")
        for n in range(100)
    ]
    labels += [(1000 + n, 1) for n in range(100)]
    extra_columns = dict.fromkeys(
        ["kept", "stratum", "unwanted", "n_words", "quality"], F.lit("extra")
    )
    docs, labels = documents(spark, rows).withColumns(extra_columns), create_labels_df(
        spark, labels
    )

    filtered_df = filter_quality_documents(docs, labels)
    assert filtered_df.columns == docs.columns
    expected = {"plain": 120, "code": 120, "rare": 70, "rare spam": 5, "copies": 100}
    assert Counter(row.source for row in filtered_df.collect()) == expected
    cutoffs = {
        row.stratum: row for row in evaluate_quality(docs, labels).cutoffs.collect()
    }
    assert cutoffs["prose"].limit_factor < 3 <= cutoffs[None].limit_factor
    assert cutoffs[None].false_rejection_bound == pytest.approx(
        1 - (0.05 / 3) ** (1 / 120)
    )
    # 71 labels suffice for one stratum, but the Bonferroni correction for three requires 80.
    assert (cutoffs["rare"].n_good, cutoffs["rare"].limit_factor) == (71, None)


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_quality_documents(
            documents(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
