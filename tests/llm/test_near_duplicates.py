"""Tests that signatures estimate the probability Jaccard index and clusters match brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetodds.llm import near_duplicates
from fleetodds.llm.components import connected_components, links_in_groups
from fleetodds.llm.distinctive import find_dissimilar_texts
from fleetodds.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from fleetodds.llm.probminhash import (
    ExactSimilarityMatcher,
    ShingleBags,
    probability_jaccard,
    compute_signatures,
)
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.sources.scratch import working_tables
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edited,
    prose,
    rank,
    words,
)


def shingles(text, width=5):
    tokens = words(text)
    return Counter(
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    )


def similarity(x, y):
    if x.keys().isdisjoint(y):
        return 0
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(u / a, v / b) for (u, v), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for u, v in edges:
        components |= dict.fromkeys(
            components[u] | components[v], components[u] | components[v]
        )
    return components


def brute_force_clusters(rows):
    bags = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [(a, b) for a, b in pairs if similarity(bags[a], bags[b]) >= 0.8 - 1e-12]
    for index, cluster in find_connected_components(range(len(rows)), edges).items():
        yield rows[index][0], min((rows[n][0] for n in cluster), key=rank), len(cluster)


@pytest.fixture(scope="module")
def weighted_texts():
    rng = random.Random(1)
    return [
        " ".join(rng.choices("abcdefgh", k=rng.randrange(1, 60))) for _ in range(12)
    ]


def test_exact_and_estimated_similarity_match_reference(weighted_texts):
    bags = ShingleBags.of(pa.array(weighted_texts), 1)
    signatures = compute_signatures(bags, 4096)
    for a, b in combinations(range(len(bags)), 2):
        expected = similarity(
            shingles(weighted_texts[a], 1), shingles(weighted_texts[b], 1)
        )
        assert probability_jaccard(bags, a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_upper_bound_pruning_has_no_false_negatives(weighted_texts):
    matcher = ExactSimilarityMatcher(1, 0.6, pa.array(weighted_texts))
    bags = [shingles(text, 1) for text in weighted_texts]
    for probe in range(len(bags) - 1):
        candidates = np.arange(probe + 1, len(bags))
        expected = [n for n in candidates if similarity(bags[probe], bags[n]) >= 0.6]
        assert matcher(probe, candidates).tolist() == expected


def test_early_termination_preserves_signature_minima():
    left = " ".join(f"l{n}" for n in range(900))
    right = " ".join(f"r{n}" for n in range(30))
    bags = ShingleBags.of(pa.array([left, right, f"{left} {right}"]), 1)
    left_sig, right_sig, union_sig = compute_signatures(bags, 192)
    assert ((union_sig == left_sig) | (union_sig == right_sig)).all()
    assert (
        compute_signatures(ShingleBags.of(pa.array([right]), 1), 192)[0] == right_sig
    ).all()


@pytest.mark.parametrize(
    "settings", [NearDuplicateSettings(), NearDuplicateSettings(block_bytes=6000)]
)
def test_clusters_match_brute_force(spark, settings):
    rng = random.Random(2)
    hub_text = prose("hub", 200)
    chain_text = prose("chain", 200)
    long_text = prose("long", 30_000)
    # Replacing 1 of 49 words changes 5 of 45 shingles: similarity is exactly 0.8 (lower with 48).
    at_threshold = prose("close", 49)
    below_threshold = prose("apart", 48)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " a\n",
            "a b",
            "b a",
            at_threshold,
            edited(at_threshold, [20], "x"),
            below_threshold,
            edited(below_threshold, [20], "x"),
        ),
        *(
            edited(hub_text, rng.sample(range(200), n % 8), f"hub{n}")
            for n in range(70)
        ),
        *(edited(chain_text, range(5, 5 + 18 * n, 6), "chain") for n in range(10)),
        *(f"{prose('template', 80)} {prose(n, 12)}" for n in range(25)),
        *(
            "ha " * 500 + "one",
            "ha " * 90 + "two",
            "ha " * 6 + "three",
            long_text,
            f"{long_text} more",
        ),
    ]
    ids = rng.sample(range(-9, 900), len(texts))
    rows = [
        *zip(ids, texts),
        (None, hub_text),
        (None, "nameless"),
        (None, chain_text),
        (ids[-1], "same id"),
    ]
    rows += [(1000, prose("twice", 30))] * 2
    docs_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["node", "class_id"], F.lit("extra"))
    )
    clusters = near_duplicate_classes(docs_df, settings).collect()
    assert Counter(row[:3] for row in clusters) == Counter(brute_force_clusters(rows))
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in clusters)


def test_long_revision_chain_has_bounded_candidate_groups(spark, monkeypatch):
    # Shifting a 100-word window by 4 gives a similarity of 0.92. The single shift by 12 gives 0.78,
    # which passes the signature check and must be rejected by exact text comparison.
    starts = [*range(0, 6000, 4), *range(6008, 12008, 4)]
    rows = [(start, " ".join(f"w{start + n}" for n in range(100))) for start in starts]
    max_group_sizes = []

    def links_in_groups_spy(members_df, *args):
        max_group_sizes.append(members_df.select(F.max("n_rows")).first()[0])
        return links_in_groups(members_df, *args)

    monkeypatch.setattr(near_duplicates, "links_in_groups", links_in_groups_spy)
    clusters = near_duplicate_classes(create_documents_df(spark, rows)).collect()
    expected = [(start, 0 if start < 6000 else 6008, 1500) for start in starts]
    assert sorted(row[:3] for row in clusters) == expected
    # A text shares shingles with 23 others on each side.
    assert max(max_group_sizes) <= 47


def test_skewed_bucket_from_shared_template_preserves_clusters(spark):
    def make_page(name, n_unique_words):
        return " ".join(
            [prose("template", 100), *(f"{name}-{n}" for n in range(n_unique_words))]
        )

    # Pages with 14 unique words connect only through the page with 8; those with 20 stay isolated.
    # The revisions are the most central texts, so these edges must be found among unmatched pages.
    texts = [
        make_page("short", 8),
        *(make_page(n, 14 if n % 2 else 20) for n in range(80)),
        *(f"{make_page('revised', 18)} revision-{n}" for n in range(40)),
    ]
    rows = list(enumerate(texts))
    settings = NearDuplicateSettings(block_bytes=6000, crowded_bucket=10)
    clusters = near_duplicate_classes(
        create_documents_df(spark, rows), settings
    ).collect()
    assert Counter(row[:3] for row in clusters) == Counter(brute_force_clusters(rows))
    assert {row.class_size for row in clusters} == {1, 40, 41}


def test_texts_at_threshold_are_not_marked_dissimilar(spark):
    # Two texts with eight shared words and one unique word each have a similarity of exactly 0.8.
    suffixes = {1: "p", 2: "q", 3: "r s", 4: "t t", 5: "u v", 6: "u v w"}
    rows = [(node, f"a b c d e f g h {suffix}") for node, suffix in suffixes.items()]
    texts_df = create_local_dataframe(
        spark, [*rows, rows[0], rows[2], (7, "")], "node long, text string"
    )
    assert sorted(find_dissimilar_texts(texts_df, 1, 0.8).collect()) == [
        (3,),
        (4,),
        (7,),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    extra_columns = dict.fromkeys(["row", "doc_key", "is_duplicate", "a.b"], F.lit("x"))
    docs_df = create_documents_df(spark, [*rows, (None, "own")]).withColumns(
        extra_columns
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(*row, *"xxxx") for row in (rows[1], rows[4], (None, "own"))]
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)


def test_connected_components_across_many_shards(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(2000, 2060)),
        (3001, 3000),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    ]
    with working_tables(spark) as stage:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "node long, root long"), stage, 25
        )
        assert sorted(components_df.collect()) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
