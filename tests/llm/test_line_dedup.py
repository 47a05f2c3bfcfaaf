"""Tests that line deduplication matches brute force despite Bloom filter false positives."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetodds.llm import bloom
from fleetodds.llm.line_dedup import drop_repeated_lines
from fleetodds.sources.scratch import stage_table
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose, rank

FOOTER = "All rights reserved by nobody"
ACCENTED_LINE = "é" * 20


def brute_force_line_dedup(rows, select_rank):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ranks_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ranks_by_line[normalize(line)].add(rank(doc_id))
    canonical_ranks = {
        k: select_rank(ranks)
        for k, ranks in ranks_by_line.items()
        if len(k) >= 20 and len(ranks) >= 3
    }
    for doc_id, text in rows:
        lines, doc_rank = (text or "").split("\n"), rank(doc_id)
        retained_lines = [
            line
            for line in lines
            if canonical_ranks.get(normalize(line), doc_rank) == doc_rank
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def result(df):
    return Counter(
        map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


def test_keeps_duplicate_lines_only_in_first_document(spark):
    rows = [
        (1, f"{FOOTER}\none\n{FOOTER}"),
        (2, f"two\n \t{FOOTER.upper()}\r\n"),
        (3, FOOTER),
    ]
    expected = [(*rows[0], 3, 0), (2, "two\n", 3, 1), (3, "", 1, 1)]
    assert result(drop_repeated_lines(create_documents_df(spark, rows))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "keep, pick, filter_bytes",
    [("first", min, 2**20), ("last", max, 5000), ("last", max, 1)],
)
def test_edge_case_rows_match_brute_force(spark, keep, pick, filter_bytes):
    rng = random.Random(3)
    common_lines = [
        FOOTER,
        f" {FOOTER}",
        ACCENTED_LINE,
        ACCENTED_LINE.upper(),
        ACCENTED_LINE[1:],
        "",
        " " * 30,
    ]
    lines = common_lines * 10 + [prose(n, 8) for n in range(150)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(80)]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, f"{FOOTER}\nshort\n" * 30_000])]
    rows += [
        (None, ACCENTED_LINE),
        (None, None),
        (5, FOOTER),
        *[(200, prose("own", 9))] * 3,
    ]
    extra_columns = dict.fromkeys(
        ["found", "line", "digest", "doc_key", "N_LINES"], F.lit("extra")
    )
    docs_df = create_documents_df(spark, rows).withColumns(extra_columns)
    deduped_df = drop_repeated_lines(docs_df, keep=keep, max_filter_bytes=filter_bytes)
    assert result(deduped_df) == Counter(brute_force_line_dedup(rows, pick))
    assert deduped_df.columns == [*docs_df.columns[:-1], "n_lines", "n_dropped"]


@pytest.mark.parametrize("max_filter_bytes", [2**20, 0])
def test_bloom_finds_all_duplicates_with_few_false_positives(
    spark, monkeypatch, plan_of, max_filter_bytes
):
    for name in ("_SLICE_BYTES", "_DIGESTS_PER_SHARD", "_ROWS_PER_BLOCK"):
        monkeypatch.setattr(bloom, name, 2048)
    digest_expr = "unhex(sha2(string(IF(id = 501, 500, id % 19900)), 256)) AS digest"
    digests_df = spark.range(20_000, numPartitions=6).selectExpr("id", digest_expr)
    plans = []

    def record_plan_and_stage(df):
        plans.append(plan_of(df))
        return stage_table(df)

    candidate_ids = {
        row.id
        for row in bloom.find_duplicate_candidates(
            digests_df, max_filter_bytes, record_plan_and_stage
        ).collect()
    }
    assert {*range(100), 500, 501, *range(19_900, 20_000)} <= candidate_ids
    assert len(candidate_ids) < 600
    # Only sharded filters need shuffles: one for the lookups and one for their results.
    assert [plan.count("Exchange") for plan in plans] == (
        [0] if max_filter_bytes else [1, 1]
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
