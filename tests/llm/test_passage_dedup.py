"""Tests for passage deduplication using content-defined chunking and a sparse suffix array."""

import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetodds.llm import chunk_dedup
from fleetodds.llm.chunk_dedup import (
    GEAR_TABLE,
    chunk_offsets,
    drop_repeated_chunks,
    gear_hashes,
)
from fleetodds.llm.suffix_dedup import drop_repeated_passages
from fleetodds.sources import scratch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edited,
    prose,
    rank,
    words,
)

PASSAGE = prose("passage", 60)


def chunks(data: bytes, radius=20):
    """Return (bytes, start, end) for each chunk."""
    offsets = chunk_offsets(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), radius
    )
    return [(data[start:end], start, end) for start, end in pairwise(offsets.tolist())]


def windows(data: bytes, width):
    """Return (space-joined words, start, end) for each sliding word window."""
    matches = list(re.finditer(rb"\S+", data))
    tokens = [match[0] for match in matches]
    return [
        (
            b" ".join(tokens[n : n + width]),
            matches[n].start(),
            matches[n + width - 1].end(),
        )
        for n in range(len(matches) - width + 1)
    ]


def byte_windows(data: bytes, width=100):
    """Return (bytes, start, end) for each sliding byte window.

    Offsets snap inward to a nearby word boundary, falling back to a character boundary.
    """
    endpoints = {0, len(data)}
    char_boundaries = endpoints | {
        n for n, byte in enumerate(data) if byte & 0xC0 != 0x80
    }
    word_starts = endpoints | {word.start() for word in re.finditer(rb"\S+", data)}
    word_ends = endpoints | {
        n for match in re.finditer(rb"\s", data) for n in match.span()
    }

    def snap_offset(offset, step, word_boundaries):
        candidates = range(offset, offset + step * (width // 4 + 1), step)
        return next(
            n
            for allowed in (word_boundaries, char_boundaries)
            for n in candidates
            if n in allowed
        )

    return [
        (
            data[n : n + width],
            snap_offset(n, 1, word_starts),
            snap_offset(n + width, -1, word_ends),
        )
        for n in range(len(data) - width + 1)
    ]


def brute_force_passage_dedup(rows, get_windows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    canonical_ranks = {}
    for doc_id, data in sorted(encoded, key=lambda row: rank(row[0])):
        spans = []
        for content, start, end in get_windows(data):
            if canonical_ranks.setdefault(content, rank(doc_id)) < rank(doc_id):
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
                )
        spans = tuple(spans)
        for start, end in reversed(spans):
            data = data[:start] + data[end:]
        yield doc_id, data.decode(), spans, sum(end - start for start, end in spans)


def result(df):
    rows = df.collect()
    return Counter(
        (r.doc_id, r.text, tuple(r.removed_spans), r.removed_bytes) for r in rows
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    long_text = prose("long", 40_000)
    base_text = prose("base", 300)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(300))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{prose(n, rng.randrange(70))} {PASSAGE}\n{prose(-n, n % 9)}"
            for n in range(1, 60)
        ),
        *(edited(base_text, rng.sample(range(300), 5), f"e{n}") for n in range(20)),
        PASSAGE.replace(" ", " \n\t"),
        *("ha " * 3000, "x " + "ha " * 70, "to be " * 90, "be to " * 40),
        f"{prose('own', 80)} " * 2,
        *(cjk_text, "a" + cjk_text, long_text, f"before {long_text} after"),
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, PASSAGE),
        (ids[30], base_text),
        *[(600, prose("twice", 90))] * 2,
    ]


@pytest.fixture
def odd_docs(spark, odd_rows):
    extra_columns = dict.fromkeys(
        ["found", "start", "block", "wanted", "removed_bytes"], F.lit("extra")
    )
    return create_documents_df(spark, odd_rows).withColumns(extra_columns)


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Record the input column names of each shuffle planned for a scratch table write."""
    shuffle_columns = []
    original_write = scratch._write

    def write_spy(directory, df, *args, **kwargs):
        df.explain("formatted")
        for columns in re.findall(
            r"\d\) Exchange\nInput (.*)", capsys.readouterr().out
        ):
            shuffle_columns.append(set(re.findall(r"(\w+)#", columns)))
        return original_write(directory, df, *args, **kwargs)

    monkeypatch.setattr(scratch, "_write", write_spy)
    return shuffle_columns


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(PASSAGE.encode(), np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000).encode()
    original_chunks = {chunk for chunk, *_ in chunks(text)}
    assert all(len(chunk) > 20 for chunk in original_chunks)
    assert 35 < len(text) / len(original_chunks) < 50
    for offset in (0, 777, 5000):
        edited_chunks = {
            chunk for chunk, *_ in chunks(text[:offset] + b"xyz" + text[offset:])
        }
        assert len(original_chunks - edited_chunks) <= 3


def test_repeated_word_produces_identical_chunks():
    chunk_counts = Counter(chunk for chunk, *_ in chunks(b"ha " * 500)[1:-1])
    assert list(chunk_counts) == [b"ha " * 7] and chunk_counts.total() > 60


def test_chunk_dedup_matches_brute_force_on_edge_case_rows(odd_docs, odd_rows):
    assert result(drop_repeated_chunks(odd_docs)) == Counter(
        brute_force_passage_dedup(odd_rows, byte_windows)
    )


def test_staged_texts_are_searched_without_reshuffling(spark, shuffles):
    rows = [(n, f"{prose(n, 30)} {PASSAGE}") for n in range(3)]
    tables_before = spark.catalog.listTables()
    deduped_df = drop_repeated_chunks(create_documents_df(spark, rows))
    assert result(deduped_df) == Counter(brute_force_passage_dedup(rows, byte_windows))
    assert shuffles and not any("text" in columns for columns in shuffles)
    assert spark.catalog.listTables() == tables_before


def test_preserves_null_id_short_text_and_duplicate_rows(spark):
    shared_text = "".join(random.Random(3).choices(ascii_lowercase, k=100))
    rows = [
        (n, text)
        for n in (None, 1, 1, 2)
        for text in (None, "", shared_text[1:], shared_text, PASSAGE)
    ]
    deduped_df = drop_repeated_chunks(create_documents_df(spark, rows))
    assert result(deduped_df) == Counter(brute_force_passage_dedup(rows, byte_windows))


def test_unmatched_digests_are_not_staged_for_second_shuffle(spark, monkeypatch):
    row_counts, original_write = [], scratch._write

    def write_spy(*args, **kwargs):
        staged_df = original_write(*args, **kwargs)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(scratch, "_write", write_spy)
    drop_repeated_chunks(
        create_documents_df(spark, [(n, prose(n, 200)) for n in range(20)])
    )
    assert row_counts and not any(row_counts)


def test_frequent_chunk_is_salted_except_in_first_and_last_documents():
    ids = random.Random(1).sample(range(50), 50)
    batch = pa.record_batch(
        {"doc_key": ids, "text_hash": [-7] * 50, "text": [PASSAGE] * 50}
    )
    (chunk_batch,) = chunk_dedup._emit_chunks(20, 100, [batch])
    unsalted_counts = Counter(
        row["doc_key"] for row in chunk_batch.to_pylist() if row["salt"] <= 0
    )
    assert unsalted_counts == dict.fromkeys([0, 1, 49], len(chunk_batch) // 50)


def test_salted_rows_match_first_occurrence_across_partitions(spark, scattered):
    def make_text(n):
        return " ".join(f"{prose(f'{n}-{i}', 3)} {PASSAGE}" for i in range(4))

    rows = [(n, make_text(n)) for n in range(40)]
    rows += [
        (0, make_text(40)),
        rows[7],
        (None, make_text(41)),
        (41, f"{prose('own', 40)} " * 6),
    ]
    deduped_df = drop_repeated_chunks(create_documents_df(spark, rows))
    assert result(deduped_df) == Counter(brute_force_passage_dedup(rows, byte_windows))


@pytest.mark.parametrize("letters", [2, 3])
def test_fully_removes_duplicate_passages_of_51_short_words(spark, letters):
    def make_passage(seed):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=letters)) for _ in range(51)
        )

    def make_text(n, passage):
        delimiter = "AZ"[n // 200]
        return f"{prose(f'a{n}', n % 40)}{delimiter} {passage}{delimiter}{prose(f'z{n}', n % 7)}"

    rows = [(n, make_text(n, f"{make_passage(n % 200)} ")) for n in range(400)]
    deduped_rows = (
        drop_repeated_chunks(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(deduped_rows) == rows[:200] + [
        (n, make_text(n, "")) for n in range(200, 400)
    ]


def test_minimum_match_length_is_100_bytes(spark):
    shared_text = "".join(random.Random(3).choices(ascii_lowercase, k=100))
    # The first document contains only the middle of the shared text, so it is not a full match.
    rows = [
        (1, f"A{shared_text[5:95]}A"),
        (2, f"B{shared_text}B"),
        (3, f"C{shared_text}C"),
        (4, f"D{shared_text[1:]}D"),
    ]
    expected = [(*row, (), 0) for row in rows if row[0] != 3] + [
        (3, "CC", ((1, 101),), 100)
    ]
    assert result(drop_repeated_chunks(create_documents_df(spark, rows))) == Counter(
        expected
    )


@pytest.mark.parametrize("radius, min_bytes", [(2, 16), (4, 45), (200, 45)])
def test_finds_all_duplicates_regardless_of_chunk_size(spark, radius, min_bytes):
    rng = random.Random(9)
    fragments = [
        *(prose(n, 3) for n in range(6)),
        "中文没有空格",
        "\U0001f69a",
        " \n",
        "aaaaaaaa",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(150)
    ]
    expected = Counter(
        brute_force_passage_dedup(rows, lambda data: byte_windows(data, min_bytes))
    )
    assert (
        result(
            drop_repeated_chunks(create_documents_df(spark, rows), radius, min_bytes)
        )
        == expected
    )


@pytest.mark.parametrize("operator", [drop_repeated_chunks, drop_repeated_passages])
def test_detects_51_word_duplicates_and_leaves_other_texts_unchanged(spark, operator):
    def make_text(n):
        return f"{prose(f'a{n}', n % 40)} {prose(f'shared{n % 300}', 51)} {prose(f'z{n}', n % 7)}"

    deduped_rows = operator(
        create_documents_df(spark, [(n, make_text(n)) for n in range(600)])
    ).collect()
    assert {
        row.doc_id for row in deduped_rows if row.text != make_text(row.doc_id)
    } == set(range(300, 600))


def test_minimum_match_length_is_50_words(spark):
    at_threshold = " ".join(words(PASSAGE)[:50])
    below_threshold = " ".join(words(PASSAGE)[5:54])
    rows = [
        (1, PASSAGE),
        (2, f"é {at_threshold} end"),
        (3, f"start {below_threshold} end"),
    ]
    n_bytes = len(at_threshold.encode())
    expected = [
        (*rows[0], (), 0),
        (2, "é  end", ((3, 3 + n_bytes),), n_bytes),
        (*rows[2], (), 0),
    ]
    assert result(drop_repeated_passages(create_documents_df(spark, rows))) == Counter(
        expected
    )


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_suffix_dedup_matches_brute_force_on_edge_case_rows(
    odd_docs, odd_rows, block_bytes
):
    expected = Counter(
        brute_force_passage_dedup(odd_rows, lambda data: windows(data, 50))
    )
    assert result(drop_repeated_passages(odd_docs, block_bytes=block_bytes)) == expected


@pytest.mark.parametrize("prefix_words", [2, 20])
def test_finds_matches_between_non_adjacent_suffixes(spark, prefix_words):
    rng = random.Random(7)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(120)]
    deduped_df = drop_repeated_passages(
        create_documents_df(spark, rows), 8, prefix_words, block_bytes=2000
    )
    assert result(deduped_df) == Counter(
        brute_force_passage_dedup(rows, lambda data: windows(data, 8))
    )


@pytest.mark.parametrize("operator", [drop_repeated_chunks, drop_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, operator, rows):
    assert result(operator(create_documents_df(spark, rows))) == Counter(
        (n, t or "", (), 0) for n, t in rows
    )
