"""Tests for the LLM jobs on sample tables and the corpus pipeline on edge-case rows."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetodds.llm import jobs
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.sources.scratch import stage_table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def texts(larger_sample_dir):
    return (
        pd.read_parquet(Path(larger_sample_dir, "documents.parquet"))
        .set_index("doc_id")
        .text
    )


def encode_texts(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts.index, encodings)}


def write_data_dir(spark, data_dir, docs_df):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = create_local_dataframe(
        spark, [(1, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_token_counts(spark, larger_sample_dir, texts, byte_tokenizer):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 512)
        for doc_id, token_ids in encode_texts(byte_tokenizer, texts).items()
    ]
    assert sorted(jobs.token_counts(spark, larger_sample_dir).collect()) == sorted(
        expected
    )


def test_sequence_packing(spark, larger_sample_dir, texts, word_tokenizer):
    token_ids = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in encode_texts(word_tokenizer, texts).items()
    }
    pieces = jobs.sequence_packing(spark, larger_sample_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens / (4096 * len({piece.sequence_id for piece in pieces})) > 0.99


def test_quality_verdicts_agree_with_labels(spark, larger_sample_dir):
    labels = pd.read_parquet(Path(larger_sample_dir, "labels.parquet"))
    labeled_verdicts = (
        jobs.quality_verdicts(spark, larger_sample_dir).toPandas().merge(labels)
    )
    pass_rates = (
        labeled_verdicts[~labeled_verdicts.base_failed].groupby("quality").kept.mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.6


def test_embedding_neighbours_meet_recall_target(spark, larger_sample_dir):
    embeddings = pd.read_parquet(Path(larger_sample_dir, "embeddings.parquet"))
    vec_ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = vec_ids[np.argsort(-scores, axis=1)[:, :20]]
    expected = {
        (query, n)
        for query, ids in zip(vec_ids, top_k_ids)
        if query % 20 == 0
        for n in ids
    }
    neighbours = jobs.embedding_neighbours(spark, larger_sample_dir).collect()
    actual = {(row.query_id, row.vec_id) for row in neighbours}
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


def test_line_dedup_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(jobs.load_sql_statement("line_dedup"), larger_sample_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(jobs.line_dedup(spark, larger_sample_dir).toArrow(), expected)


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_pipeline_stage_transforms_edge_case_rows(spark, tmp_path):
    footer = prose("footer", 9)
    long_text = prose("long", 20_000)
    rows = [(n, f"{prose(n, 100)}\n{footer}", "en", "ab"[n % 2]) for n in range(10)]
    rows += [
        (10, f"{prose(0, 100)} more", None, None),
        (None, long_text, None, None),
        rows[3],
    ]
    rows += [(20 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    extra_columns = [
        "n_lines",
        "original",
        "row",
        "found",
        "kept",
        "size",
        "document",
        "ids",
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(extra_columns, F.lit("extra"))
    )
    data_dir = write_data_dir(spark, tmp_path, docs_df)
    results = {}
    current_df = docs_df
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs_df.dtypes
        current_df = stage_table(run_stage(spark, current_df, data_dir))
        results[stage_name] = current_df.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert (
        count_ids("quality_rules")
        == Counter([*range(11), None, 3])
        == count_ids("line_dedup")
    )
    assert [row.doc_id for row in results["line_dedup"] if footer in row.text] == [9]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert count_ids("near_dedup") == Counter([*range(10), None])
    assert count_ids("source_mix") == Counter([*range(10), *range(10), None])
    assert all(
        row[name] == "extra" for row in results["source_mix"] for name in extra_columns
    )
    assert Counter(
        row.doc_id for row in results["packing"] if row.start == 0
    ) == count_ids("source_mix")


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, documents(spark, []))
    )
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
