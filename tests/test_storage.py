"""Tests for scratch directory resolution and overwrite semantics."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fleetodds.operators.staging import get_shared_scratch_dir
from fleetodds.sources.folders import resolve_output_dir
from fleetodds.sources.scratch import stage_table, working_tables
from fleetodds.sources.sinks import overwrite_table, write_csv, write_once
from tests.builders import read_csv_rows


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_scratch_dir_has_no_local_fallback():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overwrite_replaces_only_spark_output(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            overwrite_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def test_write_once_does_not_overwrite_existing_table(spark, tmp_path):
    assert write_once(spark, str(tmp_path), lambda: spark.range(1)).count() == 1
    assert write_once(spark, str(tmp_path), lambda: spark.range(2)).count() == 1


def test_csv_output_preserves_text_exactly(spark, tmp_path):
    texts = [" padded ", 'a "quote", a comma', "back\\slash", "two\nlines", ""]
    write_csv(
        spark.createDataFrame(enumerate(texts), "n int, text string"), str(tmp_path)
    )
    assert [row["text"] for row in read_csv_rows(tmp_path)] == texts


def test_context_exit_deletes_working_tables_and_preserves_staged_tables(spark):
    original_conf = spark.conf.getAll
    with working_tables(spark) as stage:
        working_df = stage(spark.range(6).selectExpr("id % 2 AS half", "id"), ["half"])
        staged_df = stage_table(working_df.filter("half = 1"))
        working_file, *_ = (Path(urlparse(uri).path) for uri in working_df.inputFiles())
        assert working_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
    assert not working_file.exists()
    assert sorted(staged_df.collect()) == [(1, 1), (1, 3), (1, 5)]
    assert spark.conf.getAll == original_conf
