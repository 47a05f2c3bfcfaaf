import pytest
from pyspark.sql import functions as F

from fleetodds.operators import joins
from fleetodds.operators.staging import create_local_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN string(id) ELSE 'hot' END AS key"
    )
    return spark.range(0, 2400, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return create_local_dataframe(
        spark, [("hot", 1), (None, 2), ("7", 3), ("unused", 4)], "key string, n int"
    )


@pytest.mark.parametrize(
    "how, size", [("inner", 2001), ("left", 2400), ("semi", 2001), ("anti", 399)]
)
def test_salted_join_matches_broadcast_join(rows, lookup, how, size):
    broadcast_result = joins.lookup_join(rows, lookup, ["key"], how).toArrow()
    assert broadcast_result.num_rows == size
    assert_same_rows(
        joins.salted_join(rows, lookup, ["key"], how).toArrow(), broadcast_result
    )


def test_large_lookup_is_not_broadcast_and_skewed_keys_are_salted(
    rows, lookup, scattered, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    joined_df = joins.lookup_join(rows, lookup, ["key"])
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    partitions_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert partitions_pdf.task[partitions_pdf.key == "hot"].nunique() >= 4


@pytest.mark.parametrize("inline_limit", [0, 10])
def test_inline_and_join_based_category_mappings_match(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(joins, "MAX_INLINE_ENTRIES", inline_limit)
    mappings = [{"a'\\\"": 0.1, "": 2.0, None: 3.0}, {"": 4.0}]
    texts = ["a'\\\"", "", None, "unseen"]
    df = create_local_dataframe(
        spark, [(n, text) for n in (0, 1) for text in texts], "n int, text string"
    )
    mapping_sets = [[mapping] for mapping in mappings]
    mapped_rows = joins.map_categories(
        df, ["text"], mapping_sets, "as_", "double", "n", "-1"
    ).collect()
    assert len(mapped_rows) == 8
    assert all(row.as_text == mappings[row.n].get(row.text, -1) for row in mapped_rows)
