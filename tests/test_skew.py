from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsemill.operators import skew
from pulsemill.operators.skew import salt_join_sides, salted_join


def keyed_frame(spark, value_col: str, rows_per_key: dict):
    rows = [
        (key, n) for key, row_count in rows_per_key.items() for n in range(row_count)
    ]
    return spark.createDataFrame(
        rows + rows[:3], f"key string, {value_col} int"
    ).coalesce(2)


@pytest.fixture
def sides(spark):
    left = keyed_frame(
        spark,
        "one",
        {"both": 200, "left": 300, "right": 2, "lone": 90, "": 3, None: 70},
    )
    return left, keyed_frame(
        spark, "other", {"both": 150, "left": 1, "right": 120, "": 2, None: 70}
    )


@pytest.mark.parametrize("tile_rows", [20, 1000])
def test_salted_join_matches_unsalted_join(sides, tile_rows):
    left, right = sides
    salted_df = salted_join(left, right, ["key"], tile_rows)
    expected_df = left.join(right, "key")
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_salt_buckets_are_bounded_and_cold_keys_are_not_replicated(sides):
    for input_df, salted_df in zip(
        sides, salt_join_sides(*sides, ["key"], tile_rows=20)
    ):
        assert (
            salted_df.groupBy("key", "_tile").count().agg(F.max("count")).first()[0]
            <= 40
        )
        assert (
            salted_df.filter("key = ''").count() == input_df.filter("key = ''").count()
        )


def test_salted_key_count_is_capped_by_broadcast_threshold(sides, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    left, _ = salt_join_sides(*sides, ["key"], tile_rows=20)
    assert {row.key for row in left.filter("_tile > 0").collect()} == {"left"}


def test_salted_join_with_empty_side_returns_no_rows(sides):
    left, right = sides
    assert salted_join(left, right.limit(0), ["key"], tile_rows=20).isEmpty()
