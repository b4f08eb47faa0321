import re

import pytest
from pyspark.sql.functions import lit

from pulsemill import scratch
from pulsemill.llm.documents import (
    DOC_KEY,
    filter_by_keys,
    select_keyed_texts,
    join_doc_results,
    exclude_by_keys,
)
from pulsemill.scratch import checkpoint_to_parquet
from tests.llm.corpora import documents

ROWS = [
    (1, "one"),
    (1, "one"),
    (1, "other"),
    (2, None),
    (3, ""),
    (None, "one"),
    (None, "none"),
]
SELECTED_ROWS = [(1, "one"), (1, "one"), (2, None), (None, "none")]


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def shuffles_text(df):
    return any(
        "text#" in exchange
        for exchange in re.findall(r"\) Exchange\nInput .*", get_query_plan(df))
    )


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture
def docs(spark):
    return checkpoint_to_parquet(documents(spark, ROWS))


@pytest.fixture
def keys(spark):
    return checkpoint_to_parquet(
        select_keyed_texts(documents(spark, [*SELECTED_ROWS, (9, "absent")])).select(
            DOC_KEY
        )
    )


@pytest.mark.parametrize("bound, moved", [(4, False), (3, True)])
def test_shuffles_text_only_when_keys_exceed_broadcast_threshold(
    docs, keys, monkeypatch, bound, moved
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", bound)
    matched_df = filter_by_keys(docs, keys)
    unmatched_df = exclude_by_keys(docs, keys)
    assert shuffles_text(matched_df) == shuffles_text(unmatched_df) == moved
    assert sorted_tuples(matched_df.collect()) == sorted_tuples(SELECTED_ROWS)
    assert sorted_tuples(unmatched_df.collect()) == sorted_tuples(
        set(ROWS) - set(SELECTED_ROWS)
    )


def test_results_use_merge_join_and_shuffle_text_only_when_selected(docs, keys):
    conflicting_df = docs.withColumns({"_found": lit("mine"), "_FOUND_": lit("too")})
    joined_df = join_doc_results(
        conflicting_df, keys.distinct(), lambda result: {"hit": result.isNotNull()}
    )
    assert "HashJoin" not in get_query_plan(joined_df)
    assert shuffles_text(joined_df) and not shuffles_text(
        joined_df.select("doc_id", "hit")
    )
    expected = [(*row, "mine", "too", row in SELECTED_ROWS) for row in ROWS]
    assert sorted_tuples(joined_df.collect()) == sorted_tuples(expected)
