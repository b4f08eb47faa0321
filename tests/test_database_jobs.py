from datetime import date
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pulsemill.plans.defaults import TODAY
from pulsemill.sources.database import Database
from pulsemill.sources.schemas import FEED, SLICE_LOADS
from tests.support import frame, to_sorted_tuples


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, f"test_{uuid4().hex}")


def test_failed_replace_day_preserves_existing_rows(spark, database):
    database.replace_day(
        frame(spark, [(TODAY, 1)], "event_date DATE, n INT"), "days", TODAY
    )
    overflow_df = frame(
        spark, [(TODAY, 2), (TODAY, 2**40)], "event_date DATE, n BIGINT"
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace_day(overflow_df, "days", TODAY)
    assert to_sorted_tuples(database.read(spark, "SELECT * FROM days")) == [(TODAY, 1)]
