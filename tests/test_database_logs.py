"""Test that database and file sources give the same job results.

The database uses a case- and accent-insensitive collation, which must not affect the output.
"""

import random
from dataclasses import replace
from uuid import uuid4

import pytest
from pulsemill.plans.reports_sql import PRODUCT_CHART_SERIES
from pulsemill.plans.shared_sql import bucket_metrics_cte
from pulsemill.plans.slices_sql import DAILY_SLICES_ETL
from pulsemill.sources.database import Database
from pulsemill.sources.schemas import FEED, MESSAGES


def copy_to_loose_collation_db(tables) -> Database:
    """Copy both logs to a database whose collation ignores case, accents and trailing spaces."""
    base_db = Database.embedded(tables.warehouse.spark, f"test_{uuid4().hex}")
    database = replace(
        base_db, url=f"{base_db.url};territory=en_US;collation=TERRITORY_BASED:PRIMARY"
    )
    for name in (FEED, MESSAGES):
        database.replace(tables.warehouse.table(name), name)
    return database


@pytest.fixture(scope="module")
def awkward(awkward_tables) -> Database:
    return copy_to_loose_collation_db(awkward_tables)


def test_naive_query_overcounts_under_loose_collation(spark, awkward_tables, awkward):
    naive_query = f"""SELECT COUNT(*) AS n FROM {FEED} WHERE CAST("action" AS VARCHAR(9)) = 'view'"""
    view_count = awkward_tables.warehouse.feed().filter("action = 'view'").count()
    assert awkward.read(spark, naive_query).first()[0] > view_count
