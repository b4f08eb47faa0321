import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from pulsemill import scratch
from pulsemill.sources.database import Database
from pulsemill.sources.schemas import FEED, SchemaError
from pulsemill.sources.tables import DATE_PARTITION_COLUMNS, Table, save_results
from pulsemill.sources.tsv import read_tsv, write_tsv
from pulsemill.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, list_data_files, frame, to_sorted_tuples

MONDAY = date(2022, 7, 18)
TUESDAY = date(2022, 7, 19)
DATED_SCHEMA = "event_date DATE, name STRING"
NUMBERED_SCHEMA = "number INT, text STRING"


@pytest.mark.parametrize("read", [Warehouse.log, Warehouse.stream])
def test_read_fails_on_missing_or_mistyped_column(spark, tables, out, read):
    invalid_df = tables.warehouse.table(FEED).drop("os").withColumn("user_id", lit("7"))
    invalid_df.write.parquet(f"{out}/{FEED}.parquet")
    with pytest.raises(
        SchemaError, match="user_id is string, not bigint; os is missing"
    ):
        read(Warehouse(spark, out), FEED)


def test_partition_overwrite_preserves_other_partitions(spark, out):
    table = Table(spark, out, DATED_SCHEMA, DATE_PARTITION_COLUMNS)
    assert (table.days(), table.read().count()) == ([], 0)
    table.replace_partitions(
        frame(spark, [(MONDAY, "a"), (TUESDAY, "b"), (TUESDAY, "c")], DATED_SCHEMA)
    )
    table.replace_partitions(frame(spark, [(TUESDAY, "d")], DATED_SCHEMA))
    assert to_sorted_tuples(table.read()) == [(MONDAY, "a"), (TUESDAY, "d")]
    assert to_sorted_tuples(table.read_days([TUESDAY, date(2030, 1, 1)])) == [
        (TUESDAY, "d")
    ]


def test_partition_overwrite_rejects_unpartitioned_table(spark, out):
    df = frame(spark, [(MONDAY, "a")], DATED_SCHEMA)
    df.write.parquet(out)
    with pytest.raises(ValueError, match="not partitioned by event_date"):
        Table(spark, out, DATED_SCHEMA, DATE_PARTITION_COLUMNS).replace_partitions(df)
    with pytest.raises(ValueError, match="no partitions"):
        Table(spark, out, DATED_SCHEMA).replace_partitions(df)


def test_append_rejects_schema_mismatch(spark, out):
    with pytest.raises(SchemaError, match="number is bigint, not int"):
        Table(spark, out, NUMBERED_SCHEMA).append(
            frame(spark, [(1, "a")], "number BIGINT, text STRING")
        )
    assert not list_data_files(out)


def test_append_missing_uses_null_safe_key_matching(spark, out):
    table = Table(spark, out, NUMBERED_SCHEMA)
    table.append_missing(frame(spark, [(1, None), (2, "a")], NUMBERED_SCHEMA), ["text"])
    appended_df = table.append_missing(
        frame(spark, [(3, None), (4, "a"), (5, "A")], NUMBERED_SCHEMA), ["text"]
    )
    assert to_sorted_tuples(appended_df) == [(5, "A")]
    assert to_sorted_tuples(table.read()) == [(1, None), (2, "a"), (5, "A")]


def test_orphaned_files_from_killed_append_are_not_committed(spark, out, tmp_path):
    df = frame(spark, [(1, "a")], NUMBERED_SCHEMA)
    df.coalesce(1).write.parquet(str(tmp_path / "killed"))
    committed_task_dir = Path(out, "_temporary", "0", "task_202207210000_0001_m_000000")
    committed_task_dir.mkdir(parents=True)
    shutil.copy(*list_data_files(tmp_path / "killed"), committed_task_dir)
    table = Table(spark, out, NUMBERED_SCHEMA)
    table.append_missing(df, ["number"])
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_save_results_preserves_other_runs(spark, out):
    for run_id, text in (("first", "a"), ("second", "b"), ("first", "c")):
        save_results(out, run_id, notes=frame(spark, [(1, text)], NUMBERED_SCHEMA))
    assert to_sorted_tuples(spark.read.parquet(f"{out}/notes")) == [
        (1, "b", "second"),
        (1, "c", "first"),
    ]
    save_results(out, "first", notes=frame(spark, [], NUMBERED_SCHEMA))
    assert to_sorted_tuples(spark.read.parquet(f"{out}/notes")) == [(1, "b", "second")]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text('\\Nbtnrz0"\t\n\r\0\ufeff #,é') | st.text(), min_size=150, max_size=150
    )
)
def test_tsv_round_trips_arbitrary_text(spark, tmp_path, texts):
    edge_cases = [
        None,
        "",
        r"\N",
        '""',
        '"',
        " ",
        "\\",
        r"\\n",
        "#",
        "\x1f",
        "\u2028",
        "x" * 100_000,
    ]
    df = frame(spark, enumerate(edge_cases + texts), NUMBERED_SCHEMA).select(
        "text", "number"
    )
    folder = str(tmp_path / uuid4().hex)
    write_tsv(df, folder)
    assert_same_rows(read_tsv(spark, folder, df.schema), df)


def test_each_tsv_file_has_header_and_one_line_per_record(spark, out):
    write_tsv(
        frame(spark, [(n, "a\nb") for n in range(6)], NUMBERED_SCHEMA).repartition(
            2, "number"
        ),
        out,
    )
    lines_per_file = [
        path.read_text().splitlines() for path in Path(out).glob("part-*")
    ]
    assert [lines[0] for lines in lines_per_file] == ["number\ttext"] * 2
    assert sum(len(lines) - 1 for lines in lines_per_file) == 6
    assert to_sorted_tuples(read_tsv(spark, out)) == [(n, "a\nb") for n in range(6)]
    with pytest.raises(FileExistsError):
        write_tsv(frame(spark, [], NUMBERED_SCHEMA), out)


@pytest.mark.parametrize("content", ["number\tname\n1\ta\n", "number\ttext\none\ta\n"])
def test_read_tsv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.tsv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_tsv(spark, str(tmp_path), NUMBERED_SCHEMA).collect()


def test_database_supports_replace_and_append(spark):
    database = Database.embedded(spark, f"test_{uuid4().hex}")
    texts = [None, "", "iOS ", "星舟", "x" * 40_000]
    df = frame(
        spark,
        [(date(2022, 7, 1 + 5 * n), text) for n, text in enumerate(texts)],
        DATED_SCHEMA,
    )
    for _ in range(2):
        database.replace(df, "{db}.names")
    stored_df = database.read(spark, "SELECT * FROM {db}.names", split_by="event_date")
    assert (
        stored_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )
    assert_same_rows(stored_df, df)
    database.append(df, "{db}.names")
    assert to_sorted_tuples(
        database.read(spark, "SELECT COUNT(*) AS n FROM {db}.names")
    ) == [(10,)]


def test_database_load_is_retried_after_duplicating_rows(spark, monkeypatch):
    original_save, save_calls = Database._save, []

    def save_with_duplicates_once(database, df, *args):
        save_calls.append(df)
        original_save(database, df.union(df) if len(save_calls) == 1 else df, *args)

    monkeypatch.setattr(Database, "_save", save_with_duplicates_once)
    database = Database.embedded(spark, f"test_{uuid4().hex}")
    database.replace(frame(spark, [(1, "a")], NUMBERED_SCHEMA), "names")
    assert to_sorted_tuples(database.read(spark, "SELECT * FROM names")) == [(1, "a")]


def test_database_config_is_read_from_session_and_omitted_from_repr(spark):
    session = spark.newSession()
    assert Database.from_session(session) is None
    # The JDBC URL and password are dummy test values.
    for key, value in {
        "url": "jdbc:none:{db}",
        "name": "sales",
        "password": "hush",
    }.items():
        session.conf.set(f"spark.pulsemill.jdbc.{key}", value)
    database = Database.from_session(session)
    assert database == Database("jdbc:none:{db}", "sales", {"password": "hush"})
    assert "hush" not in repr(database) and "jdbc" not in repr(database)


def test_scratch_paths_use_configured_checkpoint_dir(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_SETTING, out)
    first_path, second_path = (
        scratch.new_scratch_path(session, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(f"{out}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir_or_embedded_database(
    master,
):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(cluster_session, "trial")
