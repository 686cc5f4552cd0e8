"""Tests for reading and writing files, archives, catalog tables and versioned tables."""

import gzip
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from flightmill import storage
from flightmill.errors import CheckFailed
from flightmill.functions.parsing import parse_decimal
from flightmill.schemas import (
    BIGINT,
    CLEAN_FLIGHT_SCHEMA,
    DATASET_FILE_KEY,
    FLIGHT_UPDATE_SCHEMA,
    RAW_FLIGHT_SCHEMA,
    STRING,
    build_schema,
)
from flightmill.sources import archives, catalog
from flightmill.sources.sinks import write_table
from flightmill.sources.snapshots import VERSIONS_FOLDER, SnapshotTable
from flightmill.sources.tables import cast_to_schema, read_csv_inferred, read_table
from tests.awkward_rows import FLIGHT_UPDATES
from tests.comparing import assert_same_rows
from tests.rows import (
    DATASET_LINE_SCHEMA,
    create_df,
    make_numbered_lines,
    update,
    write_files,
)

KEY_VALUE_SCHEMA = build_schema(key=BIGINT, value=STRING)


def create_key_value_df(spark, values_by_key):
    return create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values_by_key.items()],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_table_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = ["", " ", None, 'a,"b"', "\\", "#", "é", "null"]
    rows = [*FLIGHT_UPDATES, *(update(1, 1, 2**62 + 1, origin=text) for text in texts)]
    original = create_df(spark, FLIGHT_UPDATE_SCHEMA, rows)
    assert_same_rows(write_table(original, str(tmp_path), file_format), original)
    assert_same_rows(read_table(spark, str(tmp_path), FLIGHT_UPDATE_SCHEMA), original)


def test_csv_columns_are_cast_to_schema_types_by_name(spark, tmp_path):
    text = (
        "note,ARR_DELAY,cancelled,op_carrier_fl_num\n007,NaN,1.0,814.0\nx,-2,1.5,n/a\n"
    )
    flights = read_table(
        spark, write_files(tmp_path, {"a.csv": text, "b.csv": text}), RAW_FLIGHT_SCHEMA
    )
    assert [data_type for _, data_type in flights.dtypes] == [
        "string",
        "double",
        "int",
        "bigint",
    ]
    assert_same_rows(flights, 2 * [("007", None, 1, 814), ("x", -2.0, None, None)])


def test_csv_read_drops_repeated_headers_and_nulls_suffixed_numbers(spark, tmp_path):
    header = "month,op_unique_carrier,dep_delay\n"
    text = f"{header}3,T1,7d\n{header}3f,month,0x1p3\n3,T1, 7 \n"
    flights = read_table(
        spark, write_files(tmp_path, {"a.csv": text}), CLEAN_FLIGHT_SCHEMA
    )
    assert_same_rows(flights, [(3, "T1", None), (None, "month", None), (3, "T1", 7.0)])


def test_cast_to_schema_is_as_strict_as_parse_decimal(spark):
    tokens = ["", "0", "7", ".", ".0", "-", "e", "d", "0x", "p", " ", "\t"]
    texts = sorted(
        {"".join(parts) for parts in product(tokens, repeat=4)} | {"1e999", "NaN"}
    )
    df = create_key_value_df(spark, dict(enumerate(texts))).withColumn(
        "dep_delay", col("value")
    )
    typed_df = cast_to_schema(df, CLEAN_FLIGHT_SCHEMA)
    assert typed_df.filter(
        ~col("dep_delay").eqNullSafe(parse_decimal(col("value")))
    ).isEmpty()


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "origin,dest\nA,B\n", "b.csv": "dest,origin\nB,A\n"}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, folder, CLEAN_FLIGHT_SCHEMA).collect()


def test_csv_schema_inference(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "a,b,c\n1,1,1\n2,1.5,x\n"})
    inferred = read_csv_inferred(spark, folder)
    assert inferred.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    texts = [f"line {number}" if number % 7 else "" for number in range(300)]
    lines_by_file = {
        "run a+%/part_9": texts[:200],
        "run a+%/part_10": texts[200:],
        "b": texts[:3],
    }
    root = write_files(
        tmp_path,
        {
            name: "\n".join(file_lines) + "\n"
            for name, file_lines in lines_by_file.items()
        },
    )
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "log.gz").write_bytes(gzip.compress(b"packed\n"))
    expected = [
        *make_numbered_lines(texts, run_id="run a+%"),
        *make_numbered_lines(texts[:3], run_id="b"),
        *make_numbered_lines(["packed"], run_id="c"),
    ]
    lines = archives.read_lines(spark, root, ["run_id"])
    assert_same_rows(lines, [tuple(row.values()) for row in expected])


def test_archive_round_trip_preserves_lines(spark, tmp_path):
    rows = [
        *make_numbered_lines(
            [str(number) for number in range(200)], dataset="a=b/c%41", file_name="_x"
        ),
        *make_numbered_lines(["", " ", ""], dataset="", file_name="007"),
    ]
    lines = create_df(spark, DATASET_LINE_SCHEMA, rows)
    archives.write_lines(lines, str(tmp_path), DATASET_FILE_KEY)
    assert_same_rows(
        archives.read_lines(spark, f"file://{tmp_path}/", DATASET_FILE_KEY), lines
    )


def test_read_lines_rejects_file_above_expected_directory_depth(spark, tmp_path):
    root = write_files(tmp_path, {"flights_1/a.csv": "x", "stray.csv": "x"})
    with pytest.raises(CheckFailed, match="stray.csv does not fit"):
        archives.read_lines(spark, root, DATASET_FILE_KEY)


def test_external_table_replaces_stale_table_and_preserves_data_files(spark, tmp_path):
    folder = write_files(tmp_path / "it's here", {"a/x.csv": '"1,2,3\n4\n'})
    spark.sql(
        "CREATE TABLE leftover (z INT) USING csv LOCATION :path", {"path": folder}
    )
    with catalog.external_text_table(spark, "leftover", folder, ["a", "b"]) as table:
        assert_same_rows(table, [('"1', "2"), ("4", None)])
    assert not spark.catalog.tableExists("leftover")
    assert Path(folder, "a/x.csv").exists()


def test_managed_table_is_never_dropped(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        with catalog.external_text_table(spark, "precious", str(tmp_path), ["a"]):
            pass
    assert spark.table("precious").count() == 1


def test_run_sql_binds_parameters_and_preserves_session_views(spark):
    spark.range(3).createOrReplaceTempView("given")
    query = "WITH picked AS (SELECT key FROM given WHERE value = :wanted) SELECT * FROM picked"
    tables = {
        "given": create_key_value_df(spark, {1: "a", 2: "' OR ''='"}),
        "other": spark.range(1),
    }
    assert_same_rows(
        catalog.run_sql(spark, query, tables, {"wanted": "' OR ''='"}), [(2,)]
    )
    assert spark.table("given").columns == ["id"]
    assert not spark.catalog.tableExists("other")


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    initial_values = {None: "old", 1: "old", 11: "old", 21: "old"}
    table.overwrite(
        create_key_value_df(spark, initial_values), part="coalesce(key DIV 10, 0)"
    )
    files_before = set(table.read().inputFiles())

    table.merge(
        create_key_value_df(spark, {None: "new", 31: "new"}),
        ["key"],
        removed=create_key_value_df(spark, {21: ""}),
    )
    expected = {None: "new", 1: "old", 11: "old", 31: "new"}
    assert_same_rows(read_table(spark, str(tmp_path)), expected.items())
    assert_same_rows(table.read(version=1), initial_values.items())
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(path).parent.name for path in unchanged_files} == {"table_part=1"}
    assert sorted(Path(path).name for path in table.unused_folders()) == [
        "table_part=0",
        "table_part=2",
    ]
    assert table.unused_folders(keep_versions=2) == []


def test_merge_into_empty_table_writes_rows_without_checkpointing(
    spark, stored_plans, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    updates = create_key_value_df(spark, {None: "new", 11: "new"})
    table.create_if_absent(updates.schema, part="coalesce(key DIV 10, 0)")
    table.merge(updates.limit(0), ["key"])
    assert table.version() == 1
    table.merge(updates.limit(0), ["key"], source="nothing")
    assert (table.version(), table.snapshot().notes) == (2, {"source": "nothing"})
    table.merge(updates, ["key"])
    assert table.version() == 3
    assert_same_rows(table.read(), updates)
    assert stored_plans["checkpoint"] == []


def test_writes_one_file_per_partition_regardless_of_shuffle_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 40)
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(spark.range(0, 4_000, 1, 20), part="id % 3")
    table.merge(spark.range(3_000, 5_000, 1, 20), ["id"])
    assert len(table.read().inputFiles()) == 3 and table.read().count() == 5_000


@pytest.mark.parametrize("adaptive", [None, "false"])
def test_write_clusters_by_partition_and_restores_aqe_setting(
    spark, tmp_path, adaptive
):
    setting = "spark.sql.adaptive.enabled"
    session = spark.newSession()
    if adaptive:
        session.conf.set(setting, adaptive)
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(session.range(0, 100, 1, 5), part="id % 3")
    assert len(table.read().inputFiles()) == 3
    assert session.conf.get(setting, None) == adaptive


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).overwrite(
        create_key_value_df(spark, {1: "first"}), part="key"
    )
    table = SnapshotTable(spark, str(tmp_path), keep_versions=2)
    table.merge(create_key_value_df(spark, {2: "stays"}), ["key"])
    for value in "abcd":
        table.merge(create_key_value_df(spark, {1: value}), ["key"])
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert_same_rows(table.read(table.version() - 1), [(1, "c"), (2, "stays")])
    assert_same_rows(table.read(1), [(1, "first")])


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(create_key_value_df(spark, {1: "old"}))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(spark.range(9).select((1 / (col("id") - 8)).alias("key")))
    assert table.version() == 1
    assert_same_rows(table.read(), [(1, "old")])


def test_latest_version_is_found_for_any_version_count(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(20):
        assert table.version() == version
        write_files(tmp_path, {f"{VERSIONS_FOLDER}/{version + 1}": "{}"})


def test_create_control_file_fails_if_file_exists(spark, tmp_path):
    storage.create_control_file(spark, f"{tmp_path}/1", {"by": "é"})
    with pytest.raises(FileExistsError):
        storage.create_control_file(spark, f"{tmp_path}/1", {})
    assert storage.read_control_file(spark, f"{tmp_path}/1") == {"by": "é"}


def test_temp_folders_are_unique_and_under_shared_folder(spark):
    first, second = (storage.create_temp_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(storage.get_shared_folder(spark))


def make_session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_folder(make_session_without_shared_folder(master))


def test_local_session_sets_default_checkpoint_dir():
    session = make_session_without_shared_folder("local[2]")
    folder = storage.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
