"""Read and write archives (partitioned folder trees of text files) as DataFrames of lines.

The leading path components below the root identify a file's partition: with partition columns
``dataset`` and ``file_name``, ``root/flights_20/a.csv`` is the partition (``flights_20``,
``a.csv``). If the last level is a folder, its files are the parts of one logical text file.
Hive-style ``column=value`` names are also supported.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    split,
    struct,
    substr,
    url_decode,
    when,
)

from flightmill.errors import CheckFailed
from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small, lookup_join
from flightmill.sources.sinks import partition_dir_name
from flightmill.sources.tables import COLUMNAR_FORMATS, detect_format, read_table
from flightmill.storage import (
    delete_owned_folder,
    join_path,
    glob_exists,
    get_path_depth,
    replace_folder,
    list_visible_names,
)

FILE_PATH_COLUMN = "file_path"
POSITION_COLUMN = "place"

# Identifies an input split (the lines read by one task) within an archive partition.
SPLIT_KEY = ("part_no", "file_block_start")

# The folder name that Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches values that are safe to use as folder names without escaping.
PLAIN_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


def with_partition_columns(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    pattern: str = "*",
    path_glob: str | None = None,
) -> DataFrame:
    """Replace the ``file_path`` column with the partition columns and the file's ``part_no``.

    ``df`` holds the rows of all files under ``root``, or under ``path_glob`` if given. Paths are
    parsed once per file, not once per row. A file above the last partition level is an error.
    """
    spark = df.sparkSession
    path = col(f"_metadata.{FILE_PATH_COLUMN}")
    segments = split(regexp_replace(path, r"\A[^/]*(//[^/]*)?/", ""), "/")
    partition_exprs = [
        _parse_partition_value(get(segments, depth), column).alias(column)
        for depth, column in enumerate(partition_cols, get_path_depth(spark, root))
    ]
    files_df = (
        _recursive_reader(spark, pattern).format("binaryFile").load(path_glob or root)
    )
    # Sort by path length first, so that part 10 follows part 9.
    window = Window.partitionBy(*partition_cols).orderBy(
        length(FILE_PATH_COLUMN), FILE_PATH_COLUMN
    )
    part_no = row_number().over(window)
    parts_df = materialize(
        files_df.select(path, *partition_exprs).withColumn("part_no", part_no)
    )
    if misplaced_file := parts_df.filter(isnull(partition_cols[-1])).first():
        layout = join_path(root, *(f"<{column}>" for column in partition_cols))
        raise CheckFailed(
            f"{misplaced_file[FILE_PATH_COLUMN]} does not fit the layout {layout}"
        )
    return df.join(broadcast_if_small(parts_df), FILE_PATH_COLUMN).drop(
        FILE_PATH_COLUMN
    )


def scan_lines(
    spark: SparkSession,
    root: str,
    partition_cols: Sequence[str],
    pattern: str = "*",
    only: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan an archive's lines, adding a ``place`` sort key that orders them within each partition.

    Large files are split across tasks, and partitions that do not match ``only`` are pruned.
    Sort keys are only comparable within one scan; use :func:`read_lines` for line numbers.
    """
    path_glob = _build_glob(spark, root, partition_cols, only) if only else root
    lines_df = _recursive_reader(spark, pattern).text(path_glob)
    indexed_df = lines_df.select(
        f"_metadata.{FILE_PATH_COLUMN}",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    position = struct(*SPLIT_KEY, "row").alias(POSITION_COLUMN)
    return with_partition_columns(
        indexed_df, root, partition_cols, pattern, path_glob
    ).select(*partition_cols, position, "line")


def read_lines(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    pattern: str = "*",
    only: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the partition columns, ``line_no`` and ``line`` from an archive or equivalent table."""
    if detect_format(spark, path) in COLUMNAR_FORMATS:
        df = read_table(spark, path)
        for column, value in (only or {}).items():
            df = df.filter(col(column) == value)
        return df
    if only and not glob_exists(spark, _build_glob(spark, path, partition_cols, only)):
        raise CheckFailed(f"{path} holds nothing for {dict(only)}")

    scanned_df = scan_lines(spark, path, partition_cols, pattern, only)
    lines_df = materialize(
        scanned_df.select(*partition_cols, f"{POSITION_COLUMN}.*", "line")
    )
    splits_df = lines_df.groupBy(*partition_cols, *SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy(*partition_cols).orderBy(*SPLIT_KEY)
    )
    offsets_df = splits_df.select(
        *partition_cols, *SPLIT_KEY, (last_line_no - col("last_row")).alias("shift")
    )
    line_no = (col("row") + col("shift")).alias("line_no")
    return lookup_join(lines_df, offsets_df, [*partition_cols, *SPLIT_KEY]).select(
        *partition_cols, line_no, "line"
    )


def read_whole_files(
    spark: SparkSession, path: str, partition_cols: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read the partition columns and ``content`` from small files or an equivalent table."""
    if detect_format(spark, path) in COLUMNAR_FORMATS:
        return read_table(spark, path)

    files_df = _recursive_reader(spark, pattern).text(path, wholetext=True)
    contents_df = files_df.select(
        f"_metadata.{FILE_PATH_COLUMN}", col("value").alias("content")
    )
    return with_partition_columns(contents_df, path, partition_cols, pattern).select(
        *partition_cols, "content"
    )


def write_lines(lines_df: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Overwrite ``root`` with an archive of ``lines_df``; large partitions span ordered part files."""
    sorted_df = lines_df.orderBy(*partition_cols, "line_no").select(
        *partition_cols, "line"
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_cols
    )
    writer.mode("overwrite").text(root)


def overwrite_partitions(
    lines_df: DataFrame, root: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the archive partitions present in ``lines_df``, leaving the others unchanged.

    All partitions are staged first and then swapped in one at a time, which scales to hundreds of
    partitions but not millions. Replaced partitions are moved to ``_replaced``.
    """
    spark = lines_df.sparkSession
    write_id = uuid.uuid4().hex
    staging_dir = join_path(root, "_staging", write_id)
    write_lines(lines_df, staging_dir, partition_cols)

    def walk_partitions(*segments: str) -> Iterator[Sequence[str]]:
        if len(segments) == len(partition_cols):
            yield segments
        else:
            for name in list_visible_names(spark, join_path(staging_dir, *segments)):
                yield from walk_partitions(*segments, name)

    for segments in walk_partitions():
        plain_names = [_to_plain_name(name) for name in segments]
        backup_dir = join_path(root, "_replaced", write_id, *plain_names)
        replace_folder(
            spark,
            join_path(staging_dir, *segments),
            join_path(root, *plain_names),
            backup_dir,
        )
    delete_owned_folder(spark, staging_dir)


def _to_plain_name(name: str) -> str:
    """Strip the prefix from ``column=value`` if the value alone is a safe folder name."""
    value = name.partition("=")[2]
    return value if PLAIN_NAME_PATTERN.fullmatch(value) else name


def _build_glob(
    spark: SparkSession,
    root: str,
    partition_cols: Sequence[str],
    only: Mapping[str, str],
) -> str:
    def build_segment_glob(column: str) -> str:
        variants = (partition_dir_name(spark, column, only[column]), only[column])
        return (
            "{"
            + ",".join(
                re.sub(r"[][{},*?\\]", r"\\\g<0>", variant) for variant in variants
            )
            + "}"
        )

    return join_path(
        root,
        *(
            build_segment_glob(column) if column in only else "[!_.]*"
            for column in partition_cols
        ),
    )


def _recursive_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup="true", pathGlobFilter=pattern)


def _parse_partition_value(encoded_name: Column, column: str) -> Column:
    name = _unescape(encoded_name)
    return (
        when(name == f"{column}={HIVE_DEFAULT_PARTITION}", "")
        .when(
            name.startswith(f"{column}="), _unescape(substr(name, lit(len(column) + 2)))
        )
        .otherwise(name)
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
