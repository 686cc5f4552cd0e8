"""Declared schemas and keys of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


FLIGHT_KEY = (
    "fl_date",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "crs_dep_time",
)
DATASET_FILE_KEY = ("dataset", "file_name")
REPORT_OUTPUT_KEY = ("batch_id", "job", "dataset", "tool")
CURRENT_OUTPUT_KEY = ("tool", "job", "env", "dataset")
CONFIGURATION_KEY = ("env", "tool", "job", "dataset")

# The subset of raw flight columns used for cleaning.
REPORTED_FLIGHT_SCHEMA = build_schema(
    fl_date=DATE,
    op_unique_carrier=STRING,
    op_carrier_fl_num=BIGINT,
    origin=STRING,
    dest=STRING,
    crs_dep_time=INT,
    month=INT,
    dep_delay=DOUBLE,
    arr_delay=DOUBLE,
    cancelled=INT,
    diverted=INT,
    cancellation_code=STRING,
    carrier_delay=DOUBLE,
    weather_delay=DOUBLE,
    nas_delay=DOUBLE,
    security_delay=DOUBLE,
    late_aircraft_delay=DOUBLE,
)

RAW_FLIGHT_SCHEMA = build_schema(
    REPORTED_FLIGHT_SCHEMA,
    origin_city_name=STRING,
    origin_state_nm=STRING,
    dest_city_name=STRING,
    dest_state_nm=STRING,
    year=INT,
    day_of_month=INT,
    day_of_week=INT,
    dep_time=INT,
    wheels_off=INT,
    wheels_on=INT,
    crs_arr_time=INT,
    arr_time=INT,
    taxi_out=INT,
    taxi_in=INT,
    air_time=INT,
    crs_elapsed_time=INT,
    actual_elapsed_time=INT,
    distance=INT,
)

FLIGHT_UPDATE_SCHEMA = build_schema(
    build_schema(update_id=BIGINT, sent_at=TIMESTAMP), REPORTED_FLIGHT_SCHEMA
)

CLEAN_FLIGHT_SCHEMA = build_schema(
    month=INT,
    op_unique_carrier=STRING,
    origin=STRING,
    dest=STRING,
    dep_delay=DOUBLE,
    arr_delay=DOUBLE,
    cancelled=INT,
    cancellation_code=STRING,
    delay_code=STRING,
)

# The eight-column layout: neither report needs the destination.
NARROW_CLEAN_FLIGHT_SCHEMA = StructType(
    [field for field in CLEAN_FLIGHT_SCHEMA if field.name != "dest"]
)

CARRIER_REPORT_SCHEMA = build_schema(
    carrier=STRING,
    origin=STRING,
    flights=BIGINT,
    min_arr_delay=DOUBLE,
    max_arr_delay=DOUBLE,
    avg_arr_delay=DOUBLE,
    cancellation_rate=DOUBLE,
    active_months=STRING,
)

AIRPORT_REPORT_SCHEMA = build_schema(
    origin=STRING,
    month=INT,
    low_flights=BIGINT,
    low_avg_dep_delay=DOUBLE,
    low_avg_arr_delay=DOUBLE,
    medium_flights=BIGINT,
    medium_avg_dep_delay=DOUBLE,
    medium_avg_arr_delay=DOUBLE,
    high_flights=BIGINT,
    high_avg_dep_delay=DOUBLE,
    high_avg_arr_delay=DOUBLE,
    top_causes=STRING,
)

# Job names that identify the two reports in run records and stored outputs.
CARRIER_JOB = "job_1"
AIRPORT_JOB = "job_2"
REPORT_SCHEMA_BY_JOB = {
    CARRIER_JOB: CARRIER_REPORT_SCHEMA,
    AIRPORT_JOB: AIRPORT_REPORT_SCHEMA,
}

RUN_RECORD_SCHEMA = build_schema(
    run_id=STRING,
    batch_id=STRING,
    started_at=TIMESTAMP,
    env=STRING,
    tool=STRING,
    job=STRING,
    dataset=STRING,
    repetition=INT,
    status=STRING,
    return_code=INT,
    wall_seconds=DOUBLE,
    input_bytes=BIGINT,
    output_rows=BIGINT,
    output_path=STRING,
    git_commit=STRING,
    engine_seconds=DOUBLE,
    n_jobs=BIGINT,
    n_stages=BIGINT,
    n_tasks=BIGINT,
    input_bytes_read=DOUBLE,
    shuffle_read_bytes=DOUBLE,
    shuffle_write_bytes=DOUBLE,
    executor_run_seconds=DOUBLE,
    gc_seconds=DOUBLE,
    query_seconds=DOUBLE,
    hdfs_read_bytes=BIGINT,
    hdfs_write_bytes=BIGINT,
)

IMPORTED_TIMING_SCHEMA = build_schema(
    env=STRING,
    tool=STRING,
    job=STRING,
    dataset=STRING,
    wall_seconds=DOUBLE,
    input_bytes=BIGINT,
)

# Stored stage metrics: common fields, then Spark-specific fields, then MapReduce-specific fields.
STORED_STAGE_SCHEMA = build_schema(
    stage_id=STRING,
    name=STRING,
    start_s=DOUBLE,
    end_s=DOUBLE,
    duration_s=DOUBLE,
    job_id=BIGINT,
    tasks=BIGINT,
    input_bytes=DOUBLE,
    input_records=DOUBLE,
    output_bytes=DOUBLE,
    shuffle_write_bytes=DOUBLE,
    shuffle_write_records=DOUBLE,
    shuffle_read_bytes=DOUBLE,
    executor_run_ms=DOUBLE,
    gc_ms=DOUBLE,
    mappers=BIGINT,
    reducers=BIGINT,
    hdfs_read_bytes=BIGINT,
    hdfs_write_bytes=BIGINT,
    status=STRING,
)

LOG_LINE_SCHEMA = build_schema(run_id=STRING, line_no=BIGINT, line=STRING)
