"""Helpers for building small test tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tradeshelf.catalog import jobs
from tradeshelf.sources.tables import INPUT_SCHEMAS
from tradeshelf.specs import spec_sql

JOBS = jobs()

# Tolerances for rounded means and interpolations. On a rounding tie, floating-point operation order decides the last digit.
ROUNDING_TOLERANCES = {
    "price_by_category": {"mean": 0.01, "median": 0.01},
    "usd_by_category": {"mean_usd": 0.0001},
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing keys with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_tables(data_dir, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_reference_sql(job_name, data_dir):
    """Run a job's reference SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(spec_sql(job_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override configuration on the shared Spark session."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def fixed_shuffle_partitions(spark, num_partitions):
    """Temporarily fix the shuffle partition count and disable adaptive partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def count_shuffle_rows(spark, action):
    """Run an action and return the total shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffle_bytes(spark, action):
    """Run an action and return the total shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def records(rows):
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict() for row in rows.collect()]


def values(rows, *column_names):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in rows.select(*column_names or "*").collect()),
        key=_row_sort_key,
    )


def get_physical_plan(rows):
    """Return the physical plan as text. After a ``collect``, it includes adaptive query execution changes."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected, tolerances=None):
    """Assert that two lists of dicts are equal, ignoring row order.

    Floats are compared approximately. ``tolerances`` maps columns to absolute tolerances for rounded means,
    whose last digit can change with floating-point error.
    """
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    column_names = sorted(actual[0], key=lambda name: (name in float_columns, name))
    sorted_actual, sorted_expected = (
        sorted(
            ([row[name] for name in column_names] for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        for name, a, b in zip(column_names, actual_row, expected_row):
            assert _values_match(
                a, b, (tolerances or {}).get(name, 0)
            ), f"{name}: {a!r} != {b!r} in {dict(zip(column_names, actual_row))}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance * 1.001 + 1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def _row_sort_key(row):
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
