"""Helpers for comparing Spark results with reference SQL and with each other."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from geopanel.queries import definitions
from geopanel.sources.tables import SCHEMAS

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
    # A stable heap size and small memory pages suit thousands of tiny tasks.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -Xmn768m -XX:MetaspaceSize=512m",
    "spark.buffer.pageSize": "2m",
}
# Adaptive query execution (AQE) size thresholds, scaled down for test data.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
# A job that fails in several stages at once reaches Python as a plain JVM error.
JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python workers."""
    spark_schema = DataType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def data_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


class DuckDBReference:
    """Run the SQL definitions on one dataset in DuckDB, materializing each at most once."""

    def __init__(self, dataset_dir: str) -> None:
        self._connection = duckdb.connect(config={"threads": 4})
        self._built: set[str] = set()
        for table in SCHEMAS:
            self._connection.read_parquet(f"{dataset_dir}/{table}.parquet").create_view(
                table
            )

    def rows(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        for step in (step for name in dependencies for step in definitions.steps(name)):
            if step not in self._built:
                self._connection.execute(
                    f"CREATE TABLE {step} AS {definitions.select(step)}"
                )
                self._built.add(step)
        return pa.table(self._connection.sql(sql))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples. Floats are compared last, since they may differ slightly."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point error."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names, (
            actual.schema,
            expected.schema,
        )
        assert actual.schema.types == expected.schema.types, (
            actual.schema,
            expected.schema,
        )
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row}, among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
