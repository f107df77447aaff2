"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registerflow.plans import sql
from registerflow.sources.tables import SCHEMAS, read_table
from registerflow.sources.warehouse import Table, Warehouse
from registerflow.streaming.runner import checkpoint_path


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str, **offset: float) -> datetime:
    return datetime.fromisoformat(text) + timedelta(**offset)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


class DataFolder:
    """A directory of initially empty input tables. Each call to `add` appends one Parquet file."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.path = str(root)
        self._numbers = count()
        for name in SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: list[tuple]) -> DataFrame:
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]),
            f"{self.path}/{name}.parquet/{next(self._numbers)}.parquet",
        )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)


def read_stored_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def plain(value):
    """Normalize a value to nested tuples, rounding floats so summation order does not affect comparisons."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def sort_rows(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Normalize and sort rows for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return sorted(
        map(plain, rows.to_pylist() if isinstance(rows, pa.Table) else rows), key=repr
    )


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str | Path, query_name: str
) -> None:
    expected = run_sql(data_dir, sql.statement(query_name))
    assert actual_df.columns == expected.column_names
    assert sort_rows(actual_df) == sort_rows(expected)


@contextmanager
def stopping_before_commit(table_name: str):
    """Inject a failure between writing and committing this table's files, and assert that the block raises it."""
    original_commit = Table._commit

    def commit_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped on purpose")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_commit", commit_or_fail)
        yield


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows decoded by its file scans. The plan must not contain shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the final physical plan of every DataFrame written to Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        execution = writer._df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return records_written + sum(
        shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def read_state_rows(
    warehouse: Warehouse, stream_name: str, operator_id: int = 0
) -> DataFrame:
    """Read the `key` and `value` rows from the state store of one stateful streaming operator."""
    return warehouse.spark.read.load(
        checkpoint_path(warehouse, stream_name), "statestore", operatorId=operator_id
    )


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))
