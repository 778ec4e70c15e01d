"""Helpers for rows represented as plain dictionaries, with timestamps as epoch microseconds."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow(rows, schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def rows_of(data: DataFrame | pa.Table) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return rows_of(pq.read_table(f"{data_dir}/{name}.parquet"))


def deliver(log_dir: Path, rows, schema: StructType) -> str:
    """Atomically add a Parquet file to a log directory."""
    log_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid4().hex}.parquet"
    pq.write_table(to_arrow(rows, schema), log_dir / f"_{name}")
    (log_dir / f"_{name}").rename(log_dir / name)
    return str(log_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def select_fields(rows, *names: str) -> list[dict]:
    return [{name: row.get(name) for name in names} for row in rows]


def distinct(rows) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        Counter(tuple(sorted(row.items())) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows such as {unexpected[:2]}, {len(missing)} missing such as {missing[:2]}"
