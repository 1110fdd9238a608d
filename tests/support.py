"""Test helpers for writing small tables, querying them with DuckDB and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.definitions import load_sql_definition
from reelbook.operators.skew import HOT_KEY_SETTING
from reelbook.sources import layouts

# Simulate large inputs with a few hundred rows: lower the hot key threshold, and disable
# partition coalescing and automatic broadcast joins so that shuffle partitions stay separate.
LARGE_DATA_SETTINGS = {
    HOT_KEY_SETTING: "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SCHEMAS = {
    **{layout.table: layout.schema for layout in layouts.LAYOUTS},
    **{f"{layout.table}_lines": layouts.LINES_SCHEMA for layout in layouts.LAYOUTS},
    layouts.UPDATES_TABLE: layouts.UPDATES_SCHEMA,
    layouts.TIMINGS_TABLE: layouts.TIMINGS_SCHEMA,
}


def to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def items(*texts: str | None) -> list[str]:
    """Return the distinct non-empty items of comma-separated lists, in first-seen order."""
    return list(
        dict.fromkeys(
            item for text in texts for item in (text or "").split(",") if item
        )
    )


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of the SQL definition ``name``."""
    expected = run_sql(data_dir, load_sql_definition(name))
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} should be {expected_schema}"
    assert_same_rows(actual, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _values_match(list(found.items()), list(wanted.items()))
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
