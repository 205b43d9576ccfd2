"""Test helpers for building input tables and comparing results."""

import csv
import io
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelflow.cluster.session import create_small_df
from labelflow.sources.tables import SCHEMAS

STATEMENTS_SCHEMA = "row_id bigint, statement string, status string"


def frame(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    return create_small_df(
        spark, [dict(zip(spark_schema.names, row)) for row in rows], spark_schema
    )


def make_texts_df(spark, texts):
    """Create a DataFrame of texts with a zero-based ``row_id``."""
    return frame(spark, enumerate(texts), "row_id bigint, text string")


def make_labelled_df(spark, pairs):
    """Create a DataFrame of texts and labels with a zero-based ``row_id``, in reverse row order."""
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return frame(spark, rows[::-1], "row_id bigint, text string, label string")


def append_parquet_file(data_dir, table_name, rows, schema=None):
    """Append the given tuples to a table as one new Parquet file."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema or SCHEMAS.get(table_name, STATEMENTS_SCHEMA))
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def read_json(path):
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _read_part_files(output_dir):
    return [
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    ]


def read_json_lines(output_dir):
    """Read the JSON Lines records from a Spark output directory."""
    return [
        json.loads(line)
        for part in _read_part_files(output_dir)
        for line in part.split("\n")
        if line
    ]


def read_csv(output_dir):
    """Read the CSV header and records from a Spark output directory."""
    tables = [
        list(csv.reader(io.StringIO(part, newline="")))
        for part in _read_part_files(output_dir)
    ]
    return [tables[0][0], *(record for table in tables for record in table[1:])]


def read_rows(data_dir, table_name):
    """Read a table's rows as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a directory of tables and return the rows and Spark column types."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        dtypes = [
            (name, _to_spark_type(str(duckdb_type)))
            for name, duckdb_type, *_ in result.description
        ]
        return result.fetchall(), dtypes


def _to_spark_type(duckdb_type):
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return {"VARCHAR": "string", "INTEGER": "int"}.get(duckdb_type, duckdb_type.lower())


def arrow_to_tuples(table: pa.Table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, (float, list))]


def assert_rows(df, expected):
    """Assert that the DataFrame has the expected rows in any order, within float tolerance."""
    actual = sorted(arrow_to_tuples(df.toArrow()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    rows, dtypes = run_sql(data_dir, sql)
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_rows(df, rows)


def find_shuffles(df):
    """Yield the columns and subplan of each hash-partitioned shuffle in the initial physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.toString().startswith("Exchange hashpartitioning"):
            yield list(node.schema().fieldNames()), node.toString()
