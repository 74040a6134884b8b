"""Helpers for building input directories and reading results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimdesk.layout import SCHEMAS
from claimdesk.session import literal_rows


def add_file(input_dir, table_name, rows):
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(input_dir, **tables):
    """Write all input tables and return the directory path. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        add_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def read_rows(input_dir, table_name):
    return pq.read_table(Path(input_dir) / f"{table_name}.parquet").to_pylist()


def connect_duckdb(input_dir):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(input_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def sheet(*rows, **defaults):
    """Build spreadsheet rows numbered from 2, filling missing columns from ``defaults``."""
    return [
        {"row_no": row_no, "sheet": "OGDS", **defaults, **row}
        for row_no, row in enumerate(rows, start=2)
    ]


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    )


def lists(**entries):
    return [
        {"list_name": name, "entry": entry}
        for name, values in entries.items()
        for entry in values
    ]


def as_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def evaluate(spark, expression, texts):
    """Evaluate an expression over a ``text`` column holding ``texts`` and return the results in input order."""
    df = literal_rows(spark, list(enumerate(texts)), "place int, text string")
    return [
        row[1]
        for row in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def read_all_files(root_dir):
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        path.relative_to(root_dir): path.read_bytes()
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
