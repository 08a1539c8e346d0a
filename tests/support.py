"""Test data builders and assertion helpers. All orders, customers and items are synthetic."""

import json
import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.sources.archive import ARCHIVE_TABLES
from orderflow.sources.tables import Table

LANDED_AT = datetime(2025, 3, 2)


def at(text):
    return datetime.fromisoformat(text)


def make_order_record(**overrides):
    """Build a valid order record in the format producers send."""
    return {
        "order_id": "A",
        "customer_id": "C1",
        "item_name": "Kettle",
        "quantity": 2,
        "unit_price": 12.5,
        "order_date": "2025-03-01T10:00:00Z",
        "created_time": "2025-03-01T10:00:00Z",
    } | overrides


def make_json_line(**overrides):
    return json.dumps(make_order_record(**overrides))


def make_bronze_row(**overrides):
    """Build a valid bronze row."""
    return (
        make_order_record(_source_file="in/web/1.json", _ingest_ts=LANDED_AT)
        | overrides
    )


def staged(minute=0, **overrides):
    """Build a staged row with a ``created_time`` the given number of minutes after 10:00."""
    created_time = f"2025-03-01T10:{minute:02}:00Z"
    return (
        make_bronze_row(order_date=at("2025-03-01 10:00"), created_time=created_time)
        | overrides
    )


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_lines_df(spark, lines):
    """Build a DataFrame of numbered lines that belong to a single file."""
    file_metadata = {"file_path": "in/web/1.json", "landed_at": LANDED_AT}
    rows = [
        file_metadata | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(
        spark,
        rows,
        "file_path string, landed_at timestamp_ntz, line_no int, line string",
    )


def write_landing_file(path, lines, landed_at=LANDED_AT):
    """Write lines to a landing file and set its modification time to ``landed_at``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    mtime = landed_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def write_archive(path, **rows_by_table):
    """Write the given rows to an archive directory. Unspecified tables are written empty."""
    Path(path).mkdir(exist_ok=True)
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            f"{path}/{name}.parquet",
        )
    return str(path)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against an archive directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ARCHIVE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def delete_last_commit(checkpoint):
    """Delete a checkpoint's latest commit to simulate a crash just before the batch committed."""
    commits_dir = Path(checkpoint.uri, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def append_to_archive(path, name, rows, age=timedelta(0)):
    """Add a part file, last modified ``age`` ago, to an archive table stored as a directory."""
    table_dir = Path(path, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, ARCHIVE_TABLES[name]), part_file)
    mtime = part_file.stat().st_mtime - age.total_seconds()
    os.utime(part_file, (mtime, mtime))


def failing_writes(table_name):
    """Return a context manager that makes every write to the named table fail."""
    original_write = Table.write

    def write_or_fail(table, *args):
        if table.name == table_name:
            raise OSError("made-up failure")
        return original_write(table, *args)

    return mock.patch.object(Table, "write", write_or_fail)


def assert_same_table(actual, expected):
    """Assert equal columns and rows, ignoring row order and rounding error in sums of doubles."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _sorted_rows(table):
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in table.column_names if name not in float_columns
    ] + float_columns
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
