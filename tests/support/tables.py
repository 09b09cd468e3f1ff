"""Helpers to build test rows and write them as Parquet source tables."""

from collections import namedtuple
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from armlog.sources.schemas import LOG_COLUMNS, SCHEMAS

LogRow = namedtuple("LogRow", LOG_COLUMNS, defaults=[None] * (len(LOG_COLUMNS) - 1))

_TIMESTAMP_TYPE = pa.timestamp("us")
_ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    "events": pa.schema(
        {
            "event_id": pa.int64(),
            "ts": _TIMESTAMP_TYPE,
            "user_id": pa.int64(),
            "event_type": pa.string(),
            "value": pa.float64(),
        }
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_totalprice": pa.float64(),
            "o_orderdate": _TIMESTAMP_TYPE,
            "o_orderpriority": pa.string(),
        }
    ),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00."""
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def write_source(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in _ARROW_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: Iterable[tuple]) -> Path:
    """Append ``rows`` to a table in ``folder`` as a new part file and return the file's path."""
    schema = _ARROW_SCHEMAS[table_name]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)
    return part_path


def enumerate_rows(lines: Iterable[str]) -> list[tuple[int, str]]:
    """Return ``(line number, line)`` rows, numbered from 1."""
    return list(enumerate(lines, 1))


def files_to_rows(files: dict[str, list[str]]) -> list[tuple[str, int, str]]:
    """Flatten ``files`` into ``(file name, line number, record)`` rows."""
    return [
        (name, *line)
        for name, records in files.items()
        for line in enumerate_rows(records)
    ]
