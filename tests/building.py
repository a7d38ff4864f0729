"""Helpers for building small input tables in tests."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START`` (a Monday at 00:00)."""
    return START + timedelta(seconds=seconds)


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a flat DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> str:
    """Append one Parquet file to an input table and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{part_index:03}.parquet",
    )
    return str(data_dir)


def make_observation(
    seq: int,
    seconds: float,
    name: str,
    language: str | None = "Java",
    stars: int = 0,
    pushed: float | None = None,
    description: str | None = None,
    feed: str = "Java",
) -> tuple:
    """Build an ``observations`` row, assuming a 15-second polling interval."""
    pushed_at = None if pushed is None else at(pushed)
    return (
        seq,
        at(seconds),
        int(seconds // 15),
        feed,
        name,
        language,
        stars,
        pushed_at,
        description,
    )


def lines(*timed_values: tuple[float, str], first_id: int = 0) -> list[tuple]:
    """Build ``wire_lines`` rows with sequential IDs from ``(seconds, value)`` pairs."""
    return [
        (i, at(seconds), value)
        for i, (seconds, value) in enumerate(timed_values, first_id)
    ]


def item(
    name: str | None,
    language: str | None = "Java",
    stars: int | None = 0,
    pushed: float | None = None,
    description: str | None = None,
) -> dict:
    """Build a repository item for a search response."""
    return {
        "full_name": name,
        "language": language,
        "stargazers_count": stars,
        "pushed_at": None if pushed is None else f"{at(pushed):%Y-%m-%dT%H:%M:%SZ}",
        "description": description,
    }


def page(poll_id: int, content: list[dict] | str | None, feed: str = "Java") -> tuple:
    """Build a ``search_pages`` row from a list of items (as a valid response) or a raw body."""
    body = json.dumps({"items": content}) if isinstance(content, list) else content
    return poll_id, at(poll_id * 15), feed, body


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
