"""Console sink that prints results to the job log."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row

from forgepulse.config import CONSOLE_ROWS
from forgepulse.workspace import materialize


def print_rows(title: str, rows: Sequence[Row], columns: Sequence[str]) -> None:
    """Print a timestamped title and the given columns of ``rows`` as a table."""
    print(f"[{datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC] {title}")
    if not rows:
        print("  no data yet")
        return
    table = [list(columns), *([str(row[name]) for name in columns] for row in rows)]
    widths = [max(map(len, cells)) for cells in zip(*table)]
    for cells in table:
        print("  " + "  ".join(map(str.ljust, cells, widths)).rstrip())


def console_report(
    df: DataFrame,
    title: str,
    order_by: Sequence[Column | str],
    num_rows: int = CONSOLE_ROWS,
) -> DataFrame:
    """Print and return the first ``num_rows`` rows of ``df``, sorted by ``order_by``."""
    preview_df = materialize(df.orderBy(*order_by).limit(num_rows))
    print_rows(title, preview_df.collect(), df.columns)
    return preview_df
