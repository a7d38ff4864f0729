"""Track a feed's maximum event time and the number of rows dropped as late."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class EventTimeClock:
    """Persists event-time progress per micro-batch in the job's single-row ``clock`` table."""

    def __init__(self, job: StreamJob, unit: str) -> None:
        self._unit = unit
        schema = "unit string, newest_at timestamp, overdue bigint"
        self._table = job.output_table("clock", schema, ["unit"])

    def now(self, before: int | None = None) -> Column:
        """Return the maximum event time, optionally before a version; null if there is none."""
        row = self._table.read(before).select(F.unix_micros("newest_at")).first()
        return F.timestamp_micros(F.lit(row and row[0]).cast("bigint"))

    def overdue(self, before: int | None = None) -> int:
        """Return the number of late rows dropped so far. Safe to call while the job is running."""
        row = self._table.read(before).select("overdue").first()
        return row.overdue if row else 0

    def advance(
        self, df: DataFrame, time_col: str, is_late: Column, version: int
    ) -> None:
        """Update the clock from one micro-batch and log the cumulative late-row count."""
        progress = df.select(
            F.lit(self._unit).alias("unit"),
            F.greatest(F.max(time_col), self.now(version)).alias("newest_at"),
            (F.count_if(is_late) + self.overdue(version)).alias("overdue"),
        )
        self._table.rewrite(progress, version)
        self.report()

    def report(self) -> None:
        """Log the number of late rows dropped so far."""
        dropped_count = self.overdue()
        level = logging.WARNING if dropped_count else logging.INFO
        logger.log(level, "%d %s were overdue", dropped_count, self._unit)
