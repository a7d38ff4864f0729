"""Streaming collector that converts incoming search responses into an append-only text feed."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import PAGE_SIZE, POLLS_PER_EPOCH
from forgepulse.operators.feeds import (
    FEED_KEYS,
    deduplicate_items_per_epoch,
    with_item_counts,
    assign_epochs,
)
from forgepulse.operators.ranking import first_per_key
from forgepulse.operators.records import item_order
from forgepulse.operators.scans import build_balanced_order
from forgepulse.sinks.files import append_idempotent
from forgepulse.sources.pages import ITEM_FIELDS, PAGE_COLUMNS, parse_pages
from forgepulse.sources.tables import read_output
from forgepulse.streaming.job import (
    MIN_ROWS_PER_TASK,
    StreamJob,
    micro_batch_task_count,
)
from forgepulse.workspace import materialize

logger = logging.getLogger(__name__)

PAGE_SCHEMA = f"""
    poll_id bigint, query_language string, observed_at timestamp, items array<struct<{ITEM_FIELDS}>>
"""
SENT_SCHEMA = "poll_id bigint, position bigint, value string"
# For task sizing: an item has a description and is sorted twice, so it counts as five plain rows.
ROWS_PER_PAGE = 5 * PAGE_SIZE


@dataclass
class LineCollector(StreamJob):
    """Appends each poll's lines as text to ``lines``, and with their positions to ``sent``.

    Micro-batches must contain complete polls in ascending order. Lines are never retracted, so
    pages from polls no newer than the last one sent are dropped. The state kept between
    micro-batches is the poll count, each feed's last successful page, and the repository names
    sent in the current epoch.
    """

    polls_per_epoch: int = POLLS_PER_EPOCH

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.progress = self.output_table(
            "progress", "last_poll bigint, polls bigint", ["last_poll"]
        )
        self.good_pages = self.output_table("good_pages", PAGE_SCHEMA, FEED_KEYS)
        self.names = self.output_table(
            "names", "epoch bigint, full_name string", ["epoch", "full_name"]
        )
        self.lines_path = self.output_path("lines")
        self.sent_path = self.output_path("sent")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_pages(stream).select(*PAGE_COLUMNS, "items")

    def publish(self, changes: DataFrame, version: int) -> None:
        last_poll_id, n_prior_polls = self.progress.read(before=version).first() or (
            None,
            0,
        )
        is_new = (
            F.lit(True) if last_poll_id is None else F.col("poll_id") > last_poll_id
        )
        new_poll_id = F.when(is_new, F.col("poll_id"))
        count_exprs = (
            F.count_distinct(new_poll_id),
            F.count_if(is_new),
            F.count_if(~is_new),
        )
        n_new_polls, n_pages, n_stale_pages, last_poll_id = changes.agg(
            *count_exprs, F.max(new_poll_id)
        ).first()
        if n_stale_pages:
            logger.warning(
                "%d pages belong to polls that were sent already", n_stale_pages
            )
        if not n_new_polls:
            return

        pages = changes.where(is_new).dropDuplicates(["poll_id", *FEED_KEYS])
        pages = materialize(pages.unionByName(self.good_pages.read(before=version)))
        item_counts = with_item_counts(pages)
        new_pages = item_counts.where(is_new).coalesce(
            math.ceil(n_pages / MIN_ROWS_PER_TASK)
        )
        poll_order = build_balanced_order(new_pages, "poll_id")
        seen_names = self.names.read(before=version)
        epochs = assign_epochs(
            new_pages, poll_order, self.polls_per_epoch, n_prior_polls
        )

        n_total_polls = n_prior_polls + n_new_polls
        n_tasks = micro_batch_task_count(self.spark, n_pages * ROWS_PER_PAGE)
        epochs = epochs.withColumn(
            "task", self._task_of_epoch(n_prior_polls, n_total_polls, n_tasks)
        )
        new_lines = materialize(
            _number_new_lines(
                deduplicate_items_per_epoch(
                    pages, item_counts, epochs, poll_order, n_tasks
                ),
                seen_names,
            )
        )
        sorted_lines = new_lines.sortWithinPartitions("poll_id", "position").select(
            "value"
        )
        append_idempotent(sorted_lines, self.lines_path, version, "text")
        append_idempotent(
            new_lines.select("poll_id", "position", "value"), self.sent_path, version
        )

        all_names = seen_names.union(new_lines.select(*seen_names.columns))
        self.names.rewrite(
            all_names.where(F.col("epoch") == n_total_polls // self.polls_per_epoch),
            version,
        )
        successful_pages = pages.where(F.isnotnull("items"))
        self.good_pages.rewrite(
            first_per_key(successful_pages, FEED_KEYS, [F.desc("poll_id")]), version
        )
        progress_cols = {
            "last_poll": F.lit(last_poll_id),
            "polls": F.lit(n_total_polls),
        }
        self.progress.rewrite(
            self.spark.range(1, numPartitions=1).withColumns(progress_cols), version
        )

    def result(self) -> DataFrame:
        return read_output(self.spark, self.sent_path, SENT_SCHEMA)

    def _task_of_epoch(
        self, n_prior_polls: int, n_total_polls: int, n_tasks: int
    ) -> Column:
        """Assign equal, ascending epoch ranges to tasks so a micro-batch's files are in order."""
        first_epoch = n_prior_polls // self.polls_per_epoch
        last_epoch = n_total_polls // self.polls_per_epoch
        return F.floor(
            (F.col("epoch") - first_epoch) * n_tasks / (last_epoch - first_epoch + 1)
        ).cast("int")


def _number_new_lines(items: DataFrame, seen_names: DataFrame) -> DataFrame:
    """Return the items not in ``seen_names``, with their ``position`` within their poll.

    ``seen_names`` covers only one epoch, so it is broadcast to avoid shuffling the lines.
    """
    new_items = items.join(F.broadcast(seen_names), seen_names.columns, "left_anti")
    position = F.row_number().over(
        Window.partitionBy("poll_id", "task").orderBy(*item_order())
    )
    return new_items.select(
        *seen_names.columns,
        "poll_id",
        position.cast("bigint").alias("position"),
        "value",
    )
