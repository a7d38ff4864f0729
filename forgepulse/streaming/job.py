"""Shared infrastructure for streaming jobs: checkpoints, triggers and exactly-once writes.

Spark checkpoints a job's offsets and aggregation state in its state directory, and emits the rows
that are new or updated in each micro-batch. The job uses the micro-batch ID as the write version,
so replaying a micro-batch after a failure is idempotent.
"""

import hashlib
import json
import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse import filesystem
from forgepulse.config import BATCH_SECONDS
from forgepulse.session import STATE_DEFAULTS, get_unset_defaults
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.sources.tables import create_empty_df
from forgepulse.workspace import cached, new_scratch_dir, session_settings, task_count

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]
# Keeps a small micro-batch from being written as one tiny file per state partition.
MIN_ROWS_PER_TASK = 20_000
# Fields that may change between runs. Changing any other field invalidates the saved state.
CHANGEABLE_FIELDS = ("spark", "output_dir", "state_dir", "max_lateness", "tracked")


def batch_window(time_col: str, seconds: int = BATCH_SECONDS) -> Column:
    """Return a tumbling ``window`` over ``time_col`` that a watermark can close."""
    return F.window(time_col, f"{seconds} seconds")


def apply_watermark(
    stream: DataFrame, time_col: str, max_lateness: str | None
) -> DataFrame:
    """Set a watermark of ``max_lateness`` to evict old state. If unset, all late rows are kept."""
    return stream.withWatermark(time_col, max_lateness) if max_lateness else stream


def micro_batch_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return ``task_count``, capped so that a small micro-batch is not spread over all cores."""
    return min(task_count(spark, n_rows), max(1, math.ceil(n_rows / MIN_ROWS_PER_TASK)))


def skip_empty_batches(sink: Sink) -> Sink:
    """Wrap ``sink`` to skip empty micro-batches, leaving its last published output in place.

    The batch is cached while the sink runs. The full count also forces every partition to commit
    its state, even if the sink skips the micro-batch as already published.
    """

    def write_if_nonempty(changes: DataFrame, version: int) -> None:
        with cached(changes):
            if row_count := changes.count():
                sink(
                    changes.coalesce(math.ceil(row_count / MIN_ROWS_PER_TASK)), version
                )
            else:
                logger.info("micro-batch %d is empty; waiting for data", version)

    return write_if_nonempty


def start_checkpointed_query(
    changes: DataFrame,
    sink: Sink,
    state_dir: str,
    output_mode: str = "update",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from the checkpoint in ``state_dir``.

    With a trigger ``interval`` such as ``"60 seconds"`` it runs until stopped. Without one it
    processes the available input and terminates.
    """
    publish = skip_empty_batches(sink)
    empty_df = create_empty_df(changes.sparkSession, changes.schema)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        # The union rebinds the batch to the caller's SparkSession, because the stream's own
        # session cannot use adaptive query execution to handle skew or partition sizes.
        publish(empty_df.union(batch_df), version)

    writer = changes.writeStream.outputMode(output_mode).option(
        "checkpointLocation", state_dir
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(
        changes.sparkSession, get_unset_defaults(changes.sparkSession, STATE_DEFAULTS)
    ):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update the tables in ``output_dir``.

    If no directories are given, the job uses a new scratch directory on shared cluster storage.
    """

    spark: SparkSession
    output_dir: str | None = None
    state_dir: str | None = None

    output_mode = "update"

    def __post_init__(self) -> None:
        self.output_dir = self.output_dir or new_scratch_dir(
            self.spark, type(self).__name__
        )
        self.state_dir = self.state_dir or f"{self.output_dir}/state"
        self.declare_outputs()

    @abstractmethod
    def declare_outputs(self) -> None:
        """Declare the job's outputs with ``output_table`` or ``output_path``."""

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def publish(self, changes: DataFrame, version: int) -> None:
        """Write one micro-batch to the job's outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the results published so far from the output directory."""

    def output_path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.output_dir}/{name}"

    def output_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return an output table that supports upserts on ``keys``."""
        return KeyedTable(
            self.spark, self.output_path(name), schema, keys, partition_by
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job; see ``start_checkpointed_query``."""
        self._claim_folders()
        changes = self.transform(stream)
        return start_checkpointed_query(
            changes, self.publish, self.state_dir, self.output_mode, interval
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Run the job until it terminates and return its result."""
        self.start(stream, interval).awaitTermination()
        return self.result()

    def _claim_folders(self) -> None:
        """Write a shared run marker to new directories, or validate the marker when resuming.

        Resuming with a different output, checkpoint or config would silently corrupt the results.
        """
        config = [
            getattr(self, f.name)
            for f in fields(self)
            if f.name not in CHANGEABLE_FIELDS
        ]
        digest = hashlib.sha256(
            json.dumps([type(self).__name__, *config]).encode()
        ).hexdigest()[:16]
        marker_dirs = [
            f"{base_dir}/_run" for base_dir in (self.output_dir, self.state_dir)
        ]
        output_markers, state_markers = (
            filesystem.child_names(self.spark, d) for d in marker_dirs
        )
        # A crash between the two marker writes leaves nothing else in the output directory.
        published = set(filesystem.child_names(self.spark, self.output_dir)) - {
            "_run",
            "state",
        }
        if output_markers != state_markers and (state_markers or published):
            raise ValueError(
                f"{self.state_dir} is not the state folder of {self.output_dir}"
            )
        marker = output_markers[0] if output_markers else f"{digest}-{uuid.uuid4().hex}"
        if not marker.startswith(digest):
            raise ValueError(
                f"{self.state_dir} was begun by another job or with other settings"
            )
        for marker_dir in marker_dirs:
            filesystem.create_empty_file(self.spark, f"{marker_dir}/{marker}")
