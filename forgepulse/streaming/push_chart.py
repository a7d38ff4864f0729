"""Live line chart of the number of repositories pushed in each of the latest batches."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import BATCH_SECONDS, CHART_POINTS
from forgepulse.functions.clock import batch_end
from forgepulse.operators.records import assign_batches
from forgepulse.operators.series import BATCH_KEYS, get_latest_batch_times
from forgepulse.sources.pages import explode_items, is_complete_item, parse_pages
from forgepulse.streaming.job import StreamJob

PUSH_SCHEMA = "batch_time timestamp, language string, full_name string"
POINT_SCHEMA = """
    batch_time timestamp, language string, label string, point_no bigint, pushed_count bigint
"""


def extract_batched_items(pages: DataFrame) -> DataFrame:
    """Explode pages into items and assign each item to its batch.

    Failed pages and incomplete items get a null ``full_name`` and only advance event time.
    """
    items = assign_batches(
        explode_items(parse_pages(pages), keep_empty=True), "observed_at"
    )
    return items.withColumn("full_name", F.when(is_complete_item(), F.col("full_name")))


class PushChart:
    """Maintains a job's ``chart`` table and the ``chart_pushes`` table it is aggregated from.

    A batch that has aged out of the chart never re-enters it, so its pushes are evicted.
    """

    def __init__(self, job: StreamJob, n_points: int = CHART_POINTS) -> None:
        self._length = n_points
        self.pushes = job.output_table(
            "chart_pushes", PUSH_SCHEMA, [*BATCH_KEYS, "full_name"]
        )
        self.points = job.output_table("chart", POINT_SCHEMA, BATCH_KEYS)

    def update(self, items: DataFrame, languages_df: DataFrame, version: int) -> None:
        """Merge rows from ``extract_batched_items`` and publish the chart for ``languages_df``."""
        in_batch = batch_end("pushed_at", BATCH_SECONDS) == F.col("batch_time")
        is_pushed = in_batch & F.isnotnull("full_name")
        push_cols = (
            F.when(is_pushed, F.col(name)) for name in ("language", "full_name")
        )
        pushes = self.pushes.read(before=version).union(
            items.select("batch_time", *push_cols)
        )
        batch_times = get_latest_batch_times(pushes, self._length)
        self.pushes.rewrite(
            pushes.where(F.col("batch_time") >= batch_times[0]).distinct(), version
        )

        counts = (
            self.pushes.read()
            .groupBy(*BATCH_KEYS)
            .agg(F.count("*").alias("pushed_count"))
        )
        time_axis = F.posexplode(F.array(*batch_times)).alias("index", "batch_time")
        points = languages_df.select("language", "label", time_axis).withColumn(
            "point_no", F.col("index") + 1
        )
        self.points.rewrite(points.join(counts, BATCH_KEYS, "left"), version)


@dataclass
class LivePushChart(StreamJob):
    """Maintains only the push chart. Points without pushes are null; late pages update them.

    ``tracked`` (``language, label``) may change between runs, as all languages' pushes are stored.
    """

    tracked: DataFrame = field(kw_only=True)
    points: int = CHART_POINTS

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.chart = PushChart(self, self.points)

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_batched_items(stream).select(
            *BATCH_KEYS, "full_name", "pushed_at"
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        self.chart.update(changes, self.tracked, version)

    def result(self) -> DataFrame:
        return self.chart.points.read()
