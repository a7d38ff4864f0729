"""End-to-end analysis, posting and serving pipeline with reconciliation between stages."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.config import ACTIVITY, CHART_POINTS, STARS, TOTALS
from forgepulse.functions.clock import batch_time_label
from forgepulse.operators.dashboard import build_dashboard_panels
from forgepulse.operators.displays import create_language_df
from forgepulse.operators.series import BATCH_KEYS, headroom, get_latest_batch_times
from forgepulse.streaming.analysis import LineAnalysis

logger = logging.getLogger(__name__)

PANEL_SCHEMA = (
    "panel string, language string, position bigint, label string, value double"
)


@dataclass
class DashboardPipeline(LineAnalysis):
    """Rebuilds ``panels`` after every micro-batch, using only the posted documents.

    The panels are reconciled against the analysis results, and any differences are logged.
    """

    def declare_outputs(self) -> None:
        super().declare_outputs()
        self.panels = self.output_table(
            "panels", PANEL_SCHEMA, ["panel", "language", "position"]
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        super().publish(changes, version)
        self.panels.rewrite(
            build_dashboard_panels(self.posts(), self.languages), version
        )
        differences = self.differences()
        level = logging.ERROR if differences else logging.INFO
        logger.log(
            level, "%d rows differ from the analysis: %s", len(differences), differences
        )

    def result(self) -> DataFrame:
        """Return the most recently served panels."""
        return self.panels.read()

    def differences(self) -> list[tuple]:
        """Return rows found only in the ``served`` panels or only in the ``analysed`` results."""
        served, expected = set(self.panels.read().collect()), set(
            self._own_panels().collect()
        )
        if len({row.language for row in expected if row.panel == "words"}) < len(
            self.languages
        ):
            expected = set()
        only_served = [("served", *row) for row in served - expected]
        return only_served + [("analysed", *row) for row in expected - served]

    def _own_panels(self) -> DataFrame:
        """Build the expected panels, a few rows per language, without the JSON round trip."""
        languages = create_language_df(self.spark, self.languages).withColumnRenamed(
            "label", "shown"
        )
        metrics = self.batch_figures()
        batch_times = get_latest_batch_times(self.batches.read(), CHART_POINTS)
        time_axis = F.posexplode(F.array(*batch_times).cast("array<timestamp>")).alias(
            "index", "batch_time"
        )
        points = languages.select("*", time_axis).join(metrics, BATCH_KEYS, "left")
        latest_points = points.where(
            (F.col("index") == len(batch_times) - 1) & F.isnotnull("star_average")
        )

        def build_panel(
            name: str,
            df: DataFrame,
            value: Column | str,
            *position_and_label: Column | str
        ) -> DataFrame:
            return df.select(
                F.lit(name),
                "shown",
                *(position_and_label or (F.lit(1), F.lit(None))),
                value
            )

        point_cols = F.col("index") + 1, batch_time_label("batch_time")
        words = self.word_lists().join(languages, "language")
        return (
            build_panel(
                "words", words, F.col("word_count").cast("double"), "word_rank", "word"
            )
            .union(
                build_panel(
                    ACTIVITY.name, points, headroom(F.col("repo_count")), *point_cols
                )
            )
            .union(
                build_panel(
                    TOTALS.name, self.totals().join(languages, "language"), "repo_count"
                )
            )
            .union(build_panel(STARS.name, latest_points, "star_average"))
            .toDF(*self.panels.columns)
        )
