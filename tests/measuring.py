"""Helpers for collecting Spark task metrics, such as input, memory and shuffle usage."""

import json
from collections.abc import Callable
from pathlib import Path


def collect_task_metrics(
    spark, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its per-task metrics, read from a dedicated event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    log_conf = log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text("utf-8").splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_shuffled_rows(spark, log_dir: Path, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written."""
    task_metrics = collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
