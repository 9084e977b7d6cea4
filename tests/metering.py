"""Helpers for collecting Spark shuffle, broadcast and scan metrics for a block of code."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class DataMovement:
    """Row counts for each shuffle and broadcast exchange."""

    shuffled: list[int] = field(default_factory=list)
    broadcast: list[int] = field(default_factory=list)


@contextmanager
def metered(spark: SparkSession) -> Iterator[DataMovement]:
    """Yield a :class:`DataMovement` that is populated when the context exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.sql("SELECT 1").collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    movement = DataMovement()
    start_execution_id = run_marker_query()
    yield movement
    metrics_by_node = {
        "Exchange": ("shuffle records written", movement.shuffled),
        "BroadcastExchange": ("number of output rows", movement.broadcast),
    }
    for execution_id in range(start_execution_id + 1, run_marker_query()):
        if status_store.execution(execution_id).isEmpty():
            continue
        metric_values = dict(
            entry.split(" -> ", 1)
            for entry in filter(
                None,
                status_store.executionMetrics(execution_id).mkString("|").split("|"),
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name() in metrics_by_node:
                metric_name, row_counts = metrics_by_node[node.name()]
                metric = next(
                    m for m in as_java(node.metrics()) if m.name() == metric_name
                )
                row_counts.append(
                    int(
                        metric_values.get(str(metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
                )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows read by its file scans."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )
