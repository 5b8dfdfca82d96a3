"""Job cost measurement from Spark's stage metrics, and synthetic market data large enough to make it meaningful."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from tests.markets import day

SYMBOLS, DAYS = 200, 60
NUM_BARS = SYMBOLS * DAYS


@dataclass
class Cost:
    shuffled_rows: int = 0
    most_rows_per_task: float = 0


@contextmanager
def cost_of(spark):
    """Yield a Cost populated on exit with total shuffled rows and the highest mean shuffle read per task of any stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    cost = Cost()
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield cost
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            cost.shuffled_rows += stage.shuffleWriteRecords()
            avg_rows_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            cost.most_rows_per_task = max(cost.most_rows_per_task, avg_rows_per_task)


def make_market_df(spark):
    """Generate one synthetic bar per symbol and day."""
    return spark.range(0, NUM_BARS, 1, 2).selectExpr(
        f"date_add(DATE '{day(0)}', int(id % {DAYS})) AS date",
        "double(20 + id % 7) AS open",
        "double(30 + id % 5) AS high",
        "double(10 + id % 3) AS low",
        "double(15 + id % 11) AS close",
        "100 + id % 13 AS volume",
        f"concat('S', id DIV {DAYS}) AS symbol",
    )
