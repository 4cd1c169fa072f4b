"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import json
import os
from collections import Counter
from types import SimpleNamespace

import pytest

from demandcast import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        # The suite runs many tiny queries, which finish sooner with the JVM's C1 compiler than with the optimising C2.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Return the sample warehouse: 600 SKUs with realistic sales."""
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Create a small warehouse of edge cases."""
    return Tables.write(
        spark, tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request):
    """Parametrize a test over the sample and edge-case warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def selected_plans(request):
    """Return every ``plan`` parameter selected for the current test function in this session."""
    return [
        item.callspec.params["plan"]
        for item in request.session.items
        if item.function is request.function
    ]


@pytest.fixture
def work_of(spark, tmp_path_factory):
    """Run an action with a dedicated event log and return its shuffle, broadcast, task and scan metrics."""

    def measure(action) -> SimpleNamespace:
        log_dir = tmp_path_factory.mktemp("events")
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf().set("spark.eventLog.compress", "false")
        uri = jvm.java.net.URI(log_dir.as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", attempt_id, uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for file in log_dir.rglob("events_*")
            for line in file.read_text().splitlines()
        ]
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        plans = {
            event["executionId"]: event["sparkPlanInfo"]
            for event in events
            if "sparkPlanInfo" in event
        }
        broadcast_metric_ids = {
            metric_id
            for event in events
            for metric_id in _broadcast_metrics(event.get("sparkPlanInfo"))
        }
        accumulator_updates = dict(
            update for event in events for update in event.get("accumUpdates", ())
        )
        return SimpleNamespace(
            broadcast_rows=sum(
                accumulator_updates.get(metric_id, 0)
                for metric_id in broadcast_metric_ids
            ),
            rows_read=sum(
                task["Input Metrics"]["Records Read"] for task in task_metrics
            ),
            queries=len(plans),
            shuffled_rows=sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
            largest_task=max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
            stage_widths=list(
                Counter(
                    event["Stage ID"] for event in events if "Task Metrics" in event
                ).values()
            ),
            scans=sum(map(_count_scans, plans.values())),
            sales_scans=sum(map(_count_sales_scans, plans.values())),
        )

    return measure


def _count_scans(node: dict) -> int:
    children = [] if node["nodeName"] == "ReusedExchange" else node["children"]
    return node["nodeName"].startswith("Scan") + sum(map(_count_scans, children))


def _count_sales_scans(node: dict) -> int:
    children = [] if node["nodeName"] == "ReusedExchange" else node["children"]
    read_schema = (
        node["metadata"]["ReadSchema"]
        if node["nodeName"].startswith("Scan parquet")
        else ""
    )
    is_sales_scan = "store_id" in read_schema or (
        "date_key" in read_schema and "item_key" in read_schema
    )
    return is_sales_scan + sum(map(_count_sales_scans, children))


def _broadcast_metrics(node: dict | None) -> list[int]:
    if node is None:
        return []
    node_metrics = node["metrics"] if node["nodeName"] == "BroadcastExchange" else []
    metric_ids = [
        metric["accumulatorId"]
        for metric in node_metrics
        if metric["name"] == "number of output rows"
    ]
    return metric_ids + [
        metric_id
        for child in node["children"]
        for metric_id in _broadcast_metrics(child)
    ]
