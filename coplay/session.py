"""Spark tuning settings for these jobs. They affect speed and memory use, never the results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

_TUNING_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # User histories explode into pairs, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # User histories are aggregated from rows that are already sorted by user.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Lets all iterations of a graph algorithm reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Applied during the library's own writes, unless the session already sets them.
STEP_SETTINGS = {
    **_TUNING_SETTINGS,
    # Clean up shuffle files as soon as a table is written, without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Session-wide defaults used by the CLI.
SQL_DEFAULTS = {
    **_TUNING_SETTINGS,
    # Lets the index of about a million apps be broadcast instead of shuffling the pairs twice.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # The membership stream's state grows with the audience, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "coplay", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. ``settings`` and the cluster config override the defaults."""
    options = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in {"spark.sql.session.timeZone": "UTC", **SQL_DEFAULTS}.items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@dataclass
class _ActiveSteps:
    """The config keys set by a session's active steps, and a reference count of those steps."""

    added: list[str]
    count: int = 0


_active_steps: dict[str, _ActiveSteps] = {}
_active_steps_lock = Lock()


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STEP_SETTINGS`` that the session has not set.

    Contexts may overlap, including across threads. The settings are unset when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _active_steps_lock:
        if session_id not in _active_steps:
            unset_keys = [
                key for key in STEP_SETTINGS if spark.conf.get(key, None) is None
            ]
            for key in unset_keys:
                spark.conf.set(key, STEP_SETTINGS[key])
            _active_steps[session_id] = _ActiveSteps(unset_keys)
        steps = _active_steps[session_id]
        steps.count += 1
    try:
        yield
    finally:
        with _active_steps_lock:
            steps.count -= 1
            if not steps.count:
                for key in _active_steps.pop(session_id).added:
                    spark.conf.unset(key)
