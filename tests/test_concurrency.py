"""Tests for running actions concurrently."""

import time
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from coplay.concurrency import run_concurrently
from coplay.sources.workspace import create_scratch_folder, scratch_scope


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=10)

    def wait_at_barrier(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_at_barrier("one"), lambda: wait_at_barrier("two")
    ) == ["one", "two"]


def test_exception_propagates_only_after_other_actions_finish(spark):
    finished = []

    def run_slow_action():
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished == ["slow"]


def test_actions_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    with scratch_scope():
        owner, folder = run_concurrently(
            spark,
            lambda: sc.getLocalProperty("owner"),
            lambda: create_scratch_folder(spark, "side"),
        )
        assert Path(urlparse(folder).path).exists()
    assert owner == "nightly"
    assert not Path(urlparse(folder).path).exists()
