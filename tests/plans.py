"""Test helper for capturing the physical plans a job executes."""

from contextlib import contextmanager


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the final plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_executions(count):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList().takeRight(count)
        return [executions.apply(index) for index in range(executions.size())]

    baseline_id = max(
        (query.executionId() for query in get_latest_executions(1)), default=-1
    )
    plans = []
    yield plans
    new_executions = (
        query
        for query in get_latest_executions(100)
        if query.executionId() > baseline_id
    )
    plans.extend(
        query.physicalPlanDescription().split("== Initial Plan ==")[0]
        for query in new_executions
    )
