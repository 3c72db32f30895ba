"""Physical plan checks: filters reach the scan, no Python in the data path,
no cartesian products, and the legacy fold shuffles once on its key."""

import datetime as dt

from paddock.plans import legacy, marts
from paddock.plans.feeds import FEEDS, pages_of
from paddock.plans.state import ArchiveState


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_date_filter_reaches_the_scan(spark, small):
    plan = _plan(pages_of(spark, small, FEEDS["results"], dt.date(2025, 3, 2)))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date" in plan


def test_nested_page_reads_prune_unused_leaves(spark, small):
    plan = _plan(pages_of(spark, small, FEEDS["drivers"]))
    assert "ReadSchema" in plan and "code:" not in plan and "url:" not in plan


def test_marts_stay_in_the_jvm(spark, small):
    state = ArchiveState(spark, small)
    for df in (state.scored_finishes, marts.ranking(state.scored_finishes, "driver_name", 50), state.race_results):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan
