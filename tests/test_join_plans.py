"""Reports over the whole archive send none of its tables whole to every machine, however small the files are."""

import pytest

from paddock import jobs

REPORTS = [
    jobs.championship_progression,
    jobs.constructor_reliability,
    jobs.driver_career_summary,
    jobs.grid_to_finish,
    jobs.orphan_results,
    jobs.races_by_month,
    jobs.retirement_curve,
    jobs.rows_per_race,
    jobs.scored_finishes,
    jobs.seasons_touched,
    jobs.teammate_head_to_head,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_archive_tables_are_not_broadcast(spark, small, report):
    plan = report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
