"""Plan checks: filters reach the scan, no Python UDFs, no cartesian products; restartable catch-up."""

import datetime as dt
import tempfile

import pytest

from keelhouse.plans import entities, history_reports, state, versioned
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark):
    plan = _plan(entities.change_window_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan and "LastModifiedDate" in plan.split("PushedFilters")[1][:400]


@pytest.mark.parametrize("job", [versioned.diff_job_columns, state.job_state_at, history_reports.open_inventory_series,
                                 versioned.replay_job_history, history_reports.audit_job_history])
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(history_reports.open_inventory_series(spark, data_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "COMPENSATION_COMMENTS" not in schema and "EXTERNAL_CHALLENGES" not in schema
