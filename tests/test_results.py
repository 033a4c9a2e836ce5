"""Test that each job with a reference SQL query matches it exactly and avoids slow physical operators."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reelmart.queries import get_all_jobs, increments, increments_sql, loads
from tests.support import get_physical_plan, written_plans

JOBS = get_all_jobs()
SQL_STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def written():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, dataset, written):
    """Yield a future for each selected job. Jobs run concurrently because no single job saturates the cores."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_jobs = [item.callspec.params["job"] for item in test_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(dataset.run, spark, JOBS[name])
        for name in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_reference_sql(dataset, outcomes, written, job):
    result_df, rows = outcomes[job].result()
    dataset.assert_matches((result_df, rows), SQL_STATEMENTS[job])
    plans = "\n".join([*written[result_df.sparkSession], get_physical_plan(result_df)])
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plans


def test_payment_change_log_records_changes_with_unique_ids(spark, dataset):
    change_log_df, rows = dataset.run(spark, increments.payment_change_log)
    assert len({row[0] for row in rows} - {None}) == len(rows)
    changes = change_log_df.drop("paymenthistoryid"), [row[1:] for row in rows]
    dataset.assert_matches(changes, increments_sql.PAYMENT_CHANGES)


def test_export_reports_missing_table_and_row_counts(spark, dataset):
    _, rows = dataset.run(spark, loads.lake_export_tables)
    assert [row[0] for row in rows] == list(loads.EXPORT_LIST)
    for table, status, row_count, error in rows:
        if table == "payment_history":
            assert (status, row_count) == ("failed", None) and table in error
        else:
            assert (status, error) == ("ok", None)
            assert [(row_count,)] == dataset.fetch(f"SELECT count(*) FROM {table}")
