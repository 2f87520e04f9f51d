"""Plan checks: no Python evaluation, no cartesian products, no unpartitioned windows, pushdown."""

import re

import pytest

from tessera import jobs

PLAN_ONLY = [jobs.loan_report, jobs.card_report, jobs.balance_totals, jobs.min_withdrawal,
             jobs.answers_per_month, jobs.accidents_with_make, jobs.log_error_report, jobs.error_lines, jobs.venue_search, jobs.dual_venue_authors,
             jobs.papers_per_decade, jobs.top_data_authors, jobs.large_conferences,
             jobs.approx_distinct_payers, jobs.product_change_actions, jobs.mean_close,
             jobs.table_profile, jobs.mean_player_speed, jobs.player_ball_distance,
             jobs.trade_moving_average, jobs.closing_prices, jobs.running_last_price,
             jobs.correction_summary, jobs.latest_wins_method_diff, jobs.trade_price_quantiles]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_ONLY, ids=[j.__name__ for j in PLAN_ONLY])
def test_no_python_no_cartesian_no_global_window(spark, data_root, job):
    plan = physical_plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not spec.startswith("specifiedwindowframe"), "window without partition keys"


def test_filters_reach_the_scan(spark, data_root):
    plan = physical_plan(jobs.venue_search(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(pub_type), EqualTo(pub_type,inproceedings)" in plan or \
        re.search(r"PushedFilters: \[[^\]]*EqualTo\(pub_type", plan)
    report = physical_plan(jobs.loan_report(spark, f"{data_root}/sf0.001"))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", report).group(1)
    assert "customer_id" not in scanned and "loan_amount" in scanned


def test_one_day_refresh_prunes_partitions(spark, data_root):
    from pyspark.sql import functions as F
    from tessera.plans import ticks
    from tessera.session import run_dir
    from tessera.sources.files import scan_parquet
    import datetime as dt
    records = jobs._parsed(spark, f"{data_root}/sf0.001")
    out = run_dir(spark, "plan_check")
    ticks.load_end_of_day(records, out)
    day = dt.date(2026, 3, 3)
    one = scan_parquet(spark, out, ticks.CORRECTED_SCHEMA).where(F.col("trade_dt") == F.lit(day))
    assert "PartitionFilters: [isnotnull(trade_dt" in physical_plan(one)
