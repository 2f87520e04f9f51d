"""Every job with a DuckDB statement returns the same rows as that statement.

Runs over the smallest generated tables and over the copy with NULLs, repeated
rows and repeated keys.
"""

import pytest

from tessera import jobs
from tessera.plans import (banking, bars, executions, forum, logs, payments, products, publications, telemetry,
                           ticks, vehicles)
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.loan_report, banking.LOAN_REPORT_SQL),
    (jobs.loans_per_category, banking.LOANS_PER_CATEGORY_SQL),
    (jobs.clean_loan_amounts, banking.CLEAN_LOAN_AMOUNTS_SQL),
    (jobs.card_report, banking.CARD_REPORT_SQL),
    (jobs.txns_per_account, banking.TXNS_PER_ACCOUNT_SQL),
    (jobs.max_withdrawal, banking.MAX_WITHDRAWAL_SQL),
    (jobs.min_withdrawal, banking.MIN_WITHDRAWAL_SQL),
    (jobs.max_deposit, banking.MAX_DEPOSIT_SQL),
    (jobs.min_deposit, banking.MIN_DEPOSIT_SQL),
    (jobs.balance_totals, banking.BALANCE_TOTALS_SQL),
    (jobs.txns_per_date, banking.TXNS_PER_DATE_SQL),
    (jobs.heavy_withdrawers, banking.HEAVY_WITHDRAWERS_SQL),
    (jobs.ingest_ticks, ticks.INGEST_TICKS_SQL),
    (jobs.tick_record_type_counts, ticks.TICK_RECORD_TYPE_COUNTS_SQL),
    (jobs.tick_counts_by_file, ticks.TICK_COUNTS_BY_FILE_SQL),
    (jobs.bad_tick_lines, ticks.BAD_TICK_LINES_SQL),
    (jobs.load_end_of_day, ticks.CORRECTED_TICKS_SQL),
    (jobs.latest_ticks_keep_null_keys, ticks.CORRECTED_TICKS_KEEP_NULL_KEYS_SQL),
    (jobs.latest_wins_method_diff, ticks.LATEST_WINS_METHOD_DIFF_SQL),
    (jobs.trade_duplicate_audit, ticks.TRADE_DUPLICATE_AUDIT_SQL),
    (jobs.arrival_time_values, ticks.ARRIVAL_TIME_VALUES_SQL),
    (jobs.correction_summary, ticks.CORRECTION_SUMMARY_SQL),
    (jobs.trade_moving_average, ticks.TRADE_MOVING_AVERAGE_SQL),
    (jobs.closing_prices, ticks.CLOSING_PRICES_SQL),
    (jobs.latest_trade, ticks.LATEST_TRADE_SQL),
    (jobs.last_trades, ticks.LAST_TRADES_SQL),
    (jobs.running_last_price, ticks.RUNNING_LAST_PRICE_SQL),
    (jobs.enrich_quotes, ticks.ENRICH_QUOTES_SQL),
    (jobs.daily_market_refresh, ticks.DAILY_MARKET_REFRESH_SQL),
    (jobs.stream_tick_ingest, ticks.INGEST_TICKS_SQL),
    (jobs.load_daily_bars, bars.LOAD_DAILY_BARS_SQL),
    (jobs.mean_close, bars.MEAN_CLOSE_SQL),
    (jobs.answers_per_month, forum.ANSWERS_PER_MONTH_SQL),
    (jobs.accident_report, vehicles.ACCIDENT_REPORT_SQL),
    (jobs.accidents_with_make, vehicles.ACCIDENTS_WITH_MAKE_SQL),
    (jobs.log_error_report, logs.LOG_ERROR_REPORT_SQL),
    (jobs.error_lines, logs.ERROR_LINES_SQL),
    (jobs.clean_telemetry, telemetry.CLEAN_TELEMETRY_SQL),
    (jobs.mean_player_speed, telemetry.MEAN_PLAYER_SPEED_SQL),
    (jobs.player_ball_distance, telemetry.PLAYER_BALL_DISTANCE_SQL),
    (jobs.prolific_conferences, publications.PROLIFIC_CONFERENCES_SQL),
    (jobs.conference_year_totals, publications.CONFERENCE_YEAR_TOTALS_SQL),
    (jobs.venue_search, publications.VENUE_SEARCH_SQL),
    (jobs.dual_venue_authors, publications.DUAL_VENUE_AUTHORS_SQL),
    (jobs.papers_per_decade, publications.PAPERS_PER_DECADE_SQL),
    (jobs.papers_per_decade_between, publications.PAPERS_PER_DECADE_BETWEEN_SQL),
    (jobs.top_data_authors, publications.TOP_DATA_AUTHORS_SQL),
    (jobs.large_conferences, publications.LARGE_CONFERENCES_SQL),
    (jobs.detect_fraud, payments.DETECT_FRAUD_SQL),
    (jobs.fraud_route_totals, payments.FRAUD_ROUTE_TOTALS_SQL),
    (jobs.load_product_dimension, products.LOAD_PRODUCT_DIMENSION_SQL),
    (jobs.product_change_actions, products.PRODUCT_CHANGE_ACTIONS_SQL),
    (jobs.table_profile, jobs.TABLE_PROFILE_SQL),
    (jobs.quote_spread_summary, ticks.QUOTE_SPREAD_SUMMARY_SQL),
    (jobs.daily_price_bars, ticks.DAILY_PRICE_BARS_SQL),
    (jobs.team_speed, telemetry.TEAM_SPEED_SQL),
    (jobs.telemetry_stage_metrics, telemetry.TELEMETRY_STAGE_METRICS_SQL),
    (jobs.trades_at_quotes, executions.TRADES_AT_QUOTES_SQL),
    (jobs.consolidated_best_quotes, executions.CONSOLIDATED_BEST_QUOTES_SQL),
    (jobs.daily_vwap, executions.DAILY_VWAP_SQL),
    (jobs.product_dimension_history, products.PRODUCT_DIMENSION_HISTORY_SQL),
    (jobs.quarantined_products, products.QUARANTINED_PRODUCTS_SQL),
    (jobs.first_answer_times, forum.FIRST_ANSWER_TIMES_SQL),
    (jobs.watch_task_errors, logs.WATCH_TASK_ERRORS_SQL),
    (jobs.player_game_stats, telemetry.PLAYER_GAME_STATS_SQL),
    (jobs.daily_returns, ticks.DAILY_RETURNS_SQL),
    (jobs.incremental_tick_load, ticks.INCREMENTAL_TICK_LOAD_SQL),
    (jobs.split_payments, payments.SPLIT_PAYMENTS_SQL),
    (jobs.daily_market_refresh_date, ticks.DAILY_MARKET_REFRESH_DATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected)
