"""Runnable jobs: one function per named query, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that store
results (ingest, corrections, enrichment, telemetry, bars, dimensions, streams)
write under a new folder in the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import profile_tables
from tessera.plans import (banking, bars, executions, forum, logs, payments, products, publications, telemetry,
                           tick_store, ticks, vehicles)
from tessera.session import run_dir, shuffles_for, stream_path
from tessera.sources.files import read_table, scan_parquet, stage_table
from tessera.streaming import logs as log_stream
from tessera.streaming import payments as payment_stream
from tessera.streaming import ticks as tick_stream

# Input tables the jobs read.
TABLES = ["tick_lines", "loans", "cards", "bank_txns", "incident_lines", "posts", "bib_records",
          "payment_msgs", "telemetry_frames", "minute_bars", "product_feed", "log_lines"]


# Banking

def loan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of loans under the bank's five screening rules, in one row."""
    return banking.loan_report(read_table(spark, data_dir, "loans"))


def loans_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of loans in each loan category as written."""
    return banking.loans_per_category(read_table(spark, data_dir, "loans"))


def clean_loan_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan with its formatted amount text turned into an integer."""
    return banking.clean_loan_amounts(read_table(spark, data_dir, "loans"))


def card_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of card customers by eligibility, activity, country, churn and product rules, in one row."""
    return banking.card_report(read_table(spark, data_dir, "cards"))


def txns_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of statement lines on each account."""
    return banking.txns_per_account(read_table(spark, data_dir, "bank_txns"))


def max_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single withdrawal on each account."""
    return banking.max_withdrawal(read_table(spark, data_dir, "bank_txns"))


def min_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account whose smallest withdrawal is lowest (accounts without withdrawals first)."""
    return banking.min_withdrawal(read_table(spark, data_dir, "bank_txns"))


def max_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account whose largest deposit is lowest (accounts without deposits first)."""
    return banking.max_deposit(read_table(spark, data_dir, "bank_txns"))


def min_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account whose smallest deposit is lowest (accounts without deposits first)."""
    return banking.min_deposit(read_table(spark, data_dir, "bank_txns"))


def balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the balance column per account."""
    return banking.balance_totals(read_table(spark, data_dir, "bank_txns"))


def txns_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of statement lines per value date."""
    return banking.txns_per_date(read_table(spark, data_dir, "bank_txns"))


def heavy_withdrawers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose total withdrawals exceed 100000."""
    return banking.heavy_withdrawers(read_table(spark, data_dir, "bank_txns"))


# Trade and quote feed

def _parsed(spark: SparkSession, data_dir: str, rec_type: str | None = None) -> DataFrame:
    """Ingest the feed, or what may be records of one type, into a new folder and read the stored records back."""
    out, lines = run_dir(spark, "ingest_ticks"), read_table(spark, data_dir, "tick_lines")
    ticks.ingest_ticks(lines if rec_type is None else ticks.lines_of_type(lines, rec_type), out)
    return scan_parquet(spark, out, ticks.INGEST_SCHEMA)


def _published(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Ingest the feed, publish the corrected trades and quotes at ``out`` and read them back."""
    records = _parsed(spark, data_dir)
    with shuffles_for(spark, records.count()):
        ticks.load_end_of_day(records, out)
    return scan_parquet(spark, out, ticks.CORRECTED_SCHEMA)


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.trades_of(ticks.correct_ticks(_parsed(spark, data_dir, "T")))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.quotes_of(ticks.correct_ticks(_parsed(spark, data_dir, "Q")))


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed feed lines by record type and return the stored records."""
    return _parsed(spark, data_dir).select(*ticks.TICK_COLUMNS)


def tick_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, quotes and bad records per feed file, to watch feed quality."""
    return ticks.counts_by_file(ticks.parse_tick_lines(read_table(spark, data_dir, "tick_lines"), keep=["file_name"]))


def tick_record_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested rows per record type; bad rows form the NULL group."""
    return ticks.record_type_counts(ticks.parse_tick_lines(read_table(spark, data_dir, "tick_lines")))


def bad_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed lines with their file, for correction and resend."""
    return ticks.bad_lines(_parsed(spark, data_dir))


def load_end_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish corrected trades and quotes by day and return the published rows."""
    return _published(spark, data_dir, run_dir(spark, "load_end_of_day")).select(*ticks.CORRECTED_COLUMNS)


def trade_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade and quote version whose identity arrived more than once."""
    return ticks.audit_duplicates(_parsed(spark, data_dir))


def latest_ticks_keep_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version filter that keeps records whose identity has NULL fields."""
    return ticks.correct_ticks_keep_null_keys(_parsed(spark, data_dir))


def latest_wins_method_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows only one of the two latest-version methods returns."""
    return ticks.latest_wins_method_diff(_parsed(spark, data_dir))


def arrival_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arrival times of trades and of quotes, showing which loads delivered data."""
    return ticks.arrival_times(_parsed(spark, data_dir))


def correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, corrected trades and superseded versions per day, symbol and exchange."""
    return ticks.correction_summary(_parsed(spark, data_dir))


def trade_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected trade with the mean trade price of its series over the preceding 30 minutes."""
    return ticks.trade_moving_average(_trades(spark, data_dir)).select(
        *ticks.SERIES, "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr")


def closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's closing trade per symbol and exchange, with the trade count."""
    return ticks.closing_prices(_trades(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's return from one trading day's close to the next, across weekends and holidays."""
    return ticks.daily_returns(ticks.closing_prices(_trades(spark, data_dir)))


def latest_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent corrected trade with its moving average."""
    from tessera.operators.explore import latest_row
    averaged = trade_moving_average(spark, data_dir)
    return latest_row(averaged, ["event_tm", "event_seq_nb", "trade_pr", "symbol", "exchange"])


def last_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 corrected trades."""
    from tessera.operators.explore import tail_rows
    trades = _trades(spark, data_dir).select(*ticks.SERIES, "event_tm", "event_seq_nb", "arrival_tm",
                                             "trade_pr")
    return tail_rows(trades, ["event_tm", "event_seq_nb", "trade_pr", "symbol", "exchange", "arrival_tm"],
                     n=30)


def trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile trade price per day and symbol, with exact counts."""
    return ticks.trade_price_quantiles(_trades(spark, data_dir))


def running_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected trade with the price of the last trade at the same instant."""
    return ticks.running_last_price(_trades(spark, data_dir))


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, publish corrected records, enrich every quote and store the result by trade date.

    Enrichment reads the published corrected trades and quotes (both sides
    corrected), so each stage can be rerun on its own; the stored enriched
    rows are returned.
    """
    root = run_dir(spark, "enrich_quotes")
    corrected = _published(spark, data_dir, f"{root}/corrected")
    enriched = ticks.enrich_quotes(ticks.trades_of(corrected), ticks.quotes_of(corrected))
    with shuffles_for(spark, corrected.count()):
        ticks.save_enriched(enriched, f"{root}/enriched")
    return scan_parquet(spark, f"{root}/enriched", ticks.ENRICHED_SCHEMA).select(*ticks.ENRICHED_COLUMNS)


def daily_market_refresh(spark: SparkSession, data_dir: str, date: dt.date | None = None,
                         out: str | None = None) -> DataFrame:
    """Ingest, correct and enrich one trading date end to end; return that date's enriched quotes.

    Without ``date`` the latest trade date in the feed is refreshed; a feed without any gives no
    rows.  Each stage writes its output and the next stage reads it back: the ingest by record
    type, then day ``date`` of corrected records, then day ``date`` of enriched quotes.  The last
    two live in ``out`` (``corrected`` and ``enriched``), by default a new folder; its other days
    are never touched.  The prior day's closing prices are computed from the ingested records
    without being republished.
    """
    root = run_dir(spark, "daily_market_refresh")
    ticks.ingest_ticks(read_table(spark, data_dir, "tick_lines"), f"{root}/ingest")
    records = scan_parquet(spark, f"{root}/ingest", ticks.INGEST_SCHEMA)
    if date is None:
        date = records.where(F.col("partition") == "T").agg(F.max("trade_dt")).first()[0]
    if date is None:
        return spark.createDataFrame([], ticks.ENRICHED_SCHEMA).select(*ticks.ENRICHED_COLUMNS)
    corrected = tick_store.tick_table(spark, f"{out or root}/corrected")
    enriched = tick_store.enriched_table(spark, f"{out or root}/enriched")
    corrected.replace(ticks.correct_ticks(records, dates=[date]), [date])
    # The prior day's close comes from the corrected prior-day trades, computed here and not republished.
    prior_trades = ticks.trades_of(ticks.correct_ticks(records, dates=[date - dt.timedelta(days=1)]))
    today = corrected.read([date])
    enriched.replace(ticks.enrich_quotes(ticks.trades_of(today).unionByName(prior_trades), ticks.quotes_of(today), date=date), [date])
    return enriched.read([date]).select(*ticks.ENRICHED_COLUMNS)


def daily_market_refresh_date(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2026, 3, 12),
                              out: str | None = None) -> DataFrame:
    """:func:`daily_market_refresh` for one named trading date."""
    return daily_market_refresh(spark, data_dir, date, out)


def incremental_tick_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all waiting loads of the feed into the lasting table of corrected ticks at ``store``.

    By default the table is a new one.  Returns what each load added and corrected, by trading date.
    """
    table = tick_store.tick_table(spark, store or run_dir(spark, "tick_store"))
    return tick_store.apply_loads(table, _parsed(spark, data_dir))


def refresh_enriched_quotes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply the waiting loads to the lasting tables of corrected ticks and enriched quotes at ``store``.

    By default the tables are new ones.  Returns the trading dates that each load changed.
    """
    root = store or run_dir(spark, "enriched_store")
    records = _parsed(spark, data_dir)
    with shuffles_for(spark, records.count()):
        return tick_store.refresh_enriched(tick_store.tick_table(spark, f"{root}/corrected"),
                                           tick_store.enriched_table(spark, f"{root}/enriched"), records)


def compact_tick_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Pack the files of the lasting table of corrected ticks at ``store``, by default a new one with all loads."""
    table = tick_store.tick_table(spark, store or run_dir(spark, "tick_store"))
    tick_store.apply_loads(table, _parsed(spark, data_dir))
    return tick_store.pack(table)


def trades_at_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected trade with the quote in force just before it, to judge how well trades were executed."""
    corrected = _published(spark, data_dir, run_dir(spark, "trades_at_quotes"))
    return executions.trades_at_quotes(ticks.trades_of(corrected), ticks.quotes_of(corrected))


def consolidated_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and ask over all exchanges for each symbol, at every moment a quote comes in."""
    return executions.best_quotes(_quotes(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume and volume-weighted average price per day, symbol and exchange."""
    out = run_dir(spark, "daily_vwap")
    executions.sized_trades(read_table(spark, data_dir, "tick_lines")).write.parquet(out)
    return executions.daily_vwap(spark.read.parquet(out))


def stream_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed lines as a stream and return the records."""
    root = run_dir(spark, "stream_tick_ingest")
    lines = tick_stream.read_feed_stream(spark, stream_path(data_dir, "tick_lines"))
    tick_stream.start_tick_ingest(lines, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return scan_parquet(spark, f"{root}/out", ticks.INGEST_SCHEMA).select(*ticks.TICK_COLUMNS)


# Minute bars

def load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store minute bars as CSV, one folder per date and symbol, and read them back."""
    out = run_dir(spark, "load_daily_bars")
    bars.store_daily_bars(read_table(spark, data_dir, "minute_bars"), out)
    return bars.read_daily_bars(spark, out)


def mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean closing price of each symbol's minute bars per day, skipping NULL and NaN closes."""
    return bars.mean_close(read_table(spark, data_dir, "minute_bars"))


# Forum, vehicles, logs

def answers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of each question per calendar month, with the question's date and title."""
    return forum.answers_per_month(read_table(spark, data_dir, "posts"))


def first_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions, answered ones and the median wait for a first answer, by tag."""
    return forum.first_answer_times(read_table(spark, data_dir, "posts"))


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.parse_incidents(read_table(spark, data_dir, "incident_lines"))


def accident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per make-year, write the ``label,accidents`` text report, return the counts."""
    from tessera.sources.files import write_text_report
    report = vehicles.accident_report(_incidents(spark, data_dir))
    out = run_dir(spark, "accident_report")
    write_text_report(report, out, ["label", "accidents"])
    lines = spark.read.text(out)
    parts = F.split(F.col("value"), ",(?=[0-9]+$)", 2)
    return lines.select(F.get(parts, 0).alias("label"), F.get(parts, 1).cast("long").alias("accidents"))


def accidents_with_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accident with the make and model year of its vehicle's sale."""
    return vehicles.accidents_with_make(_incidents(spark, data_dir))


def log_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error lines in every task log file and in total."""
    return logs.error_counts(read_table(spark, data_dir, "log_lines"))


def error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task log line containing ERROR, stripped of surrounding white space."""
    return logs.error_lines(read_table(spark, data_dir, "log_lines")).select(
        "line_id", "file_path", "line_no", "line")


def watch_task_errors(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the log lines that have come in to the error counts at ``store``, by default new ones, and return these."""
    root = store or run_dir(spark, "watch_task_errors")
    lines = spark.readStream.schema(log_stream.LINES_SCHEMA).parquet(stream_path(data_dir, "log_lines"))
    log_stream.start_error_counts(lines, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return log_stream.read_task_errors(spark, f"{root}/counts")


# Telemetry

def _clean_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.clean_frames(read_table(spark, data_dir, "telemetry_frames"))


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the frames by game, logging stage metrics; return the stored frames."""
    frames = read_table(spark, data_dir, "telemetry_frames")
    root = run_dir(spark, "clean_telemetry")
    telemetry.clean_telemetry(frames, f"{root}/frames", metrics_log=f"{root}/metrics")
    stored = spark.read.parquet(f"{root}/frames")
    return stored.select(*[
        (F.col(c).cast("timestamp_ntz") if c == "event_time" else F.col(c).cast(frames.schema[c].dataType)).alias(c)
        for c in frames.columns])


def telemetry_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the telemetry cleaning job and return the stage metrics it appended to its log."""
    frames = read_table(spark, data_dir, "telemetry_frames")
    root = run_dir(spark, "telemetry_stage_metrics")
    telemetry.clean_telemetry(frames, f"{root}/frames", metrics_log=f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics").select("stage", "row_count", "column_count")


def mean_player_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed of each player in each game, over cleaned frames."""
    return telemetry.mean_player_speed(_clean_frames(spark, data_dir))


def player_ball_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each player to the ball in every cleaned frame."""
    return telemetry.player_ball_distance(_clean_frames(spark, data_dir))


def next_goal_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which team scores next: model trained on most frames, scored on every fifth."""
    return telemetry.next_goal_team_model(_clean_frames(spark, data_dir))


def next_scorer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which player scores next: model trained on most frames, scored on every fifth."""
    return telemetry.next_scorer_model(_clean_frames(spark, data_dir))


def next_scorer_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player expected to score next in every fifth frame, beside the one who did."""
    return next_scorer_model(spark, data_dir).drop("p_predicted")


# Profiling

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct rows of every input table."""
    return profile_tables({name: read_table(spark, data_dir, name) for name in TABLES})


# Publications

def prolific_conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conferences with at least 200 papers in 2018, labelled with the decade."""
    return publications.prolific_conferences(read_table(spark, data_dir, "bib_records"))


def conference_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prolific conferences' (booktitle, year, total) rows."""
    return publications.conference_year_totals(read_table(spark, data_dir, "bib_records"))


def venue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records matching the three venue name patterns, tagged with the pattern."""
    return publications.venue_search(read_table(spark, data_dir, "bib_records"))


def dual_venue_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with at least ten papers in both PVLDB-style and SIGMOD venues."""
    return publications.dual_venue_authors(read_table(spark, data_dir, "bib_records"))


def papers_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conference papers per decade for every decade below 2019."""
    return publications.papers_per_decade(read_table(spark, data_dir, "bib_records"))


def papers_per_decade_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conference papers per decade from 1970 to 2010."""
    return publications.papers_per_decade_between(read_table(spark, data_dir, "bib_records"))


def top_data_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with most article titles containing 'data' in any case."""
    return publications.top_data_authors(read_table(spark, data_dir, "bib_records"))


def large_conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conferences whose papers times proceedings exceed 100 pairs."""
    return publications.large_conferences(read_table(spark, data_dir, "bib_records"))


def collaboration_distances(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Co-author steps from one author, by default the one with the most publications, to every other."""
    return publications.collaboration_distances(read_table(spark, data_dir, "bib_records"), start)


# Payments

def detect_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the payment messages as a stream and return the routed rows."""
    root = run_dir(spark, "detect_fraud")
    messages = payment_stream.read_payments(spark, stream_path(data_dir, "payment_msgs"))
    payment_stream.start_fraud_routing(messages, f"{root}/routes", f"{root}/checkpoint").awaitTermination()
    return scan_parquet(spark, f"{root}/routes", payment_stream.ROUTED_SCHEMA).select("msg_offset", "route", "payload")


def fraud_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running route totals over the payment stream and return the current totals."""
    root = run_dir(spark, "fraud_route_totals")
    messages = payment_stream.read_payments(spark, stream_path(data_dir, "payment_msgs"))
    payment_stream.start_route_totals(messages, f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return payment_stream.read_route_totals(spark, f"{root}/totals")


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments below the fraud limit by payers who reach the limit within 24 hours."""
    return payments.split_payments(read_table(spark, data_dir, "payment_msgs"))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and approximate distinct paying accounts per day and route."""
    return payments.approx_distinct_payers(
        payments.classify_payments(read_table(spark, data_dir, "payment_msgs")))


# Product dimension

def load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feed batches in order, publish the dimension as a SQL table and read it back."""
    feed = read_table(spark, data_dir, "product_feed")
    root = run_dir(spark, "load_product_dimension")
    products.quarantined(feed).write.parquet(f"{root}/quarantine")
    final = products.apply_batches(spark, feed, f"{root}/versions")
    table = f"product_dimension_{root.rsplit('/', 1)[-1]}"
    (spark.read.parquet(final).write.mode("errorifexists")
     .option("path", f"{root}/table").saveAsTable(table))
    return spark.table(table).select(*products.DIMENSION_COLUMNS)


def product_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each product as a SQL table and return it, to reproduce past reports."""
    root = run_dir(spark, "product_dimension_history")
    history = products.version_history(read_table(spark, data_dir, "product_feed"))
    return stage_table(history, f"product_history_{root.rsplit('/', 1)[-1]}", temporary=False, path=f"{root}/table")


def quarantined_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed rows without a product key as a SQL table and return them, for repair and resend."""
    root = run_dir(spark, "quarantined_products")
    rows = products.quarantined(read_table(spark, data_dir, "product_feed")).select(
        "feed_row_id", "load_batch", *products.DIMENSION_COLUMNS[1:-1])
    return stage_table(rows, f"product_quarantine_{root.rsplit('/', 1)[-1]}", temporary=False, path=f"{root}/table")


def product_change_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each incoming product row inserts a new product or updates a known one."""
    return products.change_actions(read_table(spark, data_dir, "product_feed"))


def _table_profile_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
             f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS column_count, "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count"
             for t in TABLES]
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()


def quote_spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote spread and crossed-quote counts per day, symbol and exchange, over corrected quotes."""
    return ticks.quote_spread_summary(_quotes(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close trade prices per symbol and exchange, over corrected trades."""
    return ticks.daily_price_bars(_trades(spark, data_dir))


def team_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean player speed of each team in each game, over cleaned frames."""
    return telemetry.team_speed(_clean_frames(spark, data_dir))


def player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on the ball, passes, losses and boost used of each player in each game, over cleaned frames."""
    return telemetry.player_game_stats(_clean_frames(spark, data_dir))
