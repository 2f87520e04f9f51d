"""Bank reports: loan screening, card eligibility and account statement summaries.

Each report is one aggregation.  The screening reports count every rule with
``count_if`` in a single pass, so a whole report costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import digits_to_int


def clean_loan_amounts(loans: DataFrame) -> DataFrame:
    """Each loan row with ``loan_amount_value``: the digits of ``loan_amount`` read as an int."""
    return loans.select("customer_id", "loan_amount",
                        digits_to_int("loan_amount").alias("loan_amount_value"))


def loan_report(loans: DataFrame, large_over: int = 100000, income_over: int = 60000,
                cheques: int = 2, low_income_under: int = 50000, status: str = "SINGLE",
                spend_over: int = 5000) -> DataFrame:
    """Counts of loans under five screening rules, in one row.

    ``large_loans``: cleaned amount above ``large_over``; ``high_income``:
    income above ``income_over``; ``bounced_low_income``: at least ``cheques``
    returned cheques and income below ``low_income_under``; ``bounced_single``:
    at least ``cheques`` returned cheques and marital status exactly ``status``;
    ``high_spenders``: expenditure above ``spend_over``.  NULL never matches.
    """
    amount = digits_to_int("loan_amount")
    returned = F.col("returned_cheque") >= cheques
    return loans.agg(
        F.count_if(amount > large_over).alias("large_loans"),
        F.count_if(F.col("income") > income_over).alias("high_income"),
        F.count_if(returned & (F.col("income") < low_income_under)).alias("bounced_low_income"),
        F.count_if(returned & (F.col("marital_status") == status)).alias("bounced_single"),
        F.count_if(F.col("expenditure") > spend_over).alias("high_spenders"))


def loans_per_category(loans: DataFrame) -> DataFrame:
    """Loans in each category as written (NULL is a category of its own)."""
    return loans.groupBy("loan_category").agg(F.count(F.lit(1)).alias("loans"))


def card_report(cards: DataFrame, min_score: int = 650, min_age: int = 18,
                min_balance: int = 1000, geography: str = "Spain",
                salary_line: int = 100000) -> DataFrame:
    """Counts of card customers under five rules, in one row.

    ``eligible``: score, age, balance, at least one product and active;
    ``active_members``; ``in_spain`` (exact text); ``exited_high_earners``:
    salary above the line and exited; ``multi_product_low_earners``: salary
    below the line and more than one product.
    """
    active = F.col("is_active_member") == 1
    eligible = ((F.col("credit_score") >= min_score) & (F.col("age") >= min_age)
                & (F.col("balance") > min_balance) & (F.col("num_of_products") >= 1) & active)
    salary = F.col("estimated_salary")
    return cards.agg(
        F.count_if(eligible).alias("eligible"),
        F.count_if(active).alias("active_members"),
        F.count_if(F.col("geography") == geography).alias("in_spain"),
        F.count_if((salary > salary_line) & (F.col("exited") == 1)).alias("exited_high_earners"),
        F.count_if((salary < salary_line) & (F.col("num_of_products") > 1)).alias(
            "multi_product_low_earners"))


def txns_per_account(txns: DataFrame) -> DataFrame:
    """Transactions on each account."""
    return txns.groupBy("account_no").agg(F.count(F.lit(1)).alias("txns"))


def max_withdrawal(txns: DataFrame) -> DataFrame:
    """Largest single withdrawal of each account (NULL when it has none)."""
    return txns.groupBy("account_no").agg(F.max("withdrawal_amt").alias("max_withdrawal"))


def extreme_amount_account(txns: DataFrame, column: str, largest: bool, out: str,
                           descending: bool = False, skip_nulls: bool = False, k: int = 1) -> DataFrame:
    """Per account the greatest (``largest``) or least non-NULL ``column``, then the first ``k`` accounts.

    The default order is ascending with NULL first and ties by account, so an
    account with no amount comes first whenever one exists.  ``descending``
    reverses the order (NULL last) and ``skip_nulls`` drops such accounts.  A
    per-partition top-k: only ``k`` rows per partition meet at the end.
    """
    agg = F.max(column) if largest else F.min(column)
    per_account = txns.groupBy("account_no").agg(agg.alias(out))
    if skip_nulls:
        per_account = per_account.where(F.col(out).isNotNull())
    first = F.col(out).desc_nulls_last() if descending else F.col(out).asc_nulls_first()
    return per_account.orderBy(first, F.col("account_no").asc()).limit(k)


def min_withdrawal(txns: DataFrame, **options) -> DataFrame:
    """The account whose smallest withdrawal is lowest (ascending, NULL first)."""
    return extreme_amount_account(txns, "withdrawal_amt", largest=False, out="min_withdrawal", **options)


def max_deposit(txns: DataFrame, **options) -> DataFrame:
    """The account whose largest deposit is lowest (kept ascending, NULL first)."""
    return extreme_amount_account(txns, "deposit_amt", largest=True, out="max_deposit", **options)


def min_deposit(txns: DataFrame, **options) -> DataFrame:
    """The account whose smallest deposit is lowest (ascending, NULL first)."""
    return extreme_amount_account(txns, "deposit_amt", largest=False, out="min_deposit", **options)


def balance_totals(txns: DataFrame) -> DataFrame:
    """Sum of the balance column per account."""
    return txns.groupBy("account_no").agg(F.sum("balance_amt").alias("total_balance"))


def txns_per_date(txns: DataFrame) -> DataFrame:
    """Transactions per value date (NULL is one date)."""
    return txns.groupBy("value_date").agg(F.count(F.lit(1)).alias("txns"))


def heavy_withdrawers(txns: DataFrame, over: float = 100000) -> DataFrame:
    """Accounts whose total withdrawals exceed ``over``."""
    totals = txns.groupBy("account_no").agg(F.sum("withdrawal_amt").alias("total_withdrawal"))
    return totals.where(F.col("total_withdrawal") > over)


LOAN_REPORT_SQL = """
SELECT count(*) FILTER (WHERE amt > 100000) AS large_loans,
       count(*) FILTER (WHERE income > 60000) AS high_income,
       count(*) FILTER (WHERE returned_cheque >= 2 AND income < 50000) AS bounced_low_income,
       count(*) FILTER (WHERE returned_cheque >= 2 AND marital_status = 'SINGLE') AS bounced_single,
       count(*) FILTER (WHERE expenditure > 5000) AS high_spenders
FROM (SELECT *, TRY_CAST(nullif(regexp_replace(loan_amount, '[^0-9]', '', 'g'), '') AS INTEGER) AS amt
      FROM loans)
"""

CLEAN_LOAN_AMOUNTS_SQL = """
SELECT customer_id, loan_amount,
       TRY_CAST(nullif(regexp_replace(loan_amount, '[^0-9]', '', 'g'), '') AS INTEGER) AS loan_amount_value
FROM loans
"""

LOANS_PER_CATEGORY_SQL = "SELECT loan_category, count(*) AS loans FROM loans GROUP BY loan_category"

CARD_REPORT_SQL = """
SELECT count(*) FILTER (WHERE credit_score >= 650 AND age >= 18 AND balance > 1000
                        AND num_of_products >= 1 AND is_active_member = 1) AS eligible,
       count(*) FILTER (WHERE is_active_member = 1) AS active_members,
       count(*) FILTER (WHERE geography = 'Spain') AS in_spain,
       count(*) FILTER (WHERE estimated_salary > 100000 AND exited = 1) AS exited_high_earners,
       count(*) FILTER (WHERE estimated_salary < 100000 AND num_of_products > 1) AS multi_product_low_earners
FROM cards
"""

TXNS_PER_ACCOUNT_SQL = "SELECT account_no, count(*) AS txns FROM bank_txns GROUP BY account_no"

MAX_WITHDRAWAL_SQL = """
SELECT account_no, max(withdrawal_amt) AS max_withdrawal FROM bank_txns GROUP BY account_no
"""

MIN_WITHDRAWAL_SQL = """
SELECT account_no, min(withdrawal_amt) AS min_withdrawal FROM bank_txns GROUP BY account_no
ORDER BY min_withdrawal ASC NULLS FIRST, account_no LIMIT 1
"""

MAX_DEPOSIT_SQL = """
SELECT account_no, max(deposit_amt) AS max_deposit FROM bank_txns GROUP BY account_no
ORDER BY max_deposit ASC NULLS FIRST, account_no LIMIT 1
"""

MIN_DEPOSIT_SQL = """
SELECT account_no, min(deposit_amt) AS min_deposit FROM bank_txns GROUP BY account_no
ORDER BY min_deposit ASC NULLS FIRST, account_no LIMIT 1
"""

BALANCE_TOTALS_SQL = """
SELECT account_no, sum(balance_amt) AS total_balance FROM bank_txns GROUP BY account_no
"""

TXNS_PER_DATE_SQL = "SELECT value_date, count(*) AS txns FROM bank_txns GROUP BY value_date"

HEAVY_WITHDRAWERS_SQL = """
SELECT account_no, sum(withdrawal_amt) AS total_withdrawal FROM bank_txns
GROUP BY account_no HAVING sum(withdrawal_amt) > 100000
"""
