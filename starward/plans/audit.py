"""The audit log: dashboard listing, per-run step status and failure summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starward.functions import hour_minute, long_date, month_id

#: Messages the warehouse steps log when they succeed; any other message is a failure.
SUCCESS_TEXTS = (
    "calendar loaded",
    "clinics synced",
    "doctors synced",
    "shifts synced",
    "procedures synced",
    "patients synced",
    "doctor shifts synced",
    "visits synced",
)


def etl_dashboard_log(log: DataFrame) -> DataFrame:
    """Every log row with its long English date and ``HH:mm`` time; message cut to 2,000 characters."""
    return log.select(
        "log_id",
        long_date("logged_at").alias("etl_date"),
        hour_minute("logged_at").alias("etl_time"),
        "action",
        F.substring("message", 1, 2000).alias("message"),
    )


def _succeeded(message) -> F.Column:
    return F.coalesce(message.isin(*SUCCESS_TEXTS), F.lit(False))


def run_status(log: DataFrame) -> DataFrame:
    """One status per run (calendar date of the log time) and step; the latest row decides."""
    rows = log.filter(F.col("logged_at").isNotNull() & F.col("action").isNotNull())
    last = rows.groupBy(F.to_date("logged_at").alias("run_date"), "action").agg(
        F.max_by(F.struct("log_id", "message"), F.col("log_id")).alias("_last")
    )
    return last.select(
        "run_date",
        "action",
        F.when(_succeeded(F.col("_last.message")), F.lit(1)).otherwise(F.lit(-1)).alias("status"),
        F.col("_last.log_id").alias("log_id"),
    )


def etl_failure_summary(log: DataFrame) -> DataFrame:
    """Entries, failures and the last error text per step and month of the log."""
    rows = log.filter(F.col("logged_at").isNotNull() & F.col("action").isNotNull()).withColumn(
        "_failed", ~_succeeded(F.col("message"))
    )
    return rows.groupBy("action", month_id("logged_at").alias("month_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if("_failed").alias("failures"),
        F.max_by(F.when(F.col("_failed"), F.struct("message")), F.when(F.col("_failed"), F.col("log_id"))).alias("_e"),
    ).select("action", "month_id", "entries", "failures", F.col("_e.message").alias("last_error"))
