"""User reports: states and sign-up cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.dates import epoch_ms_to_ts, month_index, year_month_label
from shelfscan.functions.text import state_code
from shelfscan.operators.versions import current_documents
from shelfscan.plans.quality import dedupe_user_docs


def _scanning_users(docs: DataFrame) -> DataFrame:
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "userId", "dateScanned"))
    return cur.filter(F.col("userId").isNotNull())


def users_by_state(user_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Users, active users and users with a current receipt, per normalised US state code."""
    users = dedupe_user_docs(user_docs)
    scanners = _scanning_users(docs).select("userId").distinct().withColumn("_scans", F.lit(True))
    j = users.join(scanners, "userId", "left")
    return j.groupBy(state_code(F.col("state")).alias("state_code")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("active")).cast("bigint").alias("active_users"),
        F.count_if(F.coalesce(F.col("_scans"), F.lit(False))).cast("bigint").alias("scanning_users"),
    )


def user_signup_cohorts(user_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Per monthly sign-up cohort and months since sign-up: cohort size and users who scanned then."""
    users = dedupe_user_docs(user_docs).select(
        "userId",
        year_month_label(F.col("dateCreated")).alias("cohort_month"),
        month_index(F.col("dateCreated")).alias("_cm"),
    )
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Distinct (user, scan month) first: the busiest user becomes one row per month before the join.
    scans = (
        _scanning_users(docs)
        .select("userId", month_index(epoch_ms_to_ts(F.col("dateScanned"))).alias("_sm"))
        .distinct()
    )
    active = (
        scans.join(users, "userId", "inner")
        .select("userId", "cohort_month", (F.col("_sm") - F.col("_cm")).cast("int").alias("months_after"))
        .filter(F.col("months_after") >= 0)
        .groupBy("cohort_month", "months_after")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month", "inner").select("cohort_month", "months_after", "cohort_size", "active_users")
