"""Job entry points: each reads the export tables under ``base_dir`` and returns the
result of one report as a lazy DataFrame.

``base_dir`` holds ``receipt_docs``, ``user_docs`` and ``brand_docs`` (and
``receipt_jsonl`` for raw export lines) as Parquet.  Jobs that store tables
write under a fresh folder inside the session's ``spark.checkpoint.dir``
unless a target is given.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from shelfscan.functions.decimals import DECIMAL_TEXT_PATTERN
from shelfscan.plans import approx, audits, clusters, history, models, quality, receipts, recommend, reports, restated, sharing, similar, spans, tables, users
from shelfscan.session import scratch_path
from shelfscan.sources import buckets, clustered, erasure, exports, storage, upkeep

# Scan-month window of the headline brand report.
REPORT_START = "2021-01-01"
REPORT_END = "2021-03-01"
TOP_N = 5

# How receipt spend differs by outcome.
SPEND_BY_STATUS = f"""
SELECT rewardsReceiptStatus, count(*) AS receipts,
       avg(CASE WHEN totalSpent RLIKE r'{DECIMAL_TEXT_PATTERN}' THEN CAST(totalSpent AS double) END) AS avg_spent,
       sum(purchasedItemCount) AS items
FROM receipts GROUP BY rewardsReceiptStatus"""


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.receipt_docs(spark, base_dir)


def _rpi(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = _docs(spark, base_dir)
    return tables.build_receipts(docs), tables.build_purchases(docs), tables.build_items(docs)


def _rpi_window(spark: SparkSession, base_dir: str, start: str, end: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tables for a scan-window report: receipts read only for the window's scans."""
    docs = _docs(spark, base_dir)
    in_window = reports.scanned_in_window(docs, start, end)
    return tables.build_receipts(in_window), tables.build_purchases(docs), tables.build_items(docs)


# Table builders.


def _store(spark: SparkSession, df: DataFrame, target: str | None, name: str) -> DataFrame:
    return storage.replace_table(spark, df, target or scratch_path(spark, "tables"), name)


def build_receipts_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the receipts table, store it as ``receipts`` under ``target`` and return it."""
    return _store(spark, tables.build_table_by_name(spark, "receipts", base_dir), target, "receipts")


def build_purchases_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the purchases table, store it as ``purchases`` under ``target`` and return it."""
    return _store(spark, tables.build_table_by_name(spark, "purchases", base_dir), target, "purchases")


def build_items_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the items table, store it as ``items`` under ``target`` and return it."""
    return _store(spark, tables.build_table_by_name(spark, "items", base_dir), target, "items")


def build_rewards_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the rewards table, store it as ``rewards`` under ``target`` and return it."""
    return _store(spark, tables.build_table_by_name(spark, "rewards", base_dir), target, "rewards")


def build_users_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the users table, store it as ``users`` under ``target`` and return it."""
    return _store(spark, tables.build_table_by_name(spark, "users", base_dir), target, "users")


def build_brands_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the brands table, store it as ``brands`` under ``target`` and return it."""
    return _store(spark, tables.build_table_by_name(spark, "brands", base_dir), target, "brands")


def build_table_by_name(spark: SparkSession, base_dir: str, name: str = "purchases") -> DataFrame:
    return tables.build_table_by_name(spark, name, base_dir)


def flatten_receipt_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.flatten_receipt_headers(_docs(spark, base_dir))


def parse_receipt_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export lines parsed into receipt documents (blank and broken lines set aside)."""
    docs, _ = exports.parse_receipt_export_lines(exports.receipt_jsonl(spark, base_dir))
    return docs


def rejected_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export lines that are not complete receipt documents, with the reason."""
    _, rejects = exports.parse_receipt_export_lines(exports.receipt_jsonl(spark, base_dir))
    return rejects


# Storage.


def materialize_report_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "report-tables")
    return storage.materialize_tables(spark, _docs(spark, base_dir), target)


def run_receipt_reports(
    spark: SparkSession, base_dir: str, target: str | None = None, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """A report run: store the report tables if absent, then report from the stored tables.

    Returns the top-five brands per scan month of the window; the barcode
    coverage, the run's second result, is stored beside the tables as
    ``barcode_coverage`` (read it with :func:`shelfscan.sources.storage.read_stored`).
    """
    target = target or scratch_path(spark, "report-tables")
    storage.materialize_tables(spark, _docs(spark, base_dir), target)
    r, p, i = (storage.read_stored(spark, target, n) for n in ("receipts", "purchases", "items"))
    top, coverage = reports.run_receipt_reports(r, p, i, TOP_N, start, end)
    storage.replace_table(spark, coverage, target, "barcode_coverage")
    return top


def refresh_stored_tables(
    spark: SparkSession, base_dir: str, target: str | None = None, names: tuple[str, ...] = tables.TABLE_NAMES
) -> DataFrame:
    """Rebuild the named tables from the present exports, in place of the stored ones."""
    return storage.refresh_tables(spark, base_dir, target or scratch_path(spark, "tables"), names)


def query_stored_tables(spark: SparkSession, base_dir: str, sql: str = SPEND_BY_STATUS, target: str | None = None) -> DataFrame:
    """Result of an SQL text over the six stored tables, those not stored yet being built first."""
    target = target or scratch_path(spark, "tables")
    absent = [n for n in tables.TABLE_NAMES if not storage.table_exists(spark, target, n)]
    storage.refresh_tables(spark, base_dir, target, absent)
    return storage.query_tables(spark, target, sql)


def erase_users(spark: SparkSession, base_dir: str, user_ids: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Erase users, by default all inactive ones, from the stored tables; those not stored yet are built first."""
    target = target or scratch_path(spark, "tables")
    storage.refresh_tables(spark, base_dir, target, [n for n in erasure.ERASED_BY if not storage.table_exists(spark, target, n)])
    if user_ids is None:
        ids = exports.user_docs(spark, base_dir).filter("active = false").selectExpr("_id AS userId")
    else:
        ids = spark.createDataFrame([(u,) for u in user_ids], "userId string")
    return erasure.erase_users(spark, target, ids, _docs(spark, base_dir))


# Brand reports.


def purchase_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchase_detail(*_rpi(spark, base_dir))


def monthly_brand_ranking(spark: SparkSession, base_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    return reports.monthly_brand_ranking(*_rpi_window(spark, base_dir, start, end), start, end)


def top_brands_by_month(spark: SparkSession, base_dir: str, n: int = TOP_N, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    return reports.top_brands_by_month(*_rpi_window(spark, base_dir, start, end), n, start, end)


def top_brands_from_stored_tables(
    spark: SparkSession,
    base_dir: str,
    n: int = TOP_N,
    start: str = REPORT_START,
    end: str = REPORT_END,
    database: str | None = None,
) -> DataFrame:
    """Top brands by month from the report tables of ``database``, without reading the exports again.

    Without ``database``, the tables are stored in a new one first.
    """
    if database is None:
        target = scratch_path(spark, "report_tables")
        database = target.rsplit("/", 1)[1].replace("-", "_")
        clustered.store_report_tables(spark, _docs(spark, base_dir), target, database)
    return reports.top_brands_by_month(*clustered.report_tables(spark, database), n, start, end)


def top_brands_all_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_brands_all_months(*_rpi(spark, base_dir), TOP_N)


def top_brands_by_purchase_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_brands_by_purchase_month(*_rpi(spark, base_dir), TOP_N)


def brand_units_by_scan_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.brand_units_by_scan_month(*_rpi(spark, base_dir))


def brand_units_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.brand_units_month_over_month(reports.brand_units_by_scan_month(*_rpi(spark, base_dir)))


def brand_units_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.brand_units_by_company(*_rpi(spark, base_dir), exports.brand_docs(spark, base_dir))


def scan_month_buckets(spark: SparkSession, base_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    return reports.scan_month_buckets(tables.build_receipts(_docs(spark, base_dir)), start, end)


def parsed_export_reports(spark: SparkSession, base_dir: str, n: int = TOP_N, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The brand and barcode reports over receipts parsed from raw export lines, told apart by ``report``."""
    docs = parse_receipt_exports(spark, base_dir)
    r, p, i = tables.build_receipts(docs), tables.build_purchases(docs), tables.build_items(docs)
    return reports.labelled_reports(*reports.run_receipt_reports(r, p, i, n, start, end))


# Barcode coverage.


def purchase_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchase_months(tables.build_purchases(_docs(spark, base_dir)))


def barcode_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.barcode_coverage(tables.build_purchases(_docs(spark, base_dir)))


def barcode_coverage_all_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.barcode_coverage_all_groups(tables.build_purchases(_docs(spark, base_dir)))


def missing_barcode_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_barcode_share(tables.build_purchases(_docs(spark, base_dir)))


def barcode_coverage_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.barcode_coverage_by_brand(_docs(spark, base_dir))


# Current receipt versions.


def upsert_receipt_versions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the exports under ``base_dir`` into the stored table ``current_receipts`` and return its rows.

    Call it once for each folder of new exports, in any order; a repeated call changes nothing.
    Only the buckets of the receipts in these exports are rewritten.
    """
    target, rows = target or scratch_path(spark, "tables"), receipts.current_receipt_rows(_docs(spark, base_dir))
    bucket = buckets.by_creation("receiptId")
    return buckets.merge(spark, target, "current_receipts", rows, bucket, receipts.merge_receipt_versions).drop("exported_at")


def receipt_version_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the exports under ``base_dir`` into the stored table ``receipt_versions`` and return it.

    Call it once for each folder of new exports, in any order; a repeated call changes nothing.
    Only the buckets of the receipts in these exports are rewritten.
    """
    versions = history.with_validity(history.receipt_versions(_docs(spark, base_dir)))
    bucket = buckets.by_creation("receiptId")
    return buckets.merge(spark, target or scratch_path(spark, "tables"), "receipt_versions", versions, bucket, history.merge_histories)


def withdraw_exports(
    spark: SparkSession, base_dir: str, first: int = 20210215, last: int = 20210221, target: str | None = None
) -> DataFrame:
    """Take the daily exports from ``first`` to ``last`` out of the tables under ``target``, which are loaded first if absent."""
    if target is None or not all(buckets.exists(spark, target, name) for name in tables.RECEIPT_SPECS):
        target = target or scratch_path(spark, "tables")
        upkeep.load_exports(spark, target, _docs(spark, base_dir))
    return upkeep.withdraw_exports(spark, target, first, last)


def combine_receipt_feeds(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the documents of both receipt feeds, lines included, as ``receipt_history``; returns it without the lines."""
    raw = exports.receipt_jsonl(spark, base_dir).select("export_batch", "line")
    parsed, _ = exports.parse_receipt_export_lines(raw, extra_fields=("receiptSource",))
    return _store(spark, history.combined_feeds(_docs(spark, base_dir), parsed), target, "receipt_history").drop(tables.LINES)


def new_user_brand_spend(spark: SparkSession, base_dir: str, start: str = "2020-09-01", end: str = "2021-03-01") -> DataFrame:
    return receipts.new_user_brand_spend(_docs(spark, base_dir), dedupe_user_docs(spark, base_dir), start, end)


def receipt_status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.receipt_status_by_month(_docs(spark, base_dir))


def user_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.user_monthly_activity(_docs(spark, base_dir))


def spend_by_purchase_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.spend_by_purchase_month(_docs(spark, base_dir))


def points_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.points_by_user(_docs(spark, base_dir))


def receipt_settlement_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.receipt_settlement_times(_docs(spark, base_dir))


def receipt_line_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.receipt_line_summary(_docs(spark, base_dir))


def item_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.item_count_mismatch(_docs(spark, base_dir))


def brand_pairs_in_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.brand_pairs_in_receipts(_docs(spark, base_dir))


def user_scan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.user_scan_summary(_docs(spark, base_dir), exports.user_docs(spark, base_dir))


# Users.


def users_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.users_by_state(exports.user_docs(spark, base_dir), _docs(spark, base_dir))


def user_signup_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_signup_cohorts(exports.user_docs(spark, base_dir), _docs(spark, base_dir))


def dedupe_user_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_user_docs(exports.user_docs(spark, base_dir))


def duplicate_user_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_user_docs(exports.user_docs(spark, base_dir))


# Data quality.


def duplicate_receipt_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_receipt_docs(_docs(spark, base_dir))


def receipts_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.receipts_without_lines(_docs(spark, base_dir))


def orphan_receipt_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_receipt_users(_docs(spark, base_dir), exports.user_docs(spark, base_dir))


def validate_receipt_docs(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store documents that break a rule as ``quarantined_receipts``, with the rules, and count them."""
    return quality.broken_rules(_store(spark, quality.quarantine_receipt_docs(_docs(spark, base_dir)), target, "quarantined_receipts"))


def field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.field_completeness(_docs(spark, base_dir))


def recover_missing_barcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.recover_missing_barcodes(_docs(spark, base_dir), tables.build_items(_docs(spark, base_dir)))


def resubmitted_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.resubmitted_receipts(_docs(spark, base_dir))


def barcode_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.barcode_variants(tables.build_items(_docs(spark, base_dir)))


def unknown_brand_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_brand_codes(tables.build_items(_docs(spark, base_dir)), exports.brand_docs(spark, base_dir))


def line_brand_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return quality.line_brand_fanout(tables.build_purchases(docs), tables.build_items(docs))


def brand_code_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.brand_code_backfill(tables.build_items(_docs(spark, base_dir)))


def items_with_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.items_with_brands(tables.build_items(_docs(spark, base_dir)), exports.brand_docs(spark, base_dir))


def rewards_partner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rewards_partner_summary(tables.build_rewards(_docs(spark, base_dir)))


# Approximate statistics.


def approx_distinct_users_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_users_by_month(_docs(spark, base_dir))


def approx_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(_docs(spark, base_dir))


def approx_top_barcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_barcodes(tables.build_purchases(_docs(spark, base_dir)))


def approx_distinct_barcodes_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_barcodes_by_brand(tables.build_items(_docs(spark, base_dir)))


# Linked groups.


def barcode_brand_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return clusters.barcode_brand_groups(spark, tables.build_items(_docs(spark, base_dir)))


def product_variant_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return clusters.product_variant_clusters(spark, tables.build_items(_docs(spark, base_dir)))


# Models.


def predict_missing_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.predict_missing_brand(_docs(spark, base_dir), exports.brand_docs(spark, base_dir))


def predict_receipt_rejection(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.predict_receipt_rejection(_docs(spark, base_dir))


def recommend_brands(spark: SparkSession, base_dir: str, k: int = recommend.TOP_K) -> DataFrame:
    return recommend.recommend_brands(_docs(spark, base_dir), k)


def recommendation_hits(spark: SparkSession, base_dir: str, k: int = recommend.TOP_K) -> DataFrame:
    return recommend.recommendation_hits(_docs(spark, base_dir), k)


# Restated and long-term figures.


def restated_monthly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return restated.restated_monthly_spend(_docs(spark, base_dir))


def user_points_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts.user_points_ledger(_docs(spark, base_dir))


def scan_month_span_statistics(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Users and spend over every span of scan months, from the summaries stored under ``target``, which are brought up to date."""
    return spans.span_statistics(spans.renew_summaries(spark, target or scratch_path(spark, "tables"), _docs(spark, base_dir)))


# Similar products.


def match_similar_products(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return similar.match_similar_products(docs, tables.build_items(docs))


def similar_product_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar.similar_product_accuracy(tables.build_items(_docs(spark, base_dir)))


# Data for partners.


def share_purchases_with_companies(spark: SparkSession, base_dir: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Store an extract of purchases for each company under ``target``, and return all of them.

    Give the same ``secret`` each time for the same buyers; without one, this run makes its own.
    """
    rows = sharing.company_purchases(_docs(spark, base_dir), exports.brand_docs(spark, base_dir), secret or secrets.token_hex(32))
    return sharing.write_extracts(spark, rows, target or scratch_path(spark, "tables"))
