"""Each job against its reference SQL on DuckDB, over the whole tables at sf0.01 and the odd tables."""

import os

import pytest

import oracle
from tidyload import jobs
from tidyload.plans import audits, checks, clean, customers, finance, outlook, reports, snapshots
from tidyload.sources import archive

CASES = {
    "clean_orders": (jobs.clean_orders, clean.CLEAN_ORDERS_SQL),
    "clean_payments": (jobs.clean_payments, clean.CLEAN_PAYMENTS_SQL),
    "clean_reviews": (jobs.clean_reviews, clean.CLEAN_REVIEWS_SQL),
    "clean_order_updates": (jobs.clean_order_updates, clean.CLEAN_ORDER_UPDATES_SQL),
    "orders_by_status": (jobs.orders_by_status, reports.ORDERS_BY_STATUS_SQL),
    "top_payment_types": (jobs.top_payment_types, reports.TOP_PAYMENT_TYPES_SQL),
    "top_review_scores": (jobs.top_review_scores, reports.TOP_REVIEW_SCORES_SQL),
    "orders_with_most_payments": (jobs.orders_with_most_payments, reports.ORDERS_WITH_MOST_PAYMENTS_SQL),
    "average_review_score": (jobs.average_review_score, reports.AVERAGE_REVIEW_SCORE_SQL),
    "monthly_orders_by_status": (jobs.monthly_orders_by_status, reports.MONTHLY_ORDERS_BY_STATUS_SQL),
    "delivery_performance_by_month": (jobs.delivery_performance_by_month,
                                      reports.DELIVERY_PERFORMANCE_BY_MONTH_SQL),
    "customer_order_counts": (jobs.customer_order_counts, reports.CUSTOMER_ORDER_COUNTS_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    "orders_without_review": (jobs.orders_without_review, reports.ORDERS_WITHOUT_REVIEW_SQL),
    "orders_without_payment": (jobs.orders_without_payment, reports.ORDERS_WITHOUT_PAYMENT_SQL),
    "payment_value_by_type": (jobs.payment_value_by_type, reports.PAYMENT_VALUE_BY_TYPE_SQL),
    "order_payment_totals": (jobs.order_payment_totals, reports.ORDER_PAYMENT_TOTALS_SQL),
    "installments_by_payment_type": (jobs.installments_by_payment_type, reports.INSTALLMENTS_BY_PAYMENT_TYPE_SQL),
    "multi_method_orders": (jobs.multi_method_orders, reports.MULTI_METHOD_ORDERS_SQL),
    "payment_sequence_gaps": (jobs.payment_sequence_gaps, reports.PAYMENT_SEQUENCE_GAPS_SQL),
    "top_customers_by_spend": (jobs.top_customers_by_spend, reports.TOP_CUSTOMERS_BY_SPEND_SQL),
    "daily_revenue_running_total": (jobs.daily_revenue_running_total, reports.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    "review_response_times": (jobs.review_response_times, reports.REVIEW_RESPONSE_TIMES_SQL),
    "review_score_by_delivery_delay": (jobs.review_score_by_delivery_delay,
                                       reports.REVIEW_SCORE_BY_DELIVERY_DELAY_SQL),
    "review_comment_terms": (jobs.review_comment_terms, reports.REVIEW_COMMENT_TERMS_SQL),
    "null_token_counts": (jobs.null_token_counts, audits.NULL_TOKEN_COUNTS_SQL),
    "timestamp_parse_failures": (jobs.timestamp_parse_failures, audits.TIMESTAMP_PARSE_FAILURES_SQL),
    "infer_feed_column_types": (jobs.infer_feed_column_types, audits.INFER_FEED_COLUMN_TYPES_SQL),
    "feed_column_profile": (jobs.feed_column_profile, audits.FEED_COLUMN_PROFILE_SQL),
    "feed_preview": (jobs.feed_preview, audits.FEED_PREVIEW_SQL),
    "duplicate_key_counts": (jobs.duplicate_key_counts, audits.DUPLICATE_KEY_COUNTS_SQL),
    "null_key_rows": (jobs.null_key_rows, audits.NULL_KEY_ROWS_SQL),
    "orphan_payments": (jobs.orphan_payments, audits.ORPHAN_PAYMENTS_SQL),
    "orphan_reviews": (jobs.orphan_reviews, audits.ORPHAN_REVIEWS_SQL),
    "repeated_order_rows": (jobs.repeated_order_rows, audits.REPEATED_ORDER_ROWS_SQL),
    "review_id_reuse": (jobs.review_id_reuse, audits.REVIEW_ID_REUSE_SQL),
    "conflicting_payment_copies": (jobs.conflicting_payment_copies, audits.CONFLICTING_PAYMENT_COPIES_SQL),
    "status_text_variants": (jobs.status_text_variants, audits.STATUS_TEXT_VARIANTS_SQL),
    "payment_type_variants": (jobs.payment_type_variants, audits.PAYMENT_TYPE_VARIANTS_SQL),
    "late_arriving_rows": (jobs.late_arriving_rows, audits.LATE_ARRIVING_ROWS_SQL),
    "file_landing_audit": (jobs.file_landing_audit, audits.FILE_LANDING_AUDIT_SQL),
    "order_update_lag": (jobs.order_update_lag, audits.ORDER_UPDATE_LAG_SQL),
    "check_not_null": (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_primary_key": (jobs.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (jobs.check_foreign_key, checks.CHECK_FOREIGN_KEY_SQL),
    "check_bounds": (jobs.check_bounds, checks.CHECK_BOUNDS_SQL),
    "load_gate": (jobs.load_gate, checks.LOAD_GATE_SQL),
    "stage_row_counts": (jobs.stage_row_counts, checks.STAGE_ROW_COUNTS_SQL),
    "store_row_counts": (jobs.store_row_counts, checks.STORE_ROW_COUNTS_SQL),
    "build_order_mart": (jobs.build_order_mart, customers.ORDER_MART_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "order_backlog_by_month": (jobs.order_backlog_by_month, snapshots.ORDER_BACKLOG_SQL),
    "compact_landed_files": (jobs.compact_landed_files, archive.COMPACT_LANDED_FILES_SQL),
    "publish_order_changes": (jobs.publish_order_changes, snapshots.ORDER_CHANGES_SQL),
    "installment_receivables_by_month": (jobs.installment_receivables_by_month, finance.INSTALLMENT_RECEIVABLES_SQL),
    "revenue_restatements": (jobs.revenue_restatements, finance.REVENUE_RESTATEMENTS_SQL),
    "delivery_time_survival": (jobs.delivery_time_survival, outlook.DELIVERY_TIME_SURVIVAL_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons(data_dir):
    return {f: oracle.duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, cons, folder, name):
    job, sql = CASES[name]
    got = oracle.rows_of_spark(job(spark, os.path.join(data_dir, folder)))
    want = oracle.rows_of_duck(cons[folder], sql)
    assert got == want, oracle.diff(got, want)


def test_reference_figures_at_sf0_01(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    gate = {r.table_name: (r.batch_rows, r.may_load) for r in jobs.load_gate(spark, d).collect()}
    assert gate["orders"][0] == jobs.clean_orders(spark, d).count()
    stages = {(r.table_name, r.stage): r.row_count for r in jobs.stage_row_counts(spark, d).collect()}
    assert stages[("orders", "deduplicated")] == stages[("orders", "referenced")]
    assert stages[("payments", "referenced")] <= stages[("payments", "deduplicated")] <= stages[("payments", "raw")]
