"""One function per job, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``: the raw feeds
``order_feed``, ``order_updates``, ``payment_feed``, ``review_feed`` and the
earlier loads' ``order_store``. Each function returns a DataFrame; jobs that
write keep their tables under a fresh folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyload.plans.checks import Batches
from tidyload.plans import (approx, audits, catalog, checks, clean, customers, finance, history, load, models, outlook, reports,
                            snapshots)
from tidyload.session import new_run_dir
from tidyload.sources import archive, export
from tidyload.sources.feeds import Tables
from tidyload.sources.tables import Warehouse


def _parents(t: Tables) -> DataFrame:
    return clean.parent_order_ids(t.order_store, t.order_feed)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders, one per order id, the first row in file order."""
    return clean.clean_orders(Tables(spark, folder).order_feed)


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, filled, deduplicated payments of known orders."""
    t = Tables(spark, folder)
    return clean.clean_payments(t.payment_feed, _parents(t))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, filled reviews deduplicated before the parent filter."""
    t = Tables(spark, folder)
    return clean.clean_reviews(t.review_feed, _parents(t))


def clean_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order updates, each landed row once."""
    return clean.clean_order_updates(Tables(spark, folder).order_updates)


# Shared inputs -------------------------------------------------------------------

def _batches(spark: SparkSession, folder: str) -> Batches:
    t = Tables(spark, folder)
    return Batches(t.order_feed, t.payment_feed, t.review_feed, t.order_store)


def _feeds(t: Tables, names=("order_feed", "order_updates", "payment_feed", "review_feed")):
    return {n: t.feed(n) for n in names}


# Reports on the stored tables ---------------------------------------------------

def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders per exact status."""
    return reports.orders_by_status(_batches(spark, folder).stored_orders)


def top_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """The three payment types with most stored payment rows."""
    return reports.top_payment_types(_batches(spark, folder).payments)


def top_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent stored review scores."""
    return reports.top_review_scores(_batches(spark, folder).reviews)


def orders_with_most_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The three orders with most stored payment rows."""
    return reports.orders_with_most_payments(_batches(spark, folder).payments)


def average_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored review score, missing scores as zero."""
    return reports.average_review_score(_batches(spark, folder).reviews)


def monthly_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders per purchase month and status, with shares."""
    return reports.monthly_orders_by_status(_batches(spark, folder).stored_orders)


def delivery_performance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and late orders and mean delivery days per purchase month."""
    return reports.delivery_performance_by_month(_batches(spark, folder).stored_orders)


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and first/last purchase per customer."""
    return reports.customer_order_counts(_batches(spark, folder).stored_orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-purchase cohorts and their active members per later month."""
    return reports.customer_cohort_retention(_batches(spark, folder).stored_orders)


def orders_without_review(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders no stored review refers to."""
    b = _batches(spark, folder)
    return reports.orders_without(b.stored_orders, b.reviews)


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders no stored payment refers to."""
    b = _batches(spark, folder)
    return reports.orders_without(b.stored_orders, b.payments)


def payment_value_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total, mean and zero amounts per payment type."""
    return reports.payment_value_by_type(_batches(spark, folder).payments)


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: payments, total, most instalments and distinct types."""
    return reports.order_payment_totals(_batches(spark, folder).payments)


def installments_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count and total per payment type and instalment count."""
    return reports.installments_by_payment_type(_batches(spark, folder).payments)


def multi_method_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders paid with two or more payment types."""
    return reports.multi_method_orders(_batches(spark, folder).payments)


def payment_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payment sequence is not exactly 1..n."""
    return reports.payment_sequence_gaps(_batches(spark, folder).payments)


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers who paid the most."""
    b = _batches(spark, folder)
    return reports.top_customers_by_spend(b.payments, b.stored_orders)


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per purchase day with a running total."""
    b = _batches(spark, folder)
    return reports.daily_revenue_running_total(b.payments, b.stored_orders)


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, answers and mean hours to answer per creation month."""
    return reports.review_response_times(_batches(spark, folder).reviews)


def review_score_by_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and low-score share per delivery-delay bucket."""
    b = _batches(spark, folder)
    return reports.review_score_by_delivery_delay(b.reviews, b.stored_orders)


def review_comment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most used words of review messages."""
    return reports.review_comment_terms(_batches(spark, folder).reviews)


# Approximate reports --------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per purchase month."""
    return approx.approx_distinct_customers_by_month(_batches(spark, folder).stored_orders)


def approx_payment_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated amount quantiles per payment type."""
    return approx.approx_payment_value_quantiles(_batches(spark, folder).payments)


def approx_fulfilment_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated hour quantiles of each fulfilment step."""
    return approx.approx_fulfilment_time_quantiles(_batches(spark, folder).stored_orders)


def approx_heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of raw order rows."""
    return approx.approx_heavy_hitter_customers(Tables(spark, folder).order_feed)


def sample_reviews_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of stored reviews."""
    return approx.sample_reviews_by_score(_batches(spark, folder).reviews)


# Audits of the raw feeds ------------------------------------------------------------

def null_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Real nulls and null tokens per feed column."""
    return audits.null_token_counts(_feeds(Tables(spark, folder)))


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid time values per raw time column."""
    return audits.timestamp_parse_failures(_feeds(Tables(spark, folder), ("order_feed", "order_updates",
                                                                          "review_feed")))


def infer_feed_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type each raw text column would be inferred as."""
    return audits.infer_feed_column_types(_feeds(Tables(spark, folder)))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Declared type, rows and non-null values of every column of every table."""
    t = Tables(spark, folder)
    return audits.feed_column_profile({**_feeds(t), "order_store": t.order_store})


def feed_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of each feed in file order."""
    return audits.feed_preview(_feeds(Tables(spark, folder)))


def duplicate_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per primary key, raw and deduplicated."""
    t = Tables(spark, folder)
    return audits.duplicate_key_counts(t.order_feed, t.payment_feed, t.review_feed)


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a missing key part."""
    t = Tables(spark, folder)
    return audits.null_key_rows(t.order_feed, t.payment_feed, t.review_feed)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payments of no known order."""
    t = Tables(spark, folder)
    return audits.orphan_rows(t.payment_feed, _parents(t))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews of no known order."""
    t = Tables(spark, folder)
    return audits.orphan_rows(t.review_feed, _parents(t))


def repeated_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows whose id repeats, marking the kept copy."""
    return audits.repeated_order_rows(Tables(spark, folder).order_feed)


def review_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids used for several orders and the order a load keeps."""
    return audits.review_id_reuse(Tables(spark, folder).review_feed)


def conflicting_payment_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Payment keys sent with differing content and the copy a load keeps."""
    return audits.conflicting_payment_copies(Tables(spark, folder).payment_feed)


def status_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses written in several case or space forms."""
    t = Tables(spark, folder)
    return audits.status_text_variants(t.order_feed, t.order_updates)


def payment_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Payment types written in several case or space forms."""
    return audits.payment_type_variants(Tables(spark, folder).payment_feed)


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed more than seven days after their event, per feed and month."""
    t = Tables(spark, folder)
    return audits.late_arriving_rows({
        "order_feed": (t.order_feed, "order_purchase_timestamp"),
        "order_updates": (t.order_updates, "order_purchase_timestamp"),
        "review_feed": (t.review_feed, "review_answer_timestamp"),
    })


def order_update_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows, rows for known orders and days after purchase per landing month of the update feed."""
    t = Tables(spark, folder)
    return audits.order_update_lag(t.order_updates, _parents(t))


def file_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeats and landing time per landed file."""
    return audits.file_landing_audit(_feeds(Tables(spark, folder)))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status periods of each order from all snapshots."""
    t = Tables(spark, folder)
    return history.order_status_history(t.order_feed, t.order_updates)


# Constraint checks ------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns of the cleaned batches."""
    return checks.check_not_null(_batches(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key violations of the cleaned batches."""
    return checks.check_primary_key(_batches(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Children of unknown orders, had the parent filter been skipped."""
    return checks.check_foreign_key(_batches(spark, folder))


def check_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Values over the stored column limits."""
    return checks.check_bounds(_batches(spark, folder))


def load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each cleaned batch may be appended."""
    return checks.load_gate(_batches(spark, folder))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each load stage per table."""
    t = Tables(spark, folder)
    b = _batches(spark, folder)
    return checks.stage_row_counts(b, {"orders": t.order_feed, "payments": t.payment_feed,
                                       "reviews": t.review_feed})


def store_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each stored table after a full load."""
    return checks.store_row_counts(_batches(spark, folder))


# Exports ----------------------------------------------------------------------------

def export_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned tables to a fresh folder (orders and reviews by month); rows read back."""
    b = _batches(spark, folder)
    out = new_run_dir(spark, "export")
    export.export_clean_tables(b.orders, b.payments, b.reviews, out)
    return export.export_counts(spark, out)


def compact_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the landed files of all feeds as an archive of fewer files; what it keeps per month."""
    return archive.compact_landed_files(_feeds(Tables(spark, folder)), Warehouse(spark, new_run_dir(spark, "archive")))


# Orders, customers and changes ----------------------------------------------------------

def build_order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per current order, stored as a table."""
    t, b = Tables(spark, folder), _batches(spark, folder)
    orders = load.merged_orders(clean.stored_orders(t.order_store, t.order_feed), t.order_updates)
    return customers.build_order_mart(orders, b.payments, b.reviews, Warehouse(spark, new_run_dir(spark, "mart")))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and for how much each customer bought."""
    b = _batches(spark, folder)
    return customers.customer_rfm_scores(b.stored_orders, b.payments)


def order_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Open and overdue orders at each month's end, as known then."""
    t = Tables(spark, folder)
    return snapshots.order_backlog_by_month(t.order_feed, t.order_updates, t.order_store)


def publish_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that the order updates change in stored orders."""
    t = Tables(spark, folder)
    return snapshots.order_changes(clean.stored_orders(t.order_store, t.order_feed), t.order_updates)


# Finance and planning --------------------------------------------------------------------

def _latest_orders(t: Tables) -> DataFrame:
    return load.latest_orders(t.order_store, t.order_feed, t.order_updates)


def installment_receivables_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Instalments falling due per month, and the money still to come after it."""
    return finance.installment_receivables_by_month(clean_payments(spark, folder), _latest_orders(Tables(spark, folder)))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each purchase month's revenue grew while rows landed late."""
    t = Tables(spark, folder)
    return finance.revenue_restatements(t.payment_feed, t.order_feed, t.order_store)


def delivery_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders undelivered after each day, those still under way included."""
    t = Tables(spark, folder)
    return outlook.delivery_time_survival(_latest_orders(t), t.order_feed, t.order_updates)


def forecast_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Expected orders per day for the next four weeks, with a backtest on the last four."""
    return outlook.forecast_daily_orders(_batches(spark, folder).stored_orders)


# Predictions ---------------------------------------------------------------------------

def predict_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery risk of open orders, learned from delivered ones."""
    b = _batches(spark, folder)
    return models.predict_late_delivery(b.stored_orders, b.payments)


def predict_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted review score of delivered orders without a review."""
    b = _batches(spark, folder)
    return models.predict_review_score(b.reviews, b.stored_orders, b.payments)


def load_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load every valid row into a new catalog database, and describe the columns of its tables."""
    location = new_run_dir(spark, "catalog")
    database = location.rsplit("/", 1)[1].replace("-", "_")
    catalog.load_catalog(Tables(spark, folder), database, location)
    return catalog.describe(spark, database)
