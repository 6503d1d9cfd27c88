"""Audits of the raw feeds and of the load stages.

Every audit reads whole feeds, exact repeats of a file included, and works
in a few aggregate passes: per-column figures are computed for all columns
in one ``agg`` and turned into rows with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.datasets import FEED_TIME_COLUMNS, FILE_ORDER, LINEAGE
from tidyload.functions import is_null_token, parse_timestamp, without_token
from tidyload.functions.numbers import FLOAT_SHAPE, INTEGER_SHAPE
from tidyload.functions.timestamps import micros_between
from tidyload.operators.dedup import duplicate_count, join_per_key
from tidyload.operators.integrity import flag_referenced, orphans
from tidyload.operators.summary import preview, profile_columns
from tidyload.plans import clean
from tidyload.plans import sqltext as _q

FEED_KEYS = {
    "order_feed": ["order_id"],
    "payment_feed": ["order_id", "payment_sequential"],
    "review_feed": ["review_id"],
}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name != "source_file"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stacked(df: DataFrame, table: str, figures: dict[str, list]) -> DataFrame:
    """One aggregate pass; ``figures`` maps column -> list of aggregate expressions, one row each."""
    cols = list(figures)
    width = len(next(iter(figures.values())))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [e.alias(f"f{i}_{j}") for j, e in enumerate(figures[c])]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', " + ", ".join(f"f{i}_{j}" for j in range(width)) for i, c in enumerate(cols))
    names = ", ".join(["column_name"] + [f"v{j}" for j in range(width)])
    return row.selectExpr(f"'{table}' AS table_name", "__rows AS row_count",
                          f"stack({len(cols)}, {stack}) AS ({names})")


def null_token_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and text column: rows, real nulls and null tokens (exact match)."""
    out = []
    for name, df in feeds.items():
        figs = {c: [F.count_if(F.col(c).isNull()), F.count_if(is_null_token(c))] for c in _text_columns(df)}
        out.append(_stacked(df, name, figs).select(
            "table_name", "column_name", "row_count",
            F.col("v0").cast("bigint").alias("null_count"), F.col("v1").cast("bigint").alias("token_count")))
    return _union(out)


def timestamp_parse_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per raw time column: valid and invalid present values and the valid range."""
    out = []
    for name, df in feeds.items():
        figs = {}
        for c in FEED_TIME_COLUMNS[name]:
            v = without_token(c)
            t = parse_timestamp(v)
            figs[c] = [F.count_if(t.isNotNull()), F.count_if(v.isNotNull() & t.isNull()), F.min(t), F.max(t)]
        out.append(_stacked(df, name, figs).select(
            "table_name", "column_name", F.col("v0").cast("bigint").alias("good_count"),
            F.col("v1").cast("bigint").alias("bad_count"),
            F.col("v2").alias("min_value"), F.col("v3").alias("max_value")))
    return _union(out)


def infer_feed_column_types(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed text column: the type an undeclared column would be read as, and non-null values.

    bigint when every non-null value is sign-and-digits within 64 bits, double
    when every one is a decimal number (exponent allowed), else string; double
    when no value is present. Null tokens count as null.
    """
    out = []
    for name, df in feeds.items():
        figs = {}
        for c in _text_columns(df):
            v = without_token(c)
            not_int = v.isNotNull() & ~(v.rlike(INTEGER_SHAPE) & v.try_cast("bigint").isNotNull())
            not_num = v.isNotNull() & ~v.rlike(FLOAT_SHAPE)
            figs[c] = [F.count(v), F.count_if(not_int), F.count_if(not_num)]
        out.append(_stacked(df, name, figs).select(
            "table_name", "column_name",
            F.when(F.col("v0") == 0, "double").when(F.col("v1") == 0, "bigint")
            .when(F.col("v2") == 0, "double").otherwise("string").alias("inferred_type"),
            F.col("v0").cast("bigint").alias("non_null_count")))
    return _union(out)


def feed_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, declared type, rows and non-null values (tokens are values)."""
    return _union([profile_columns(df, name) for name, df in tables.items()])


def feed_preview(feeds: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first n rows of each feed in file order, identified by their lineage."""
    return _union([
        preview(df.select(*LINEAGE), FILE_ORDER, n).select(
            F.lit(name).alias("table_name"), F.col("preview_rank").cast("int").alias("preview_rank"),
            *LINEAGE)
        for name, df in feeds.items()
    ])


def _raw_keys(name: str, df: DataFrame) -> DataFrame:
    """Raw feed rows with key columns token-nulled; payment sequence compared as a number."""
    if name == "payment_feed":
        return df.select(without_token("order_id").alias("order_id"),
                         without_token("payment_sequential").try_cast("decimal(38,10)")
                         .alias("payment_sequential"))
    return df.select(*[without_token(k).alias(k) for k in FEED_KEYS[name]])


def duplicate_key_counts(order_feed: DataFrame, payment_feed: DataFrame, review_feed: DataFrame) -> DataFrame:
    """Surplus rows per primary key of each feed, raw and after dedup, null keys included."""
    stages = [
        ("orders", "raw", _raw_keys("order_feed", order_feed), ["order_id"]),
        ("orders", "deduplicated", clean.clean_orders(order_feed), ["order_id"]),
        ("payments", "raw", _raw_keys("payment_feed", payment_feed), ["order_id", "payment_sequential"]),
        ("payments", "deduplicated", clean.dedup_payments(payment_feed), ["order_id", "payment_sequential"]),
        ("reviews", "raw", _raw_keys("review_feed", review_feed), ["review_id"]),
        ("reviews", "deduplicated", clean.dedup_reviews(review_feed), ["review_id"]),
    ]
    return _union([
        duplicate_count(df, keys).select(F.lit(t).alias("table_name"), F.lit(s).alias("stage"), "*")
        for t, s, df, keys in stages
    ])


def null_key_rows(order_feed: DataFrame, payment_feed: DataFrame, review_feed: DataFrame) -> DataFrame:
    """Raw rows whose key, or part of it, is missing; ``key_column`` names the first missing part."""
    def rows(table, df, keys):
        missing = F.lit(None).cast("string")
        for k in reversed(keys):
            missing = F.when(F.col(k).isNull() | is_null_token(k), F.lit(k)).otherwise(missing)
        picked = df.select("source_file", "source_row", missing.alias("key_column"), *keys)
        raw = F.lit(None).cast("string")
        for k in keys:
            raw = F.when(F.col("key_column") == k, F.col(k)).otherwise(raw)
        return picked.filter(F.col("key_column").isNotNull()).select(
            F.lit(table).alias("table_name"), "source_file", "source_row", "key_column",
            raw.alias("raw_value"))
    return _union([rows("order_feed", order_feed, ["order_id"]),
                   rows("payment_feed", payment_feed, ["order_id", "payment_sequential"]),
                   rows("review_feed", review_feed, ["review_id"])])


def orphan_rows(feed: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Raw child rows (repeats included) whose token-nulled order id is null or unknown."""
    rows = feed.select("source_file", "source_row", without_token("order_id").alias("order_id"))
    return orphans(rows, parent_ids, ["order_id"])


def repeated_order_rows(order_feed: DataFrame) -> DataFrame:
    """Raw order rows whose id occurs more than once, with copies, distinct payloads and the kept copy."""
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    rows = order_feed.select("source_file", "source_row", *[without_token(c).alias(c) for c in cols])
    payload = F.struct(*[F.col(c) for c in cols[1:]])
    # Per id: copies, first lineage and distinct payloads, all from partial aggregates.
    per_id = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source_file", "source_row")).alias("first"),
    ).filter(F.col("copies") > 1)
    payloads = (rows.select("order_id", payload.alias("p")).distinct()
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("payload_count")))
    out = join_per_key(rows, join_per_key(per_id, payloads, ["order_id"]), ["order_id"])
    return out.select(
        "source_file", "source_row", "order_id", "customer_id", "order_status", "copies", "payload_count",
        ((F.col("first.source_file") == F.col("source_file"))
         & (F.col("first.source_row") == F.col("source_row"))).alias("is_first"))


def review_id_reuse(review_feed: DataFrame) -> DataFrame:
    """Review ids used for two or more distinct orders, and the order of the first copy."""
    rows = review_feed.select("source_file", "source_row", without_token("review_id").alias("review_id"),
                              without_token("order_id").alias("order_id")).filter(
        F.col("review_id").isNotNull())
    per = rows.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.min_by("order_id", F.struct("source_file", "source_row")).alias("kept_order_id"),
    )
    return per.filter(F.col("order_count") >= 2)


def conflicting_payment_copies(payment_feed: DataFrame) -> DataFrame:
    """Payment keys with two or more distinct payloads, and the copy a load keeps."""
    rows = payment_feed.select(
        "source_file", "source_row", without_token("order_id").alias("order_id"),
        without_token("payment_sequential").try_cast("decimal(38,10)").alias("seq"),
        F.struct(without_token("payment_type"), without_token("payment_installments"),
                 without_token("payment_value")).alias("p"))
    per_key = rows.groupBy("order_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("source_file", "source_row")).alias("first"))
    payloads = (rows.select("order_id", "seq", "p").distinct().groupBy("order_id", "seq")
                .agg(F.count(F.lit(1)).alias("payload_count")).filter(F.col("payload_count") >= 2))
    j = per_key.alias("a").join(payloads.alias("b"), F.col("a.order_id").eqNullSafe(F.col("b.order_id"))
                                & F.col("a.seq").eqNullSafe(F.col("b.seq")))
    return j.select(F.col("a.order_id").alias("order_id"), F.col("a.seq").cast("bigint").alias("payment_sequential"),
                    "copies", "payload_count", F.col("first.source_file").alias("kept_source_file"),
                    F.col("first.source_row").alias("kept_source_row"))


def text_variants(values: DataFrame) -> DataFrame:
    """Raw values (column ``raw_value``) whose trimmed lower-case form is written two or more ways.

    Counts per written form come from one partially aggregated ``groupBy``;
    the forms per canonical value are then counted over those few rows.
    """
    s = values.filter(F.col("raw_value").isNotNull())
    per = s.groupBy("raw_value").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "canonical", F.lower(F.regexp_replace("raw_value", r"^\s+|\s+$", "")))
    multi = per.groupBy("canonical").agg(F.count(F.lit(1)).alias("forms")).filter(F.col("forms") >= 2)
    return per.join(multi, "canonical").select("canonical", "raw_value", "row_count")


def status_text_variants(order_feed: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Raw statuses of both order feeds whose trimmed lower-case form is written in two or more ways."""
    return text_variants(order_feed.select(without_token("order_status").alias("raw_value"))
                         .unionByName(order_updates.select(without_token("order_status").alias("raw_value"))))


def payment_type_variants(payment_feed: DataFrame) -> DataFrame:
    """Raw payment types whose trimmed lower-case form is written in two or more ways."""
    return text_variants(payment_feed.select(without_token("payment_type").alias("raw_value")))


def late_arriving_rows(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per feed and landing month: rows, rows landed over 7 days after their event, rows without one."""
    out = []
    for name, (df, event_col) in feeds.items():
        ev = parse_timestamp(without_token(event_col))
        late = ev.isNotNull() & (
            micros_between(ev, "landed_at") > 604800 * 1_000_000)
        out.append(df.groupBy(F.date_format("landed_at", "yyyy-MM").alias("landed_month")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
            F.count_if(ev.isNull()).alias("no_event_rows")).select(
            F.lit(name).alias("table_name"), "landed_month", "row_count", "late_rows", "no_event_rows"))
    return _union(out)


def order_update_lag(order_updates: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Per landing month of the update feed: update rows, rows for known orders, and days after purchase.

    Update rows are counted once per (source_file, source_row). ``known_rows``
    counts updates whose order id is a stored order (earlier loads or the
    order feed); the day figures measure from the update's own purchase time
    to its landing, over rows with a valid purchase time.
    """
    updates = clean.clean_order_updates(order_updates)
    days = micros_between("order_purchase_timestamp", "landed_at") / 8.64e10
    return (flag_referenced(updates, parent_ids, "order_id", "__known")
            .groupBy(F.date_format("landed_at", "yyyy-MM").alias("landed_month"))
            .agg(F.count(F.lit(1)).alias("update_rows"),
                 F.count_if("__known").alias("known_rows"),
                 F.avg(days).alias("avg_days_after_purchase"),
                 F.max(days).alias("max_days_after_purchase")))


def file_landing_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed file: landing time, rows, distinct record numbers, repeats and the last record."""
    out = []
    for name, df in feeds.items():
        out.append(df.groupBy("source_file").agg(
            F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct("source_row").alias("distinct_rows"),
            F.max("source_row").alias("max_source_row")).select(
            F.lit(name).alias("table_name"), "source_file", "landed_at", "raw_rows", "distinct_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_source_row"))
    return _union(out)


# Reference SQL (DuckDB, over views named like the input tables) ---------------------

_FEED_TEXT = {
    "order_feed": _q.ORDER_COLS,
    "order_updates": _q.ORDER_COLS,
    "payment_feed": _q.PAYMENT_COLS,
    "review_feed": _q.REVIEW_COLS,
}
_TIME = {"order_feed": _q.ORDER_TS, "order_updates": _q.ORDER_TS,
         "review_feed": ["review_creation_date", "review_answer_timestamp"]}
_INT_RE = "[+-]?[0-9]+"
_NUM_RE = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"

NULL_TOKEN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IN {_q.TOKENS}) AS token_count FROM {t}"
    for t, cols in _FEED_TEXT.items() for c in cols)

TIMESTAMP_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({_q.ts(c)}) AS good_count, "
    f"count(*) FILTER (WHERE {_q.nt(c)} IS NOT NULL AND {_q.ts(c)} IS NULL) AS bad_count, "
    f"min({_q.ts(c)}) AS min_value, max({_q.ts(c)}) AS max_value FROM {t}"
    for t, cols in _TIME.items() for c in cols)


def _infer(t: str, c: str) -> str:
    v = _q.nt(c)
    not_int = f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT (regexp_full_match({v}, '{_INT_RE}') " \
              f"AND try_cast({v} AS BIGINT) IS NOT NULL))"
    not_num = f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT regexp_full_match({v}, '{_NUM_RE}'))"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, CASE WHEN count({v}) = 0 THEN 'double' "
            f"WHEN {not_int} = 0 THEN 'bigint' WHEN {not_num} = 0 THEN 'double' ELSE 'string' END "
            f"AS inferred_type, count({v}) AS non_null_count FROM {t}")


INFER_FEED_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    _infer(t, c) for t, cols in _FEED_TEXT.items() for c in cols)

_PROFILE_COLUMNS = {
    **{t: [("source_file", "string"), ("source_row", "bigint"), ("landed_at", "timestamp_ntz")]
       + [(c, "string") for c in cols] for t, cols in _FEED_TEXT.items()},
    "order_store": [(c, "string") for c in _q.ORDER_COLS[:3]] + [(c, "timestamp_ntz") for c in _q.ORDER_TS],
}
FEED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS ordinal, "
    f"'{ty}' AS data_type, count(*) AS row_count, count({c}) AS non_null_count FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items() for i, (c, ty) in enumerate(cols))

FEED_PREVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, CAST(row_number() OVER (ORDER BY source_file, source_row) "
    f"AS INTEGER) AS preview_rank, source_file, source_row, landed_at FROM {t}) WHERE preview_rank <= 5"
    for t in _FEED_TEXT)


def _dup_stage(table: str, stage: str, source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    null_part = " OR ".join(f"{x} IS NULL" for x in keys)
    return (f"SELECT '{table}' AS table_name, '{stage}' AS stage, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, "
            f"count(*) AS distinct_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows, "
            f"CAST(coalesce(sum(n - 1) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_surplus "
            f"FROM (SELECT {k}, count(*) AS n, bool_or({null_part}) AS has_null FROM {source} GROUP BY {k})")


DUPLICATE_KEY_COUNTS_SQL = _q.with_ctes(_q.ALL_CTES + [
    f"raw_orders AS (SELECT {_q.nt('order_id')} AS order_id FROM order_feed)",
    f"raw_payments AS (SELECT {_q.nt('order_id')} AS order_id, "
    f"CAST({_q.nt('payment_sequential')} AS DOUBLE) AS payment_sequential FROM payment_feed)",
    f"raw_reviews AS (SELECT {_q.nt('review_id')} AS review_id FROM review_feed)",
], "\nUNION ALL\n".join([
    _dup_stage("orders", "raw", "raw_orders", ["order_id"]),
    _dup_stage("orders", "deduplicated", "clean_orders", ["order_id"]),
    _dup_stage("payments", "raw", "raw_payments", ["order_id", "payment_sequential"]),
    _dup_stage("payments", "deduplicated", "dedup_payments", ["order_id", "payment_sequential"]),
    _dup_stage("reviews", "raw", "raw_reviews", ["review_id"]),
    _dup_stage("reviews", "deduplicated", "dedup_reviews", ["review_id"]),
]))

NULL_KEY_ROWS_SQL = f"""
SELECT 'order_feed' AS table_name, source_file, source_row, 'order_id' AS key_column, order_id AS raw_value
FROM order_feed WHERE {_q.nt('order_id')} IS NULL
UNION ALL
SELECT 'payment_feed', source_file, source_row,
       CASE WHEN {_q.nt('order_id')} IS NULL THEN 'order_id' ELSE 'payment_sequential' END,
       CASE WHEN {_q.nt('order_id')} IS NULL THEN order_id ELSE payment_sequential END
FROM payment_feed WHERE {_q.nt('order_id')} IS NULL OR {_q.nt('payment_sequential')} IS NULL
UNION ALL
SELECT 'review_feed', source_file, source_row, 'review_id', review_id
FROM review_feed WHERE {_q.nt('review_id')} IS NULL"""


def _orphans_sql(feed: str) -> str:
    return _q.with_ctes([_q.TYPED_ORDERS, _q.CLEAN_ORDERS, _q.PARENT_IDS], f"""
SELECT source_file, source_row, {_q.nt('order_id')} AS order_id FROM {feed}
WHERE {_q.nt('order_id')} IS NULL OR {_q.nt('order_id')} NOT IN (SELECT order_id FROM parent_ids)""")


ORPHAN_PAYMENTS_SQL = _orphans_sql("payment_feed")
ORPHAN_REVIEWS_SQL = _orphans_sql("review_feed")

_RAW_ORDER = ", ".join(f"{_q.nt(c)} AS {c}" for c in _q.ORDER_COLS)
REPEATED_ORDER_ROWS_SQL = _q.with_ctes([
    f"r AS (SELECT source_file, source_row, {_RAW_ORDER} FROM order_feed)",
    "p AS (SELECT order_id, count(*) AS payload_count FROM (SELECT DISTINCT * EXCLUDE (source_file, source_row) "
    "FROM r) GROUP BY order_id)",
    """w AS (SELECT r.*, count(*) OVER (PARTITION BY order_id) AS copies,
       first_value(source_file) OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS f_file,
       first_value(source_row) OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS f_row FROM r)""",
], """
SELECT w.source_file, w.source_row, w.order_id, w.customer_id, w.order_status, w.copies, p.payload_count,
       (w.source_file = w.f_file AND w.source_row = w.f_row) AS is_first
FROM w JOIN p ON w.order_id IS NOT DISTINCT FROM p.order_id WHERE w.copies > 1""")

REVIEW_ID_REUSE_SQL = f"""
SELECT review_id, count(DISTINCT order_id) AS order_count,
       first(order_id ORDER BY source_file, source_row) AS kept_order_id
FROM (SELECT source_file, source_row, {_q.nt('review_id')} AS review_id, {_q.nt('order_id')} AS order_id
      FROM review_feed) WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""

CONFLICTING_PAYMENT_COPIES_SQL = f"""
SELECT order_id, CAST(seq AS BIGINT) AS payment_sequential, count(*) AS copies,
       count(DISTINCT (coalesce(t, '<null>'), coalesce(i, '<null>'), coalesce(v, '<null>'),
                       t IS NULL, i IS NULL, v IS NULL)) AS payload_count,
       first(source_file ORDER BY source_file, source_row) AS kept_source_file,
       first(source_row ORDER BY source_file, source_row) AS kept_source_row
FROM (SELECT source_file, source_row, {_q.nt('order_id')} AS order_id,
             CAST({_q.nt('payment_sequential')} AS DOUBLE) AS seq, {_q.nt('payment_type')} AS t,
             {_q.nt('payment_installments')} AS i, {_q.nt('payment_value')} AS v FROM payment_feed)
GROUP BY order_id, seq
HAVING count(DISTINCT (coalesce(t, '<null>'), coalesce(i, '<null>'), coalesce(v, '<null>'),
                       t IS NULL, i IS NULL, v IS NULL)) >= 2"""

STATUS_TEXT_VARIANTS_SQL = f"""
WITH s AS (SELECT {_q.nt('order_status')} AS raw_value FROM order_feed
           UNION ALL SELECT {_q.nt('order_status')} FROM order_updates),
per AS (SELECT raw_value, count(*) AS row_count,
               lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS canonical
        FROM s WHERE raw_value IS NOT NULL GROUP BY raw_value)
SELECT canonical, raw_value, row_count FROM per
WHERE canonical IN (SELECT canonical FROM per GROUP BY canonical HAVING count(*) >= 2)"""

PAYMENT_TYPE_VARIANTS_SQL = f"""
WITH per AS (SELECT raw_value, count(*) AS row_count,
                    lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS canonical
             FROM (SELECT {_q.nt('payment_type')} AS raw_value FROM payment_feed)
             WHERE raw_value IS NOT NULL GROUP BY raw_value)
SELECT canonical, raw_value, row_count FROM per
WHERE canonical IN (SELECT canonical FROM per GROUP BY canonical HAVING count(*) >= 2)"""

LATE_ARRIVING_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, strftime(landed_at, '%Y-%m') AS landed_month, count(*) AS row_count, "
    f"count(*) FILTER (WHERE epoch(landed_at) - epoch({_q.ts(c)}) > 604800) AS late_rows, "
    f"count(*) FILTER (WHERE {_q.ts(c)} IS NULL) AS no_event_rows FROM {t} GROUP BY 2"
    for t, c in [("order_feed", "order_purchase_timestamp"), ("order_updates", "order_purchase_timestamp"),
                 ("review_feed", "review_answer_timestamp")])

ORDER_UPDATE_LAG_SQL = _q.with_ctes([_q.TYPED_ORDERS, _q.CLEAN_ORDERS, _q.PARENT_IDS,
                                     _q.typed_orders_cte("typed_updates", "order_updates")], """
SELECT strftime(landed_at, '%Y-%m') AS landed_month, count(*) AS update_rows,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM parent_ids)) AS known_rows,
       avg((epoch(landed_at) - epoch(order_purchase_timestamp)) / 86400.0) AS avg_days_after_purchase,
       max((epoch(landed_at) - epoch(order_purchase_timestamp)) / 86400.0) AS max_days_after_purchase
FROM (SELECT DISTINCT * FROM typed_updates) GROUP BY 1""")

FILE_LANDING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, source_file, min(landed_at) AS landed_at, count(*) AS raw_rows, "
    f"count(DISTINCT source_row) AS distinct_rows, count(*) - count(DISTINCT source_row) AS repeated_rows, "
    f"max(source_row) AS max_source_row FROM {t} GROUP BY source_file"
    for t in _FEED_TEXT)
