"""Predictive jobs on the stored tables, built with Spark ML pipelines.

Both models are distributed Spark ML estimators fitted on features computed
with DataFrame expressions: per-order payment aggregates come from a
partially aggregated ``groupBy``, and comment text goes through a regex
tokenizer and feature hashing, so feature width is fixed whatever the
vocabulary. Fitting is a few passes over the training rows; scoring is a
narrow map over the rows to score. Feature frames are staged once under the
shared checkpoint folder, so the iterative fits do not recompute the
cleaning plan on every pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions.timestamps import micros_between
from tidyload.sources.tables import stage

HOUR = 3.6e9
PAYMENT_KINDS = ("credit_card", "boleto", "voucher", "debit_card")


def payment_features(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, total amount, most instalments, distinct types, share of each kind."""
    kind = F.lower(F.trim(F.col("payment_type")))
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("pay_rows"),
        F.sum(F.col("payment_value").cast("double")).alias("pay_total"),
        F.max(F.col("payment_installments").cast("double")).alias("pay_max_installments"),
        F.count_distinct("payment_type").cast("double").alias("pay_types"),
        *[F.avg((kind == k).cast("double")).alias(f"pay_{k}") for k in PAYMENT_KINDS],
    )


PAYMENT_FEATURES = ["pay_rows", "pay_total", "pay_max_installments", "pay_types",
                    *[f"pay_{k}" for k in PAYMENT_KINDS]]


def order_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order timing features known before delivery, joined to payment features (missing as 0)."""
    o = orders.filter(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull())
    approval = micros_between("order_purchase_timestamp", "order_approved_at") / HOUR
    handoff = micros_between("order_approved_at", "order_delivered_carrier_date") / HOUR
    feats = o.select(
        "*",
        (micros_between("order_purchase_timestamp", "order_estimated_delivery_date") / (24 * HOUR))
        .alias("promised_days"),
        F.coalesce(approval, F.lit(0.0)).alias("approval_hours"),
        F.col("order_approved_at").isNull().cast("double").alias("not_approved"),
        F.coalesce(handoff, F.lit(0.0)).alias("handoff_hours"),
        F.col("order_delivered_carrier_date").isNull().cast("double").alias("not_shipped"),
        F.month("order_purchase_timestamp").cast("double").alias("purchase_month_of_year"),
        F.dayofweek("order_purchase_timestamp").cast("double").alias("purchase_weekday"),
    )
    return feats.join(payment_features(payments), "order_id", "left").na.fill(0.0, PAYMENT_FEATURES)


ORDER_FEATURES = ["promised_days", "approval_hours", "not_approved", "handoff_hours", "not_shipped",
                  "purchase_month_of_year", "purchase_weekday", *PAYMENT_FEATURES]


def _assembler(cols):
    return [VectorAssembler(inputCols=list(cols), outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)]


def late_delivery_training(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with their features and label (1.0 when delivered after the promise)."""
    return late_delivery_training_from(order_features(orders, payments))


def late_delivery_training_from(features: DataFrame) -> DataFrame:
    f = features.filter(F.col("order_delivered_customer_date").isNotNull())
    return f.withColumn("label", (F.col("order_delivered_customer_date")
                                  > F.col("order_estimated_delivery_date")).cast("double"))


def fit_late_delivery(training: DataFrame, reg: float = 0.01):
    """A logistic-regression pipeline predicting late delivery."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[*_assembler(ORDER_FEATURES), lr]).fit(training)


def predict_late_delivery(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Risk of arriving after the promised date for every open (not yet delivered, not cancelled) order."""
    features = stage(order_features(orders, payments))
    model = fit_late_delivery(late_delivery_training_from(features))
    status = F.lower(F.trim(F.col("order_status")))
    open_orders = features.filter(
        F.col("order_delivered_customer_date").isNull() & ~F.coalesce(status.isin("canceled", "unavailable"),
                                                                       F.lit(False)))
    scored = model.transform(open_orders)
    return scored.select(
        "order_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"))


def review_features(reviews: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reviews joined to their order's delivery delay and payment features."""
    o = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        F.coalesce(micros_between("order_estimated_delivery_date", "order_delivered_customer_date") / (24 * HOUR),
                   F.lit(0.0)).alias("delay_days"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("not_delivered"))
    return (reviews.join(o, "order_id").join(payment_features(payments), "order_id", "left")
            .na.fill(0.0, PAYMENT_FEATURES)
            .withColumn("text", F.coalesce(F.concat_ws(" ", "review_comment_title", "review_comment_message"),
                                           F.lit(""))))


REVIEW_FEATURES = ["delay_days", "not_delivered", *PAYMENT_FEATURES]


def fit_review_score(training: DataFrame, num_text_features: int = 1 << 12):
    """Linear regression of the score on delay, payments and hashed comment terms."""
    stages = [
        RegexTokenizer(inputCol="text", outputCol="terms", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_text_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=REVIEW_FEATURES, outputCol="numeric", handleInvalid="keep"),
        StandardScaler(inputCol="numeric", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled", "tfidf"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0,
                         maxIter=50),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_review_score(reviews: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Predicted score (1-5) for delivered orders that have no review yet.

    Training uses reviews with a real score (filled zeros are left out).
    Orders without a review have no comment text, so their prediction rests
    on delay and payment features.
    """
    train = stage(review_features(reviews.filter(F.col("review_score").between(1, 5)), orders, payments)
                  .withColumn("label", F.col("review_score").cast("double")))
    model = fit_review_score(train)
    delivered = orders.filter(F.col("order_id").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    unreviewed = delivered.join(reviews.select("order_id"), "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("string").alias("review_comment_title"),
        F.lit(None).cast("string").alias("review_comment_message"))
    scored = model.transform(review_features(unreviewed, orders, payments))
    return scored.select("order_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
                         .alias("predicted_score"))
