"""Prediction jobs: held-out accuracy on rows with a planted signal (made up for the test)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidyload.plans import models


def _orders(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2022, 1, 1)
    for i in range(n):
        purchase = base + dt.timedelta(hours=rnd.randint(0, 5000))
        promised = rnd.randint(3, 30)
        # Late exactly when the promise was short: the model should learn that.
        late = promised < 12
        est = purchase + dt.timedelta(days=promised)
        delivered = est + dt.timedelta(days=rnd.randint(1, 5)) if late else est - dt.timedelta(days=rnd.randint(0, 3))
        open_order = i % 10 == 0
        rows.append((f"o{i}", f"c{i % 50}", "shipped" if open_order else "delivered", purchase,
                     purchase + dt.timedelta(hours=2), purchase + dt.timedelta(days=1),
                     None if open_order else delivered, est))
    schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
              "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _payments(spark, orders):
    return orders.select("order_id", F.lit(1).cast("bigint").alias("payment_sequential"),
                         F.lit("credit_card").alias("payment_type"), F.lit(1).cast("bigint").alias("payment_installments"),
                         F.lit(10).cast("decimal(18,2)").alias("payment_value"))


def test_late_delivery_model_learns_the_signal(spark):
    orders = _orders(spark)
    pays = _payments(spark, orders)
    train_all = models.late_delivery_training(orders, pays)
    train, test = train_all.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_late_delivery(train)
    acc = model.transform(test).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    scored = models.predict_late_delivery(orders, pays).collect()
    assert len(scored) == 60 and all(0.0 <= r.late_probability <= 1.0 for r in scored)


def test_review_model_predicts_in_range(spark):
    orders = _orders(spark)
    pays = _payments(spark, orders)
    reviews = orders.filter(F.col("order_delivered_customer_date").isNotNull()).limit(300).select(
        F.concat(F.lit("r"), "order_id").alias("review_id"), "order_id",
        F.when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), 1)
        .otherwise(5).alias("review_score"),
        F.lit(None).cast("string").alias("review_comment_title"),
        F.when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), "atrasou ruim")
        .otherwise("ótimo chegou").alias("review_comment_message"))
    known = models.review_features(reviews, orders, pays).withColumn("label", F.col("review_score").cast("double"))
    train, test = known.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_review_score(train)
    err = model.transform(test).select(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    assert err < 1.0
    preds = models.predict_review_score(reviews, orders, pays).collect()
    assert preds and all(1.0 <= r.predicted_score <= 5.0 for r in preds)
