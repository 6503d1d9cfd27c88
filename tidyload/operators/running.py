"""Running totals in an order, also over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.session import shared_dir


def running_total(df: DataFrame, amount: str, order_by: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``running``: the sum of ``amount`` over this row and all before it in its group.

    No two rows of a group may be equal in ``order_by``. Rows are laid out by range over all tasks, so a group
    may fill many of them, and every task adds up its own part. What came before a part is then added: each
    task has at most one group that began in an earlier task, so there are no more such sums than tasks.
    """
    shared_dir(df.sparkSession)
    group = list(group)
    placed = df.repartitionByRange(*group, *order_by).withColumn("__part", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy("__part", *group).agg(F.sum(amount).alias("__sum"))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = (sums.withColumn("__before", F.sum("__sum").over(earlier)).filter(F.col("__before").isNotNull())
              .select(F.col("__part").alias("__p"), *[F.col(c).alias(f"__{c}") for c in group], "__before"))
    own = Window.partitionBy("__part", *group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    match = [F.col("__part") == F.col("__p"), *[F.col(c).eqNullSafe(F.col(f"__{c}")) for c in group]]
    return (placed.withColumn("__own", F.sum(amount).over(own)).join(F.broadcast(before), match, "left")
            .withColumn("running", F.col("__own") + F.coalesce("__before", F.lit(0))).select(*df.columns, "running"))
