"""Session-level helpers: where jobs keep intermediate tables and job state.

Jobs that write (loads, exports, streams) keep their tables and state under
the shared folder the cluster names in ``spark.checkpoint.dir``, so a lost
executor or a restarted driver finds them again. Where that setting is
missing, a folder inside ``spark.sql.warehouse.dir`` takes its place: the
warehouse, too, is one that the driver and all executors see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set inside the warehouse if missing)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/tidyload-checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run's tables, under the shared folder."""
    return f"{shared_dir(spark)}/tidyload-{label}-{uuid.uuid4().hex[:12]}"
