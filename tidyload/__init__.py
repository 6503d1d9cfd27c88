"""tidyload: PySpark operators and jobs that turn raw landed feeds into clean,
validated tables and report on them.

Layers:

* ``tidyload.functions``  column expressions (null tokens, strict timestamp and
  number parsing, text terms);
* ``tidyload.operators``  table-agnostic DataFrame -> DataFrame steps (dedup,
  key and constraint checks, summaries, top-k);
* ``tidyload.sources``    readers and writers (feeds, CSV, stored tables, JDBC,
  partitioned exports);
* ``tidyload.plans``      the marketplace pipelines, loads and reports built
  from those pieces;
* ``tidyload.streaming``  the same loads as Structured Streaming jobs;
* ``tidyload.jobs``       one function per job taking ``(spark, folder)``, where
  ``folder`` holds the input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
