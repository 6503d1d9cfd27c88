"""Find faults in the structure of conversations and repair them at the least cost."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.llm.role_grammar import DELETE, cheapest_edits
from tidyload.session import shared_dir

SPACE = " \t\n\v\f\r"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``nth`` (from 1), ``turn``, ``role``, ``text`` and each row's first fault, if it has one.

    Rows stand in the order of ``turn``, nulls first, then ``role`` and ``text``. A null role or text is one
    space. Faults are ``blank`` (white space only), ``duplicate`` (role and text came before in the
    conversation) and ``truncated`` (the last character that is no white space is none of ``.!?``).
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("nth")) > 1
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(again, "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).select("conv_id", "nth", "turn", "role", "text", "fault")


def _edits(batches: Iterator[pa.RecordBatch], held: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Solve the conversations of a task together, ``held`` turns or one conversation at a time."""
    codes, ids, waiting = bytearray(), [], []

    def solve() -> pa.RecordBatch:
        distinct = list(dict.fromkeys(waiting))
        found = dict(zip(distinct, cheapest_edits(distinct)))
        costs, audits = zip(*(found[w] for w in waiting))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(costs, pa.int64()), pa.array(audits)], ["conv_id", "cost", "audit"])

    size = 0
    for batch in batches:
        code, at = batch["code"].to_numpy().astype(np.uint8).tobytes(), 0
        last = np.flatnonzero(batch["last"].to_numpy(zero_copy_only=False))
        for end in (last + 1).tolist():
            codes += code[at:end]
            waiting.append(bytes(codes))
            codes.clear()
            at = end
        codes += code[at:]
        ids.append(batch["conv_id"].take(pa.array(last)))
        size += len(code)
        if size > held and waiting:
            yield solve()
            ids.clear()
            waiting.clear()
            size = 0
    if waiting:
        yield solve()


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """Per conversation of :func:`ordered_turns`, its faults and the cheapest edits that repair it.

    ``gaps`` are turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count rows by first fault, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has the initials of the edits in order: Keep, Rerole to user or assistant, Delete, Insert an
    empty turn; ``cost`` is their sum (see :func:`~tidyload.llm.role_grammar.cheapest_edits`). One task holds
    a letter for each turn of a conversation, however long its texts are.
    """
    kind = ordered.schema["conv_id"].dataType.simpleString()
    order = Window.partitionBy("conv_id").orderBy("nth")
    initial = F.substring("role", 1, 1)
    rows = ordered.select("conv_id", "nth", "turn", "fault", initial.alias("initial"))
    rows = rows.select("*", F.lag("turn").over(order).alias("turn_before"), F.lag("initial").over(order).alias("initial_before"),
                       F.lead("nth").over(order).isNull().alias("last"))
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), DELETE).when(F.col("fault") == "truncated", role + 4).otherwise(role))
    edits = rows.select("conv_id", code.alias("code"), "last").mapInArrow(_edits, f"conv_id {kind}, cost bigint, audit string")
    fresh = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    illegal = F.col("initial_before").isNotNull() & ~F.concat("initial_before", "initial").isin("su", "ua", "au")
    faults = rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(fresh), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if(illegal).alias("illegal"))
    return (edits.join(faults, F.col("conv_id").eqNullSafe(F.col("id")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a conversation after the edits; the first row of each has the edits in place of its role."""
    audit, at, place, role = "", 0, 0, "user"
    for batch in batches:
        rows, out = [], []

        def put(row: int, name: str, text: str) -> None:
            nonlocal place, role
            place += 1
            role = "assistant" if name[:1] == "u" else "user"
            rows.append(row)
            out.append((place, name, text))

        for i, (nth, name, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("nth", "role", "text")))):
            if nth == 0:
                audit, at, place, role = name, 0, 0, "user"
                end = len(audit.rstrip("I"))
                continue
            while audit[at] == "I":
                put(i, role, "")
                at += 1
            if audit[at] != "D":
                put(i, name if audit[at] == "K" else role, text)
            at += 1
            while end <= at < len(audit):
                put(i, role, "")
                at += 1
        places, names, texts = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch["conv_id"].take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                                          pa.array(names, pa.string()), pa.array(texts, pa.string())], ["conv_id", "place", "role", "text"])


def repair_conversations(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of the repaired conversations.

    The rows of a conversation follow each other in one partition; one of which nothing is left has none.
    """
    kind = ordered.schema["conv_id"].dataType.simpleString()
    edits = audits.select("conv_id", F.lit(0).alias("nth"), F.col("audit").alias("role"), F.lit("").alias("text"))
    rows = edits.unionByName(ordered.select("conv_id", "nth", "role", "text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "nth")
            .mapInArrow(_apply, f"conv_id {kind}, place bigint, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, last = None, None
    for batch in batches:
        ids, done = [], []
        for conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 1:
                if total:
                    ids.append(last)
                    done.append(total.hexdigest())
                total, last = sha256(), conv
            else:
                total.update(b"\n")
            total.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(done, pa.string())], ["conv_id", "sha256"])
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([last], batch["conv_id"].type), pa.array([total.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the ``sha256`` of the lines ``role:text`` of each conversation of :func:`repair_conversations`.

    Texts are read one after the other, so a conversation of any length takes little memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with ``repaired_sha256``, the digest of what it becomes."""
    shared_dir(turns.sparkSession)
    ordered = ordered_turns(turns).checkpoint()
    audits = audit_conversations(ordered).checkpoint()
    digests = conversation_digests(repair_conversations(ordered, audits)).withColumnRenamed("conv_id", "id")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256"))
