"""Repair the structure of stored chats: spoilt turns and turns out of order.

Turns are cut into chunks of bounded length in the order of their conversation.  The
search for the cheapest edits runs on one letter per turn, for all chunks at once;
a short table per chunk then decides how the chunks of a long conversation join.
Texts are shuffled once to be put in order and once to meet the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.audits import BROKEN, SOUND, SPOILT, Costs, Path, best_route, cheapest_paths, repaired_turns
from bidlake.llm.storage import written

CHUNK_TURNS = 4096
SPACE = r"\x20\x09-\x0D"
PATHS = "array<struct<entry:int,exit:int,cost:long,rank:int,audit:string>>"
TURNS = "array<struct<row:int,edit:string,role:string>>"


class Repair(NamedTuple):
    """`report` has a row per conversation, `turns` one per turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def ordered_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Turns with `_at`, which ascends by conv_id, turn, role and text."""
    keys = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    # the start of a text is enough to deal out turns; equal starts go to one task
    deal = [*keys[:2], F.substring("role", 1, 16), F.substring("text", 1, 64)]
    return written(spark, turns.select("conv_id", "turn", "role", "text").repartitionByRange(*deal)
                   .sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "turns")


def judged_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Each turn's first fault: blank, duplicate of an earlier turn, or truncated; without the texts."""
    text = F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat_ws("", F.length("role"), F.lit(":"), "role", text), 256)
    fault = (F.when(~text.rlike(f"[^{SPACE}]"), "blank")
             .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    rows = written(spark, turns.select("conv_id", "turn", "_at", F.substring("role", 1, 1).alias("_role"),
                                       fault.alias("_fault"), content.alias("_content")), "judged-turns")
    first = rows.groupBy("conv_id", "_content").agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("_new"))
    return (rows.join(first, "_at", "left")
            .withColumn("fault", F.when(F.col("_fault") == "blank", "blank").when(F.col("_new").isNull(), "duplicate")
                        .otherwise(F.col("_fault"))).drop("_fault", "_content", "_new"))


def chunked(judged: DataFrame) -> DataFrame:
    """Up to CHUNK_TURNS consecutive turns of a conversation as one row with two letters a turn."""
    role = F.when(F.col("_role").isin("s", "u", "a"), F.col("_role")).otherwise("-")
    letter = (F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", BROKEN).otherwise(SPOILT))
    listed = F.array_sort(F.collect_list(F.struct("_at", role.alias("r"), letter.alias("f"))))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    chunks = (judged.groupBy("conv_id", F.floor(F.col("_at") / CHUNK_TURNS).alias("_chunk"))
              .agg(F.min("_at").alias("_from"), listed.alias("_l"), count("blank"), count("duplicate"), count("truncated"))
              .withColumn("_roles", F.array_join("_l.r", "")).withColumn("_faults", F.array_join("_l.f", "")).drop("_l"))
    order = Window.partitionBy("conv_id").orderBy("_chunk")
    before = F.lag(F.substring("_roles", -1, 1)).over(order)
    pairs = F.concat(F.coalesce(before, F.lit("")), "_roles")
    # a pair that may stand together is found at its first letter, so pairs may overlap
    return (chunks.withColumn("illegal", F.length(pairs) - 1 - F.regexp_count(pairs, F.lit("(?=su|ua|au)")))
            .withColumn("_first", before.isNull()).withColumn("_last", F.lead("_chunk").over(order).isNull()))


def repair_conversations(spark: SparkSession, conversations: DataFrame, costs: Costs = Costs()) -> Repair:
    """Give every conversation the roles system (optional), user, assistant, user, assistant ... at least cost.

    `conversations` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by `turn`, null first, ties by role and text.  A turn is blank
    without text, a duplicate if role and text stood earlier, else truncated if it
    does not end in a full stop, exclamation or question mark.  Blank turns and
    duplicates are deleted.  Others may be kept, deleted, or given the role user or
    assistant, and empty turns may be added; a truncated turn that stays costs more.
    A role counts by its first letter, so one that begins with none of s, u and a is
    changed or deleted.  Of equally cheap edits the ASCII-least initials win.

    `report`: conv_id, gaps (turn numbers missing between the least and the greatest),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits' initials).  `turns`: conv_id, chunk and step, which
    give the order, turn, role, text, edit.  Null conv_ids form one conversation.  No
    rows give no rows.
    """
    ordered = ordered_turns(spark, conversations)
    judged = judged_turns(spark, ordered)
    chunks = written(spark, chunked(judged), "chunks")

    @F.pandas_udf(PATHS)
    def search(roles: pd.Series, faults: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[p._asdict() for p in cheapest_paths(*row, costs)] for row in zip(roles, faults, first, last)])

    @F.pandas_udf("array<int>")
    def route(parts: pd.Series) -> pd.Series:
        return pd.Series([best_route([[Path(**p, audit="") for p in part["paths"]] for part in parts_of_one])
                          for parts_of_one in parts])

    @F.pandas_udf(TURNS)
    def remaining(roles: pd.Series, audit: pd.Series, entry: pd.Series) -> pd.Series:
        return pd.Series([[{"row": at, "edit": edit, "role": role} for at, edit, role in repaired_turns(*row)]
                          for row in zip(roles, audit, entry)])

    searched = written(spark, chunks.select("conv_id", "_chunk", "_from", "_roles",
                                            search("_roles", "_faults", "_first", "_last").alias("_paths")), "audits")
    # what decides between chunks has a few numbers a chunk, without the audits
    short = F.transform("_paths", lambda p: F.struct(p.entry.alias("entry"), p.exit.alias("exit"), p.cost.alias("cost"), p.rank.alias("rank")))
    routes = (searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("_chunk", short.alias("paths")))).alias("_parts"))
              .withColumn("_route", route("_parts"))
              .select("conv_id", F.posexplode("_parts._chunk").alias("_i", "_chunk"), "_route")
              .select("_chunk", F.col("conv_id").alias("_conv"), F.get("_route", F.col("_i")).alias("_entry"),
                      F.get("_route", F.col("_i") + 1).alias("_exit")))
    taken = F.get(F.filter("_paths", lambda p: (p.entry == F.col("_entry")) & (p.exit == F.col("_exit"))), F.lit(0))
    chosen = written(spark, searched.join(routes, (searched["_chunk"] == routes["_chunk"]) & searched["conv_id"].eqNullSafe(routes["_conv"]))
                     .select("conv_id", searched["_chunk"], "_from", "_roles", "_entry", taken.alias("_path"))
                     .select("conv_id", "_chunk", "_from", "_roles", "_entry", "_path.cost", "_path.audit"), "chosen-audits")

    counts = [F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    numbers = judged.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn").cast("long") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    audits = chosen.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(
        F.array_sort(F.collect_list(F.struct("_chunk", "audit")))["audit"], "").alias("audit"))
    keyed = lambda df, name: df.withColumnRenamed("conv_id", name)
    report = numbers
    for i, part in enumerate((chunks.groupBy("conv_id").agg(*counts), audits)):
        report = report.join(keyed(part, f"_conv{i}"), F.col("conv_id").eqNullSafe(F.col(f"_conv{i}"))).drop(f"_conv{i}")

    steps = (chosen.select("conv_id", F.col("_chunk").alias("chunk"), "_from", F.posexplode(remaining("_roles", "audit", "_entry")).alias("step", "_t"))
             .select("conv_id", "chunk", "step", "_t.edit", F.col("_t.role").alias("_new"), (F.col("_from") + F.col("_t.row")).alias("_at")))
    stayed = steps.filter("edit != 'I'").join(ordered.drop("conv_id"), "_at").select(
        "conv_id", "chunk", "step", "turn", F.coalesce("_new", "role").alias("role"), "text", "edit")
    added = steps.filter("edit = 'I'").select("conv_id", "chunk", "step", F.lit(None).cast(ordered.schema["turn"].dataType).alias("turn"),
                                              F.col("_new").alias("role"), F.lit("").alias("text"), "edit")
    return Repair(report, stayed.unionByName(added))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, one `role:text` a line.

    Lines are read in order and hashed as they come, so a long conversation is
    never held as a whole.
    """
    lines = (turns.select("conv_id", "chunk", "step", F.concat_ws(":", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "step").select("conv_id", "line"))
    kind = lines.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digests, now, key, ids = [], [], None, None, None
        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if now is None or conv != key:
                    if now is not None:
                        done.append(key)
                        digests.append(now.hexdigest())
                    now, key = hashlib.sha256(line.encode()), conv
                else:
                    now.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(done, ids), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
            done, digests = [], []
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], ids), pa.array([now.hexdigest()])], ["conv_id", "repaired_sha256"])

    return lines.mapInArrow(hashed, f"conv_id {kind}, repaired_sha256 string")
