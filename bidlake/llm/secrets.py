"""Find credentials in every stored version of every text, scanning each content once.

Texts are known by their SHA-256, so a version that was stored before, under any
path, is not scanned again.  The ledger keeps which content was scanned with which
version of which rule, and what was found.  A new rule, or a new version of one,
goes over the stored texts again; the other rules do not.  Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.storage import written
from bidlake.session import shared_dir, table_path
from bidlake.sources.tables import read_if_stored


class Rule(NamedTuple):
    """Matches of `pattern`, left to right, whose group `value` has `least` characters or more."""

    name: str
    pattern: str
    value: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    # a password, token or key that is assigned in place
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # cloud access key ids
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # long hexadecimal keys and digests
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
COPIES = 16
SPANS = "array<struct<start:int,rule:string,end:int>>"


def matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule, each with the length of the text since the last one and of its value.

    What `split` leaves between matches has the lengths that place them.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length)
    found = F.transform(whole, lambda n, i: F.struct(
        F.lit(rule.key).alias("rule"), i.alias("n"), F.get(between, i).alias("gap"), n.alias("length"),
        F.get(value, i).alias("value")))
    return F.when(text.rlike(rule.pattern), found)


def scanned(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Findings (blob, rule, start, end) of rows of (blob, todo, text), where `todo` lists the rules to apply.

    Positions count code points from 0; the end is exclusive.
    """
    none = F.array().cast("array<struct<rule:string,n:int,gap:int,length:int,value:int>>")
    found = F.concat(*(F.coalesce(F.when(F.array_contains("todo", r.key), matches(F.col("text"), r)), none) for r in rules))
    rows = texts.select("blob", F.explode(found).alias("m")).select("blob", "m.*")
    # places are running sums over the matches of one rule in one text
    so_far = F.expr("sum(gap + length) over (partition by blob, rule order by n rows unbounded preceding)")
    least = F.create_map(*(F.lit(x) for r in rules for x in (r.key, r.least)))
    return (rows.distinct().withColumn("end", so_far.cast("int"))
            .filter(F.col("value") >= least[F.col("rule")])
            .select("blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end"))


def scan_versions(spark: SparkSession, versions: DataFrame, ledger: str, path: Sequence[str],
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets in `text` of every row of `versions`, found with the help of the ledger.

    `path` names the columns that say where a text stands (say, file and commit).
    `ledger` is a folder that this job alone writes to; it is made if it does not
    exist.  Returns the path columns, `blob` (the text's SHA-256) and `spans`, an array
    of (start, rule, end) in the order of start and then of `rules`, one row per row of
    `versions`.  A null text counts as empty.  Copies of a text share one scan and
    repeated rows stay.  A job that dies before its scans are noted repeats them, and
    findings noted twice count once.
    """
    texts = versions.select(*path, F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    places = written(spark, texts.drop("text"), "blobs")
    wanted = F.array(*(F.lit(r.key) for r in rules))
    blobs = places.groupBy("blob").agg(F.min(F.struct(*path)).alias("_one")).withColumn("todo", wanted)
    noted = read_if_stored(spark, f"{ledger}/scans")
    if noted is not None:
        done = noted.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_done"))
        blobs = (blobs.join(done, "blob", "left")
                 .withColumn("todo", F.array_except("todo", F.coalesce("_done", F.array().cast("array<string>")))).drop("_done"))
    unseen = written(spark, blobs.filter(F.size("todo") > 0), "unseen-blobs")
    # one row of each unseen content brings its text
    one = unseen.select("blob", "todo", *(F.col("_one")[c].alias(f"_{i}") for i, c in enumerate(path)))
    same = F.lit(True)
    for i, c in enumerate(path):
        same = same & texts[c].eqNullSafe(one[f"_{i}"])
    to_scan = texts.join(one, (texts["blob"] == one["blob"]) & same).select(texts["blob"], "todo", "text")
    scanned(to_scan, rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.col("todo").alias("rules")).write.mode("append").parquet(f"{ledger}/scans")

    position = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)))
    names = F.array(*(F.lit(r.name) for r in rules))
    found = (spark.read.schema("blob string, rule string, start int, end int").parquet(f"{ledger}/findings")
             .filter(F.col("rule").isin([r.key for r in rules])).distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", position[F.col("rule")].alias("rule"), "end"))).alias("_found"))
             .select("blob", F.transform("_found", lambda s: F.struct(s.start.alias("start"), F.get(names, s.rule).alias("rule"), s.end.alias("end"))).alias("spans")))
    # a content that stands at very many places meets its findings in several tasks
    copy = F.pmod(F.xxhash64(*path), F.lit(COPIES)).cast("int")
    found = found.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return (places.withColumn("_copy", copy).join(found, ["blob", "_copy"], "left")
            .select(*path, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as text: rule:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.rule, s.start, s.end)), ",")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of `documents`, scanned with a ledger of its own.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the listed
    spans), spans (listed), blob.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = scan_versions(spark, docs, shared_dir(spark, "secrets-ledger"), ["doc_id"])
    counts = [F.expr(f"cast(size(filter(spans.rule, name -> name = '{r.name}')) as long)").alias(f"n_{r.name}") for r in RULES]
    text = listed(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"), "blob")
