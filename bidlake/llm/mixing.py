"""Mix sources to target weights by capped water-filling, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.storage import written
from bidlake.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BUCKETS = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight).

    Every source gets a share of `total` by weight.  A source whose share is
    above `max_epochs` times its size stays at that cap and the others share
    what it leaves, by weight, until no source is above its cap.  Sources reach
    their caps in the order of cap / weight, so one pass in that order finds
    where the filling stops.  Sources of no size or no positive weight get 0;
    if all caps together are below `total`, every source gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    takes = (F.col("source_size") > 0) & (F.coalesce(F.col("weight"), F.lit(0.0)) > 0)
    order = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (sources.withColumn("_total", total)
              .withColumn("_cap", F.when(takes, cap).otherwise(0.0))
              .withColumn("_weight", F.when(takes, F.col("weight")).otherwise(0.0))
              .withColumn("_level", F.when(takes, F.col("_cap") / F.col("weight")).otherwise(0.0))
              .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
              .withColumn("_rest", F.sum("_weight").over(onwards))
              .withColumn("_water", F.when(F.col("_rest") > 0, F.col("_left") / F.col("_rest")))
              # the first source that stays below its cap sets the level for all after it
              .withColumn("_stop", F.first(F.when(F.col("_water") < F.col("_level"), F.col("_water")),
                                           ignorenulls=True)
                          .over(Window.orderBy("_level", F.col("source").asc_nulls_last())
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    target = F.least(F.col("_cap"), F.coalesce(F.col("_stop") * F.col("_weight"), F.col("_cap")))
    return filled.select(*sources.columns, F.greatest(target, F.lit(0.0)).alias("target"))


def draw_repetitions(docs: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    `docs` has doc_id, source and size, `sources` has source, source_size and
    target.  Every document of a source is taken floor(target / source_size)
    times.  The fractional rest goes to documents in an order shuffled by a
    seeded hash, once each, until their words reach it; the last one may pass
    it.  Returns `docs` with source_size, target and copies.  A source is cut
    into hash buckets whose sums place the end of the draw; only the bucket
    that holds the end is put in order, so no task orders a whole source.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    docs = docs.withColumn("_draw", draw).withColumn("_bucket", F.pmod("_draw", F.lit(DRAW_BUCKETS)))
    in_order = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # the source as a key that is never null
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    sources = sources.select(key.alias("_source"), "source_size", "target",
                             F.floor(epochs + F.lit(1e-9)).cast("int").alias("_whole"),
                             F.greatest(F.col("target") - F.floor(epochs + F.lit(1e-9)) * F.col("source_size"),
                                        F.lit(0.0)).alias("_extra"))
    docs = docs.withColumn("_source", key)
    buckets = (docs.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
               .withColumn("_from", F.coalesce(F.sum("_words").over(in_order), F.lit(0)))
               .join(sources, "_source"))
    placed = docs.join(buckets, ["_source", "_bucket"])
    inside = (F.col("_from") < F.col("_extra")) & (F.col("_from") + F.col("_words") > F.col("_extra"))
    running = (Window.partitionBy("_source", "_bucket").orderBy("_draw", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    edge = (placed.filter(inside)
            .withColumn("_before", F.col("_from") + F.coalesce(F.sum("size").over(running), F.lit(0)))
            # take the document that crosses the end only if that comes nearer to it
            .withColumn("_more", F.col("_before") + F.col("size") / 2 <= F.col("_extra")).drop("_before"))
    rest = placed.filter(~inside).withColumn("_more", F.col("_from") + F.col("_words") <= F.col("_extra"))
    return (rest.unionByName(edge)
            .withColumn("copies", F.col("_whole") + F.col("_more").cast("int"))
            .drop("_source", "_bucket", "_draw", "_words", "_from", "_whole", "_extra", "_more"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Mix documents so that sources meet target weights.

    `weights` go to the sources in code point order, null last, again and again.
    All targets together are `share` times the words of `docs`.  Returns doc_id,
    source, size, source_size, target and copies (0 to ceil(max_epochs)), one
    row per row of `docs`.  Null texts have size 0 and may be taken, which adds
    nothing; a null source is a source of its own; columns other than doc_id,
    text and source are ignored; no rows give no rows.  The draw depends only
    on seed, doc_id and the sizes, so reruns agree.
    """
    # the draw reads the sizes several times, the texts only once
    sized = written(docs.sparkSession, docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    everything = Window.partitionBy()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share))))
    sources = water_fill(sources, F.col("_all"), max_epochs).drop("_all")
    return draw_repetitions(sized, sources, seed)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document of `documents`, repeats counted.

    Columns: doc_id, size, source_size, target (of its source), taken, source, copies.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
