"""Find benchmark items inside training documents with spaced seeds; built-in functions only.

A seed mask compares some word positions of a window and ignores the others, so
a changed word at an ignored position does not hide a match.  Benchmark windows
are hashed at every word, document windows at every second one.  The two masks
are chosen so that 13 aligned words with up to two changes always share a hash,
and 11 words with one change.  If the benchmark has shorter items, document
windows are hashed at every word too, with masks for the items' lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.session import table_path

MASKS = ("11010011", "11100011")
SPAN = 8
STRIDE = 2
#: Items from this many words on share a hash with every leak at every second word.
LONG = 11
#: For items of up to 9 words with a change near an end, which MASKS compare.
END_MASKS, END_WORDS = ("00111111", "11111100"), 9
#: Matching words wanted in this many aligned words.
OVERLAP, ALIKE = 13, 11
BROADCAST_ROWS = 2_000_000


def text_words(text: str) -> Column:
    """Lower-cased words of a text; null has none."""
    text = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\v\f\r"))
    return F.split(text, r"[\x20\x09-\x0D]+")


def masks_for(sizes: set[int]) -> list[str]:
    """The masks that items of these numbers of words need; an item shorter than SPAN is compared whole."""
    ends = END_MASKS if any(SPAN <= n <= END_WORDS for n in sizes) else ()
    return [*MASKS, *ends, *("1" * n for n in sorted(sizes) if n < SPAN)]


def seed_hashes(table: DataFrame, keys: list[str], masks: list[str], stride: int, items: bool = False) -> DataFrame:
    """(*keys, at, seed) for every mask at every `stride`-th word of (*keys, words).

    Of benchmark `items`, each gives only the seeds that its own length needs.
    """
    size = F.size("words")
    last = size - min(map(len, masks))
    # the outer explode keeps Catalyst from splitting every text a second time to filter short ones
    placed = (table.select(*keys, "words", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride))))
                           .alias("at")).filter("at is not null"))

    def seed(mask: str) -> Column:
        fits = F.col("at") + len(mask) <= size
        if items and len(mask) < SPAN:
            fits = size == len(mask)
        elif items and mask in END_MASKS:
            fits = fits & (size <= END_WORDS)
        value = F.xxhash64(F.lit(mask), *(F.get("words", F.col("at") + i) for i, used in enumerate(mask) if used == "1"))
        return F.when(fits, value)

    return placed.select(*keys, "at", F.explode(F.array(*map(seed, masks))).alias("seed")).filter("seed is not null")


def aligned_matches(words: str, item: str, shift: str) -> Column:
    """Most equal words in any OVERLAP aligned words (the whole item if it is shorter)."""
    size = F.size(item)
    equal = F.transform(F.col(item), lambda w, i: F.coalesce(F.get(words, F.col(shift) + i) == w, F.lit(False))
                        .cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(size - OVERLAP + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(equal, s, F.lit(OVERLAP)), F.lit(0),
                                                                 lambda total, x: total + x)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of (doc_id, text) that hold a passage of a benchmark item of (item_id, text).

    A leak is 13 aligned words of which at least 11 are equal; of items of 8 to
    12 words the whole item counts, with the same share of equal words.  Items
    of fewer than 8 words are found where all their words are copied, also if
    they are a common phrase.
    Returns doc_id, item_id and matched (most equal words found in one
    alignment), once per pair.  Words are lower-cased.  Null and empty texts
    match nothing; rows without an id are left out; other columns are ignored.
    """
    items = (benchmark.filter("item_id is not null").select("item_id", text_words("text").alias("words"))
             .filter("words[0] != ''").distinct())
    short = {r.n for r in items.select(F.size("words").alias("n")).filter(F.col("n") < LONG).distinct().collect()}
    masks, stride = masks_for(short), 1 if short else STRIDE
    # an item that is compared whole is found with its hash; where and how often does not matter
    whole = F.when(F.size("words") < SPAN, F.size("words"))
    seeds = seed_hashes(items.withColumn("whole", whole), ["item_id", "whole"], masks, 1, items=True)
    seeds = seeds.withColumnRenamed("at", "item_at").distinct()
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    hits = (seed_hashes(docs.select("doc_id", text_words("text").alias("words")), ["doc_id"], masks, stride)
            .join(seeds, "seed")
            .select("doc_id", "item_id", "whole", F.when(F.col("whole").isNull(), F.col("at") - F.col("item_at")).alias("shift"))
            .distinct())
    size = F.least(F.size("item"), F.lit(OVERLAP))
    return (docs.join(hits, "doc_id").withColumn("words", text_words("text"))
            .join(items.withColumnRenamed("words", "item"), "item_id").filter("whole is null or whole = size(item)")
            .select("doc_id", "item_id", size.alias("_size"),
                    F.coalesce("whole", aligned_matches("words", "item", "shift")).alias("matched"))
            .filter(F.col("matched") * OVERLAP >= F.col("_size") * ALIKE)
            .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = SPAN) -> DataFrame:
    """Documents that hold no passage of the benchmark; all columns stay.

    Items of fewer than `least_words` words remove nothing: a short answer such as
    a name stands in many clean documents.  Rows that share a doc_id go together;
    rows without one stay.
    """
    passages = benchmark.filter(F.size(text_words("text")) >= least_words)
    return docs.join(find_leaks(docs, passages).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in `documents`: doc_id, item_id, matched."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                      spark.read.parquet(table_path(data_dir, "benchmark")))
