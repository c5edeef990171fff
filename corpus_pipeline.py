"""Prepare a training corpus from `documents`, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  `run` writes
each result as Parquet and rereads it, so a lost executor repeats one stage only.

Stages need doc_id, text, source and n_chars; all columns pass through unchanged,
whatever their names, but for text and n_chars where passages are cut.  Null texts
have no language and go in the first stage.  Rows without a doc_id are never taken
for copies or leaks.  Rows that share a doc_id are kept or dropped together.  No
documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.decontamination import without_leaks
from bidlake.llm.language import UNKNOWN, identify_languages, train_language_model
from bidlake.llm.mixing import mix_sources
from bidlake.llm.neardups import near_duplicates
from bidlake.llm.passages import cut_repeated_passages
from bidlake.llm.storage import written
from bidlake.session import table_path


def renamed(docs: DataFrame, names: tuple[str, ...], mark: str = "_own_") -> DataFrame:
    """Set columns aside whose names a stage uses for its own findings."""
    return docs.withColumnsRenamed({n: mark + n for n in names})


def restored(docs: DataFrame, names: tuple[str, ...], mark: str = "_own_") -> DataFrame:
    """Drop a stage's findings and give the columns set aside their names back."""
    return docs.drop(*names).withColumnsRenamed({mark + n: n for n in names})


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told."""
    names = ("lang_pred", "lang_score", "lang_ambiguous")
    found = identify_languages(renamed(docs, names), train_language_model(docs))
    return restored(found.filter(F.col("lang_pred") != UNKNOWN), names).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    gone = near_duplicates(spark, docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has; drop what is left empty."""
    names = ("n_words", "n_removed", "kept_sha256")
    cut = cut_repeated_passages(spark, renamed(docs, names)).filter("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return restored(cut.withColumn("n_chars", n_chars), names).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of 8 or more words of `benchmark`."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    One row per document taken, with `copies`, the number of times it is taken; a
    column of that name is replaced.  Rows without a doc_id are told apart by text.
    """
    docs = docs.drop("copies").withColumn("_unit", F.coalesce("doc_id", F.xxhash64("text")))
    taken = (mix_sources(docs.select(F.col("_unit").alias("doc_id"), "source", "text"))
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(F.max("copies").alias("copies"))
             .filter("copies > 0"))
    same = (F.col("_unit") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(taken, same).drop("_unit", "_id", "_source")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus made of `documents` in `data_dir`."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), name)
    return docs
