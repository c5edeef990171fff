"""MinHash fingerprints of documents and how alike two texts are by them.

Every permutation is a multiply-and-add hash of all word shingles of a text;
the fingerprint keeps one byte of each permutation's least value.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.neardups import confirm_pairs, rare_shingle_pairs, shingle_sets
from bidlake.llm.storage import written
from bidlake.llm.textarrays import U, Texts, slices, texts_of
from bidlake.session import table_path

PERMUTATIONS = 128
BAND_BYTES = 4
WIDTH = 5
_draw = np.random.default_rng(5)
FACTORS = _draw.integers(0, 1 << 63, PERMUTATIONS, dtype=U) * U(2) + U(1)
SHIFTS = _draw.integers(0, 1 << 63, PERMUTATIONS, dtype=U)


def minhash_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of PERMUTATIONS bytes per text, and whether the text has any word."""
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    filled = np.zeros(len(texts), bool)
    for at, part in slices(texts, 1 << 19):
        hashes, first = shingle_sets(part, WIDTH)
        some = np.flatnonzero(np.diff(first))
        filled[at + some] = True
        if len(some):
            for p in range(PERMUTATIONS):
                least = np.minimum.reduceat(hashes * FACTORS[p] + SHIFTS[p], first[some])
                out[at + some, p] = (least >> U(16)).astype(np.uint8)
    return out, filled


def likeness(one: np.ndarray, other: np.ndarray, filled: np.ndarray, other_filled: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets; two texts without words are alike."""
    agree = (one == other).mean(axis=1)
    # two different values still agree in one byte of 256
    score = np.clip((agree - 1 / 256) / (1 - 1 / 256), 0, 1)
    return np.where(filled & other_filled, score, (filled == other_filled).astype(float))


def hex_rows(rows: np.ndarray, filled: np.ndarray) -> list[str]:
    """Each fingerprint in hexadecimal; empty for a text without words."""
    text = rows.tobytes().hex()
    return [text[i * 2 * PERMUTATIONS:(i + 1) * 2 * PERMUTATIONS] if f else "" for i, f in enumerate(filled)]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each document's whole text, null as empty."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(hex_rows(*minhash_bytes(texts_of(batch["text"]))),
                                                                        pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(fingerprint, "doc_id long, fingerprint string")


def similar_pairs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """All pairs (a, b), a < b, of documents whose five-word shingle sets overlap by `percent`.

    Fingerprints are cut into bands; documents that share a band with another one
    are compared by their rare shingles, and whole sets confirm a pair.  Equal
    texts are compared once, but each of their documents is in the pairs, so n
    copies give n * (n - 1) / 2 pairs.  Documents without words or without an id
    are in no pair.
    """
    spark = docs.sparkSession
    bands = F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_BYTES - 1)),
                        lambda b: F.xxhash64(b, F.substring("fingerprint", b * 2 * BAND_BYTES + 1, F.lit(2 * BAND_BYTES))))
    members = (fingerprint_documents(docs).filter("fingerprint != '' and doc_id is not null")
               .select("doc_id", F.explode(bands).alias("band")))
    members = written(spark, members, "bands")
    shared = members.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least != most")
    involved = members.join(shared, "band").select("doc_id").distinct()
    texts = written(spark, docs.select("doc_id", "text").join(involved, "doc_id").groupBy("text")
                    .agg(F.min("doc_id").alias("doc"), F.collect_set("doc_id").alias("copies")), "texts")
    pairs = rare_shingle_pairs(spark, texts.select("doc", F.col("doc").alias("root"), "text"), WIDTH, percent)
    left, right = (texts.select(F.col("doc").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    alike = confirm_pairs(pairs.join(left, "a").join(right, "b"), WIDTH, percent)
    one, two = (texts.select(F.col("doc").alias(k), F.explode("copies").alias(f"copy_{k}")) for k in "ab")
    between = alike.join(one, "a").join(two, "b").select("copy_a", "copy_b")
    within = texts.select("copies", F.explode("copies").alias("copy_a")).select("copy_a", F.explode("copies").alias("copy_b"))
    return (between.unionByName(within).filter("copy_a != copy_b")
            .select(F.least("copy_a", "copy_b").alias("a"), F.greatest("copy_a", "copy_b").alias("b")).distinct())


def with_followers(docs: DataFrame) -> DataFrame:
    """Rows (part, own, doc_id, text) in which each document stands before the next one.

    Documents run from the largest doc_id down, and the first follows the last.
    Ids are cut into ranges whose upper ends are ids of the table; the document
    at an upper end also goes, as `own` = false, to the end of the range before.
    Every part is then complete in itself.  A null doc_id comes last.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("rank"))
    rows = docs.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / 20_000))
    shares = [1 - i / parts for i in range(parts)]
    tops = docs.agg(F.percentile_approx("rank", shares, 20 * parts), F.max("rank")).first()
    ends = np.unique([*(tops[0] or []), *([tops[1]] if rows else [])]).astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            part = len(ends) - 1 - np.searchsorted(ends, rank)
            top = np.flatnonzero(np.isin(rank, ends))
            take = pa.array(np.concatenate([np.arange(len(rank)), top]))
            part = np.concatenate([part, (part[top] - 1) % len(ends)])
            own = np.arange(len(part)) < len(rank)
            moved = batch.take(take)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(own), *moved.columns],
                                             ["part", "own", *moved.schema.names])

    return (docs.mapInArrow(spread, "part int, own boolean, doc_id long, text string, rank long")
            .repartition(parts, "part")
            .sortWithinPartitions("part", F.desc("own"), F.desc("rank"), "text").drop("rank"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare both and the next document.

    The edit replaces the last half of a text's code points (rounded down) by as
    many from the start of the next document, or by all it has.  Next is the
    document with the next smaller doc_id, after the last one the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, one row per row of `docs`.

    Null texts count as empty.  Rows that share a doc_id follow each other in
    text order.  A single document follows itself.  No rows give no rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at, part in slices(texts_of(batch["text"]), 1 << 22):
                rows = batch.slice(at, len(part)).select(["part", "own", "doc_id", "text"])
                rows = pa.Table.from_batches([held, rows] if held else [rows]).combine_chunks().to_batches()[0]
                held = rows.slice(len(rows) - 1)
                range_of = rows["part"].to_numpy()
                keep = (range_of[1:] == range_of[:-1]) & rows["own"].to_numpy(zero_copy_only=False)[:-1]
                texts = [t or "" for t in rows["text"].to_pylist()]
                edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
                own, filled = minhash_bytes(texts_of(rows["text"]))
                new, new_filled = minhash_bytes(texts_of(pa.array(edited, pa.large_string())))
                out = pa.RecordBatch.from_arrays([
                    rows["doc_id"].slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array(hex_rows(own[:-1], filled[:-1]), pa.string()), pa.array(hex_rows(new, new_filled), pa.string()),
                    pa.array(likeness(own[:-1], new, filled[:-1], new_filled), pa.float64()),
                    pa.array(likeness(own[:-1], own[1:], filled[:-1], filled[1:]), pa.float64()),
                ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                yield out.filter(pa.array(keep))

    return with_followers(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                 " near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all `documents` and of their edited copies."""
    return fingerprint_edits(spark.read.parquet(table_path(data_dir, "documents")))
