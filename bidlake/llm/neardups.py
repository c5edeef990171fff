"""Near-duplicate documents by one-permutation MinHash.

One hash of every shingle fills all bins of a signature; empty bins borrow from
others by optimal densification.  Bands of bins name buckets.  A bucket gives
stars of candidate pairs first; what they leave apart is compared by an exact join
on rare shingles.  Candidates are confirmed on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.components import connected_components
from bidlake.llm.storage import written
from bidlake.llm.textarrays import U, Texts, mix, ranges, slices, texts_of, window_hashes, words_of
from bidlake.session import table_path

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
HUBS = 1
#: Turns of stars before the exact join; more turns leave it fewer pairs but change no result.
STAR_TURNS = 2
#: Counters of shingles for the order by rareness; shingles that share one only look more frequent.
COUNTERS = 1 << 22
EMPTY = U(1 << 32)
#: Where an empty bin looks for a value, try after try; the same for all documents.
PROBES = np.random.default_rng(11).integers(0, BINS, size=(16 * BINS, BINS), dtype=np.int16)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's `width`-word shingles, and where each text's begin.

    A text with fewer words has one shingle of all its words; without words it has none.
    """
    words = words_of(texts, lower=True)
    n = np.diff(words.first)
    count = np.maximum(n - width + 1, np.minimum(n, 1))
    start = ranges(words.first[:-1], count)
    hashes = window_hashes(words.hashes, start, np.repeat(np.minimum(n, width), count))
    first = np.concatenate([[0], np.cumsum(count)])
    for low, high in zip(first[:-1], first[1:]):
        hashes[low:high].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][count > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bins per set: the least hash in each bin, empty bins filled from others."""
    sets = len(first) - 1
    out = np.full(sets * BINS, EMPTY, dtype=U)
    owner = np.repeat(np.arange(sets), np.diff(first))
    slot = owner * BINS + (((hashes >> U(32)) * U(BINS)) >> U(32)).astype(np.int64)
    # hashes rise within a set, so its last write of a bin in reverse order is the least
    out[slot[::-1]] = (hashes & U(0xFFFFFFFF))[::-1]
    out = out.reshape(sets, BINS)
    source = out.copy()
    row, column = np.nonzero((out == EMPTY) & (np.diff(first) > 0)[:, None])
    for probe in PROBES:
        if not len(row):
            break
        found = source[row, probe[column]]
        out[row, column] = found
        left = found == EMPTY
        row, column = row[left], column[left]
    out[row, column] = source[row].min(axis=1) if len(row) else 0
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket name per set and band."""
    keys = np.zeros((len(signature), BANDS), dtype=U)
    parts = signature.reshape(len(signature), BANDS, ROWS)
    for r in range(ROWS):
        keys = mix(keys ^ parts[:, :, r], r + 1)
    return mix(keys + np.arange(BANDS, dtype=U), 99)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of each document; set_key names its whole shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(texts_of(batch["text"])):
                hashes, first = shingle_sets(part, width)
                names = []
                for seed in (21, 22):
                    sums = np.zeros(len(hashes) + 1, U)
                    np.cumsum(mix(hashes, seed), out=sums[1:])
                    names.append(sums[first[1:]] - sums[first[:-1]])
                names = np.stack(names, axis=1).tobytes()
                bands = band_keys(signatures(hashes, first)).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(at, len(part)), pa.array(np.diff(first), pa.int64()),
                    pa.array([names[i:i + 16] for i in range(0, len(names), 16)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS), pa.int32()), pa.array(bands)),
                ], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def confirm_pairs(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of (a, b, text_a, text_b), the pairs (a, b) whose whole shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = texts_of(batch["text_a"]), texts_of(batch["text_b"])
            keep = np.zeros(len(left), bool)
            for at, part in slices(left):
                ends = right.offsets[at:at + len(part) + 1]
                other = Texts(right.data[ends[0]:ends[-1]], ends - ends[0])
                (one, i), (two, j) = shingle_sets(part, width), shingle_sets(other, width)
                for row in range(len(part)):
                    both = np.concatenate([one[i[row]:i[row + 1]], two[j[row]:j[row + 1]]])
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep[at + row] = 100 * shared >= percent * (len(both) - shared) > 0
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.mapInArrow(confirm, "a long, b long")


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """In how many texts of (doc, text) the shingles of each counter are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, part in slices(texts_of(batch["text"])):
                total += np.bincount((shingle_sets(part, width)[0] % U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 1 << 16):
            some = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])

    found = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int32)
    counts[found["counter"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def rare_shingle_pairs(spark: SparkSession, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs (a, b), a < b, of (doc, root, text) with different roots that can be similar enough.

    With the shingles of all sets in one order, rare ones first, two similar sets
    share a shingle among the first few of both.  The first one they share also
    bounds how much they can share in all.
    """
    counts = shingle_counts(texts, width)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(texts_of(batch["text"])):
                hashes, first = shingle_sets(part, width)
                size = np.diff(first)
                owner = np.repeat(np.arange(len(part)), size)
                count = counts[(hashes % U(COUNTERS)).astype(np.int64)]
                order = np.lexsort((hashes, count, owner))
                place = np.arange(len(hashes)) - first[owner]
                # no other set has a shingle that was counted once
                keep = (place <= (size + (-percent * size) // 100)[owner]) & (count[order] > 1)
                owner = owner[keep]
                rows = pa.array(at + owner)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[order][keep].view(np.int64)), pa.array(place[keep], pa.int64()),
                    pa.array(size[owner], pa.int64()), batch["doc"].take(rows), batch["root"].take(rows),
                ], ["shingle", "place", "size", "doc", "root"])

    rare = written(spark, texts.select("doc", "root", "text").mapInArrow(
        rarest, "shingle long, place long, size long, doc long, root long"), "rare")
    most = F.least(F.col("one.size") - F.col("one.place"), F.col("two.size") - F.col("two.place"))
    return (rare.alias("one").join(rare.alias("two"), (F.col("one.shingle") == F.col("two.shingle"))
                                   & (F.col("one.doc") < F.col("two.doc")) & (F.col("one.root") != F.col("two.root"))
                                   & (100 * most >= percent * (F.col("one.size") + F.col("two.size") - most)))
            .select(F.col("one.doc").alias("a"), F.col("two.doc").alias("b")).distinct())


def open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with root, of the buckets that hold several components; `least` is the bucket's least root.

    The first star has already compared the members of a bucket of two.
    """
    members = (members.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
               .withColumn("root", F.coalesce("root", "doc")))
    several = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"),
                                            F.count("*").alias("n")).filter("least != most and n > 2")
    return members.join(several, "bucket")


def star_pairs(members: DataFrame, roots: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """Candidate pairs (a, b), a < b: a star in every bucket of (bucket, doc, size).

    In the first turn the least document of a bucket is the hub.  Later turns
    look only at buckets that still hold several components, take HUBS
    documents from outside the least component, and pair each with all documents
    of other components.  Sets whose sizes alone rule out enough overlap are not
    paired.
    """
    if roots is None:
        hubs = members.groupBy("bucket").agg(F.min(F.struct("doc", "size")).alias("_hub"))
        apart = F.col("doc") != F.col("_hub.doc")
    else:
        members = open_members(members, roots)
        picks = [F.min(F.struct(F.xxhash64("doc", "bucket", F.lit(turn), F.lit(k)).alias("draw"), "doc", "size", "root"))
                 for k in range(HUBS)]
        hubs = (members.filter("root != least").groupBy("bucket").agg(F.array(*picks).alias("_hubs"))
                .select("bucket", F.explode("_hubs").alias("_hub"))
                .select("bucket", F.struct("_hub.doc", "_hub.size", "_hub.root").alias("_hub")).distinct())
        apart = F.col("root") != F.col("_hub.root")
    hubs = hubs.withColumnRenamed("bucket", "_bucket")
    fits = 100 * F.least("size", "_hub.size") >= percent * F.greatest("size", "_hub.size")
    return (members.join(hubs, (F.col("bucket") == F.col("_bucket")) & apart & fits)
            .select(F.least("doc", "_hub.doc").alias("a"), F.greatest("doc", "_hub.doc").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets overlap by at least `percent` of their union.

    Texts are compared as sets of `width`-word shingles, A-Z folded.  Returns
    doc_id, n_shingles, component_id (the least doc_id that links lead to) and
    kept (doc_id is component_id), one row per row of `docs`.

    Equal sets form one class first, so copies cost one row each.  The classes
    meet in band buckets, where a few turns of star pairs link most of them.
    Buckets that then still hold several components are settled by
    comparing all their classes that can be similar.  Documents without words are linked with nothing.  Rows that share a
    doc_id share its component; a null doc_id has a null component and is kept.
    Columns other than doc_id and text are ignored; no rows give no rows.
    """
    sketches = written(spark, sketch_documents(docs, width), "sketches")
    classes = (sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key", "bands", F.col("n_shingles").alias("size"))
               .agg(F.min("doc_id").alias("doc")))
    classes = written(spark, classes, "classes")
    buckets = classes.select("doc", "size", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("_least"), F.max("doc").alias("_most"))
    members = written(spark, buckets.join(shared.filter("_least != _most"), "bucket").select("bucket", "doc", "size"),
                      "members")
    involved = members.select(F.col("doc").alias("doc_id")).distinct()
    texts = written(spark, docs.select("doc_id", "text").join(involved, "doc_id").dropDuplicates(["doc_id"]),
                    "texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    roots, links, tested = None, None, None
    for turn in range(STAR_TURNS + 1):
        if turn < STAR_TURNS:
            pairs = star_pairs(members, roots, turn, percent)
        else:
            apart = open_members(members, roots).select("doc", "root").distinct()
            apart = written(spark, texts.withColumnRenamed("doc_id", "doc").join(apart, "doc"), "apart")
            pairs = rare_shingle_pairs(spark, apart, width, percent)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = written(spark, pairs, "pairs")
        new = written(spark, confirm_pairs(pairs.join(left, "a").join(right, "b"), width, percent), "confirmed")
        tested = pairs if tested is None else tested.unionByName(pairs)
        if links is None or not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            roots = connected_components(spark, links)

    classes = (classes.select("set_key", "doc").join(roots.withColumnRenamed("node", "doc"), "doc", "left")
               .select("set_key", F.coalesce("root", "doc").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of `documents` on four-word shingles at 80 %."""
    return near_duplicates(spark, spark.read.parquet(table_path(data_dir, "documents")), width=4)
