"""Find keys that several documents share, moving only small sorted key lists.

Documents are packed into runs of a few megabytes.  A run sends each of its
distinct keys once, sorted and as differences, to the bucket that owns that
range of keys.  The bucket compares all runs and replies to each with one bit
per key, in the order sent.  So neither texts nor rows per word are shuffled to
find what repeats, and a key that every document holds costs one entry a run.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.storage import written
from bidlake.llm.textarrays import U

RUN_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max
KEYED = "bucket int, run long, keys binary, notes binary"


def pack_table(table: pa.Table) -> bytes:
    """Rows as one compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_table(body: bytes | pa.Scalar) -> pa.Table:
    body = body.as_buffer() if isinstance(body, pa.Scalar) else body
    return pa.ipc.open_stream(body).read_all()


def pack_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents as runs of (run, n_bytes, body), each with rows in doc_id order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(rows: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).sort_by("doc_id")
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([pack_table(table)], pa.binary())], ["run", "n_bytes", "body"])

        rows, size = [], 0
        for batch in batches:
            at = 0
            lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths, dtype=np.int64)
            while at < len(batch):
                before = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + RUN_BYTES - size, side="right")))
                rows.append(batch.slice(at, to - at))
                size, at = size + int(ends[to - 1]) - before, to
                if at < len(batch):
                    yield run(rows, size)
                    rows, size = [], 0
        if rows:
            yield run(rows, size)

    return written(spark, docs.mapInArrow(pack, "run long, n_bytes long, body binary"), "runs")


def doc_ids(table: pa.Table) -> np.ndarray:
    """Ids of a run's rows; a null id counts as later than all others."""
    return pc.fill_null(table["doc_id"].cast(pa.int64()), NO_ID).to_numpy()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Rising keys as differences, their bytes grouped by place so that high zeros compress."""
    steps = np.diff(keys, prepend=U(0)).astype("<u8")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=U)


def key_buckets(total_bytes: int) -> int:
    """Buckets that each get the keys of about one run."""
    return max(1, math.ceil(total_bytes / RUN_BYTES))


def by_bucket(run: int, keys: np.ndarray, bits: int, buckets: int,
              note: Callable[[slice], bytes]) -> pa.RecordBatch:
    """Rising `bits`-bit keys of one run, cut into the ranges that the buckets own."""
    edges = [(b << bits) // buckets for b in range(1, buckets)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, dtype=U)).tolist(), len(keys)]
    parts = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pa.RecordBatch.from_arrays([
        pa.array([b for b, _ in parts], pa.int32()), pa.array([run] * len(parts), pa.int64()),
        pa.array([pack_sorted(keys[p]) for _, p in parts], pa.binary()),
        pa.array([note(p) for _, p in parts], pa.binary())], ["bucket", "run", "keys", "notes"])


def reply_bits(keyed: DataFrame, judge: Callable[[list[np.ndarray], list[bytes]], np.ndarray],
               level: int) -> DataFrame:
    """Let `judge` see all lists of a bucket; (run, level, bucket, bits) holds its answers.

    `judge` gets the key lists and notes of the runs and returns one boolean for
    every key of all lists, in order.
    """

    def answer(table: pa.Table) -> pa.Table:
        lists = [unpack_sorted(k) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in lists])
        bits = np.split(judge(lists, table["notes"].to_pylist()), ends[:-1])
        return pa.table({"run": table["run"], "level": pa.array([level] * len(lists), pa.int32()),
                         "bucket": table["bucket"], "bits": pa.array([np.packbits(b).tobytes() for b in bits])})

    return keyed.groupBy("bucket").applyInArrow(answer, "run long, level int, bucket int, bits binary")


def with_replies(runs: DataFrame, replies: list[DataFrame]) -> DataFrame:
    """Runs with a `replies` list of (level, bucket, bits)."""
    if not replies:
        return runs.select("run", "body", F.array().cast("array<struct<level int, bucket int, bits binary>>")
                           .alias("replies"))
    every = replies[0]
    for more in replies[1:]:
        every = every.unionByName(more)
    every = every.groupBy("run").agg(F.collect_list(F.struct("level", "bucket", "bits")).alias("replies"))
    return runs.select("run", "body").join(every.hint("shuffle_hash"), "run", "left")


def replied(replies: list[dict] | None, level: int, keys: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """The boolean that came back for each of a run's sorted keys."""
    edges = [(b << bits) // buckets for b in range(1, buckets)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, dtype=U)).tolist(), len(keys)]
    out = np.zeros(len(keys), bool)
    for r in replies or ():
        if r["level"] == level:
            i, j = cuts[r["bucket"]], cuts[r["bucket"] + 1]
            out[i:j] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=j - i)
    return out


def in_several_documents(lists: list[np.ndarray], notes: list[bytes]) -> np.ndarray:
    """Judge: keys of more than one run, or noted as in several documents of one run."""
    keys = np.concatenate(lists)
    found = np.concatenate([np.unpackbits(np.frombuffer(n, np.uint8), count=len(k)).astype(bool)
                            for k, n in zip(lists, notes)])
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def starts_earlier(lists: list[np.ndarray], notes: list[bytes]) -> np.ndarray:
    """Judge: keys that a document of another run has with a smaller id than this run's least."""
    keys = np.concatenate(lists)
    least = np.concatenate([unpack_ids(n) for n in notes])
    order = np.lexsort((least, keys))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    winner = least[order[fresh]][np.cumsum(fresh) - 1]
    found = np.zeros(len(keys), bool)
    found[order] = winner < least[order]
    return found


def pack_ids(ids: np.ndarray) -> bytes:
    return np.ascontiguousarray(ids.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def distinct_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the first id of each, and whether it has several; ids must rise."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], ids[first], ids[first] != ids[last.astype(int)] if len(first) else np.zeros(0, bool)
