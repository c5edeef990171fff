"""Cut byte strings that an earlier document holds, with a distributed suffix sort.

Sorting a suffix for every byte would move fifty times the corpus.  Instead
anchors are chosen by content, so that equal strings of the wanted length hold
the same anchor, and only suffixes at anchors that several documents share are
sorted.  Every run sorts its suffixes, sends them front-coded (each without the
prefix it shares with the one before), and a loser tree merges the runs without
comparing a known common prefix again.  The common prefixes of neighbours in
the merged order tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.runs import (KEYED, by_bucket, distinct_keys, doc_ids, in_several_documents, key_buckets, pack_runs,
                              pack_table, replied, reply_bits, unpack_table, with_replies)
from bidlake.llm.storage import written
from bidlake.llm.textarrays import BASE, U, Texts, mix, slices, texts_of, window_hashes
from bidlake.session import table_path


def sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """`best` (np.minimum or np.maximum) of every `width` neighbouring values."""
    have, out = 1, values
    while 2 * have <= width:
        out, have = best(out[:-have], out[have:]), 2 * have
    return best(out[:len(values) - width + 1], out[width - have:width - have + len(values) - width + 1])


def anchors(texts: Texts, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose `seed`-byte string hashes least in some `length`-byte string, and the hashes.

    The choice depends only on the bytes of that string.
    """
    places, keys, at = [], [], 0
    reach = length - seed + 1
    for _, part in slices(texts):
        n = len(part.data)
        if n >= length:
            hashes = window_hashes(part.data.astype(U) + U(1), slice(0, n - seed + 1), seed)
            least = sliding(np.minimum, hashes, reach)
            end = np.repeat(part.offsets[1:], np.diff(part.offsets))[:len(least)]
            least[np.arange(len(least)) + length > end] = 0  # strings that would cross into the next text
            edge = np.zeros(reach - 1, U)
            chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), reach) == hashes)
            places.append(chosen + at)
            keys.append(hashes[chosen])
        at += n
    return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, U), *keys])


def merge_front_coded(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of (strings, common prefix with the string before) by a loser tree.

    Returns the order, as positions in the concatenated runs, and the common
    prefix of each string with the one before it in that order.  Every waiting
    string knows its common prefix with the last one put out: a longer one wins
    without looking at the strings, and equal ones are compared only behind it.
    """
    count = len(runs)
    size = 1 << max(count - 1, 0).bit_length()
    base = np.cumsum([0, *(len(s) for s, _ in runs)]).tolist()
    at = [0] * size
    now = [runs[i][0][0] if i < count and runs[i][0] else b"" for i in range(size)]
    known = [0 if i < count and runs[i][0] else -1 for i in range(size)]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser learns its common prefix with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        one, two, behind = now[a], now[b], known[a]
        short = min(len(one), len(two))
        differ = int.from_bytes(one[behind:short]) ^ int.from_bytes(two[behind:short])
        shared = short - (differ.bit_length() + 7) // 8
        if one <= two:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    losers = [0] * size
    players = list(range(size))
    node = size
    while len(players) > 1:
        winners = []
        node //= 2
        for i in range(0, len(players), 2):
            win, losers[node + i // 2] = play(players[i], players[i + 1])
            winners.append(win)
        players = winners
    win, order, prefixes = players[0], [], []
    for _ in range(base[-1]):
        order.append(base[win] + at[win])
        prefixes.append(known[win])
        at[win] += 1
        strings, shared = runs[win]
        if at[win] < len(strings):
            now[win], known[win] = strings[at[win]], shared[at[win]]
        else:
            known[win] = -1
        node = (win + size) // 2
        while node:
            other = losers[node]
            if known[other] > known[win]:
                losers[node], win = win, other
            elif known[other] == known[win] >= 0:
                win, losers[node] = play(win, other)
            node //= 2
    return order, prefixes


def shared_strings(prefixes: np.ndarray, right: np.ndarray, left: np.ndarray, before: np.ndarray, ids: np.ndarray,
                   length: int, seed: int) -> np.ndarray:
    """Which strings around each anchor an earlier document has, as bits.

    Suffixes come in sorted order with their common prefixes and sizes `right`;
    `before` has the bytes left of the anchor, nearest first, and `left` their
    number.  Bit j stands for the string that starts j bytes before the anchor.
    """
    found = np.zeros(len(ids), U)
    near = np.zeros(len(ids), bool)
    near[1:] = prefixes[1:] >= seed
    near[:-1] |= near[1:]
    rows = np.flatnonzero(near)
    reversed_left = np.zeros(len(rows), U)
    for j in range(length - seed + 1):
        if j:
            reversed_left = reversed_left * U(BASE) + before[rows, j - 1].astype(U) + U(1)
        group = np.cumsum(prefixes < length - j)[rows]
        fits = np.flatnonzero((left[rows] >= j) & (right[rows] >= length - j))
        key = mix(reversed_left[fits] ^ mix(group[fits].astype(U), 3))
        own = ids[rows[fits]]
        order = np.lexsort((own, key))
        fresh = np.ones(len(order), bool)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        if len(order):
            least = own[order[fresh]][np.cumsum(fresh) - 1]
            found[rows[fits[order[least < own[order]]]]] |= U(1 << j)
    return found


class Suffixes:
    """Anchored suffixes of one run, sorted, with equal surroundings listed once."""

    def __init__(self, table: pa.Table, length: int, seed: int, bits: int, buckets: int):
        self.texts, self.ids = texts_of(table["text"]), doc_ids(table)
        self.length, self.seed, self.bits, self.buckets = length, seed, bits, buckets
        self.place, self.key = anchors(self.texts, length, seed)
        self.row = np.searchsorted(self.texts.offsets, self.place, side="right") - 1

    def short_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return distinct_keys(self.key >> U(64 - self.bits), self.ids[self.row])

    def keep_shared(self, replies: list[dict] | None) -> None:
        """Drop anchors that one document alone has."""
        known, _, _ = self.short_keys()
        bit = replied(replies, 0, known, self.bits, self.buckets)
        keep = bit[np.searchsorted(known, self.key >> U(64 - self.bits))]
        self.place, self.key, self.row = self.place[keep], self.key[keep], self.row[keep]

    def sort(self) -> None:
        """Order by bucket and suffix; `entry` numbers distinct surroundings, `first` finds one of each."""
        reach, n = self.length - self.seed, len(self.place)
        low, high = self.texts.offsets[self.row], self.texts.offsets[self.row + 1]
        self.right = np.minimum(high - self.place, self.length)
        self.left = np.minimum(self.place - low, reach)
        data = np.concatenate([np.zeros(reach, np.uint8), self.texts.data, np.zeros(self.length, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(data, reach + self.length)[self.place]
        code = np.zeros((n, self.length + reach + 2), np.uint8)
        code[:, :self.length] = around[:, reach:] * (np.arange(self.length) < self.right[:, None])
        code[:, self.length] = self.right
        code[:, self.length + 1:-1] = around[:, reach - 1::-1] * (np.arange(reach) < self.left[:, None])
        code[:, -1] = self.left + 1
        self.bucket = ((self.key >> U(32)) * U(self.buckets) >> U(32)).astype(np.int64)
        text = code.view(f"S{code.shape[1]}").ravel()
        # rows come in doc_id order and both sorts are stable, so the first of equals has the least id
        order = np.argsort(text, kind="stable")
        order = order[np.argsort(self.bucket[order], kind="stable")]
        fresh = np.ones(n, bool)
        fresh[1:] = (text[order[1:]] != text[order[:-1]]) | (self.bucket[order[1:]] != self.bucket[order[:-1]])
        self.order, self.entry, self.first = order, np.cumsum(fresh) - 1, order[fresh]
        self.code = code

    def front_coded(self) -> Iterator[tuple[int, pa.Table]]:
        """The distinct suffixes for each bucket, without the prefix shared with the one before."""
        length = self.length
        bucket = self.bucket[self.first]
        for b in np.unique(bucket):
            pick = self.first[np.searchsorted(bucket, b):np.searchsorted(bucket, b, side="right")]
            code, right, left = self.code[pick], self.right[pick], self.left[pick]
            shared = np.zeros(len(pick), np.int64)
            differ = code[1:, :length] != code[:-1, :length]
            shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
            shared[1:] = np.minimum(shared[1:], np.minimum(right[1:], right[:-1]))
            column = np.arange(length)
            tails = code[:, :length][(column >= shared[:, None]) & (column < right[:, None])]
            before = code[:, length + 1:-1]
            before = before[np.arange(before.shape[1]) < left[:, None]]
            yield int(b), pa.table({
                "shared": [shared.astype(np.uint8)], "right": [right.astype(np.uint8)], "left": [left.astype(np.uint8)],
                "tails": [tails], "before": [before], "ids": [self.ids[self.row[pick]]]})

    def removed(self, answers: list[dict] | None) -> np.ndarray:
        """Whether each byte lies in a string that an earlier document has."""
        bucket = self.bucket[self.first]
        found = np.zeros(len(self.first), U)
        for a in answers or ():
            if a["level"] == 1:
                found[np.searchsorted(bucket, a["bucket"]):np.searchsorted(bucket, a["bucket"], side="right")] = \
                    np.frombuffer(a["bits"], "<u8")
        ids = self.ids[self.row[self.order]]
        found = np.where(ids > self.ids[self.row[self.first]][self.entry], ~U(0), found[self.entry])
        step = np.zeros(len(self.texts.data) + 1, np.int32)
        place, left, right = (x[self.order] for x in (self.place, self.left, self.right))
        for j in range(self.length - self.seed + 1):
            start = place[((found >> U(j)) & U(1)).astype(bool) & (left >= j) & (right >= self.length - j)] - j
            # places are distinct, so are these starts
            step[start] += 1
            step[start + self.length] -= 1
        return np.cumsum(step[:-1], dtype=np.int32) > 0


def merge_bucket(table: pa.Table, length: int, seed: int) -> list[bytes]:
    """Merge the sorted suffixes that all runs sent and answer each run in its own order."""
    runs, parts = [], []
    for body in table["keys"]:
        sent = unpack_table(body)
        part = {name: sent[name].combine_chunks().values.to_numpy() for name in sent.column_names}
        tails, strings, at, last = part["tails"].tobytes(), [], 0, b""
        for shared, right in zip(part["shared"].tolist(), part["right"].tolist()):
            last = last[:shared] + tails[at:at + right - shared]
            at += right - shared
            strings.append(last)
        runs.append((strings, part["shared"].tolist()))
        parts.append(part)
    order, prefixes = merge_front_coded(runs)
    right, left, ids, flat = (np.concatenate([p[k] for p in parts]) for k in ("right", "left", "ids", "before"))
    before = np.zeros((len(left), length - seed), np.uint8)
    before[np.arange(length - seed) < left[:, None]] = flat
    found = np.zeros(len(ids), U)
    order = np.array(order, np.int64)
    found[order] = shared_strings(np.array(prefixes, np.int64), right[order], left[order], before[order], ids[order],
                                  length, seed)
    return [f.astype("<u8").tobytes() for f in np.split(found, np.cumsum([len(s) for s, _ in runs])[:-1])]


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, length: int = 50) -> DataFrame:
    """Find every byte covered by a `length`-byte string that a smaller doc_id also has.

    Texts are UTF-8 bytes, null as empty; strings never cross texts and are
    judged on the input.  Returns doc_id, n_bytes, spans (start and stop of each
    removed stretch) and kept (the other bytes, joined), one row per row.

    Rows with one doc_id, and strings that repeat within a document only, remove
    nothing from each other.  A null doc_id counts as later than all others.
    Other columns are ignored; no rows give no rows.  `length` is 16 to 100.
    """
    seed = max(length // 2 - 1, 8, length - 60)
    runs = pack_runs(spark, docs.select("doc_id", "text"))
    total = runs.agg(F.sum("n_bytes")).first()[0] or 0
    buckets, bits = key_buckets(total), min(62, max(1, total).bit_length() + 6)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table, Suffixes, list[dict] | None]]:
        for batch in batches:
            for run, body, replies in zip(*(batch[c] for c in ("run", "body", "replies"))):
                table = unpack_table(body)
                yield run.as_py(), table, Suffixes(table, length, seed, bits, buckets), replies.as_py()

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _, suffixes, _ in packed(batches):
            keys, _, several = suffixes.short_keys()
            yield by_bucket(run, keys, bits, buckets, lambda p: np.packbits(several[p]).tobytes())

    def send_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _, suffixes, replies in packed(batches):
            suffixes.keep_shared(replies)
            suffixes.sort()
            for bucket, table in suffixes.front_coded():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([run], pa.int64()), pa.array([pack_table(table)]),
                     pa.array([b""])], ["bucket", "run", "keys", "notes"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"run": table["run"], "level": pa.array([1] * len(table), pa.int32()),
                         "bucket": table["bucket"], "bits": pa.array(merge_bucket(table, length, seed), pa.binary())})

    shared = written(spark, reply_bits(with_replies(runs, []).mapInArrow(send_keys, KEYED), in_several_documents, 0),
                     "replies")
    answers = written(spark, with_replies(runs, [shared]).mapInArrow(send_suffixes, KEYED).groupBy("bucket")
                      .applyInArrow(merge, "run long, level int, bucket int, bits binary"), "answers")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, suffixes, replies in packed(batches):
            suffixes.keep_shared(replies)
            suffixes.sort()
            gone, offsets = suffixes.removed(replies), suffixes.texts.offsets
            edges = np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))
            inner = offsets[1:-1]
            inner = np.unique(inner[(inner > 0) & (inner < len(gone))])
            inner = inner[gone[inner] & gone[inner - 1]]  # a removed stretch ends with its text
            start = np.sort(np.concatenate([np.flatnonzero(edges == 1), inner]))
            stop = np.sort(np.concatenate([np.flatnonzero(edges == -1), inner]))
            first = np.searchsorted(start, offsets)
            low = np.repeat(offsets[:-1], np.diff(first))
            spans = pa.StructArray.from_arrays([pa.array(start - low, pa.int64()), pa.array(stop - low, pa.int64())],
                                               ["start", "stop"])
            kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            left = pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(kept.astype(np.int32)),
                                                                   pa.py_buffer(suffixes.texts.data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans), left],
                ["doc_id", "n_bytes", "spans", "kept"])

    return with_replies(runs, [shared, answers]).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after cutting repeated 50-byte strings.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    cut = cut_repeated_strings(spark, spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
