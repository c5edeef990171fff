"""Cut word passages that an earlier document holds, by level-wise doubling.

Short windows are tested first.  Only where two neighbouring windows of one
length repeat can the window over both repeat, so only those are extended to
twice the length and tested again, up to the length asked for or until none is
left.  Longer repeats are unions of such windows and need no further level.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlake.llm.runs import (KEYED, by_bucket, distinct_keys, doc_ids, in_several_documents, key_buckets, pack_ids,
                              pack_runs, replied, reply_bits, starts_earlier, unpack_table, with_replies)
from bidlake.llm.storage import written
from bidlake.llm.textarrays import U, Texts, Words, texts_of, window_hashes, words_in_slices
from bidlake.session import table_path


def doubling_widths(width: int, shortest: int = 7) -> list[int]:
    """Window lengths from about `shortest` to `width`, each at most twice the one before."""
    widths = [width]
    while widths[0] >= 2 * shortest - 1:
        widths.insert(0, math.ceil(widths[0] / 2))
    return widths


class Windows:
    """The windows of one run that survive level after level."""

    def __init__(self, table: pa.Table, widths: list[int], bits: int, buckets: int):
        self.texts = texts_of(table["text"])
        self.words: Words = words_in_slices(self.texts)
        self.row = np.repeat(np.arange(len(self.texts)), np.diff(self.words.first))
        self.ids = doc_ids(table)
        self.widths, self.bits, self.buckets = widths, bits, buckets
        self.alive = np.ones(len(self.row), bool)

    def level_bits(self, level: int) -> int:
        return 64 if level == len(self.widths) - 1 else self.bits

    def candidates(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of the windows of one length that may repeat."""
        start, _ = self.words.windows(self.widths[level])
        if level:
            last = start + self.widths[level] - self.widths[level - 1]
            start = start[self.alive[start] & self.alive[last]]
        keys = window_hashes(self.words.hashes, start, self.widths[level], seed=level)
        return start, keys >> U(64 - self.level_bits(level))

    def settle(self, level: int, replies: list[dict] | None) -> None:
        """Keep alive what repeated; after the last level, what an earlier document holds."""
        start, keys = self.candidates(level)
        ids = self.ids[self.row[start]]
        known, least, _ = distinct_keys(keys, ids)
        bit = replied(replies, level, known, self.level_bits(level), self.buckets)
        at = np.searchsorted(known, keys)
        repeats = bit[at]
        if level == len(self.widths) - 1:
            repeats |= ids > least[at]
        self.alive[:] = False
        self.alive[start[repeats]] = True

    def removed(self) -> np.ndarray:
        """Whether each word lies in a surviving window of the last length."""
        step = np.zeros(len(self.alive) + 1, np.int64)
        start = np.flatnonzero(self.alive)
        np.add.at(step, start, 1)
        np.add.at(step, start + self.widths[-1], -1)
        return np.cumsum(step[:-1]) > 0


def joined_words(texts: Texts, words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by single spaces."""
    start, end = words.start[keep], words.end[keep]
    count = np.concatenate([[0], np.cumsum(keep)])[words.first]
    # the byte after a word is white space of the same text, but for the last word
    space = np.ones(len(start), np.int64)
    space[count[1:][np.diff(count) > 0] - 1] = 0
    data = texts.data.copy()
    data[end[space > 0]] = 32
    step = np.zeros(len(data) + 1, np.int8)
    step[start] += 1
    step[end + space] -= 1
    out = data[np.cumsum(step[:-1], dtype=np.int8) > 0].tobytes()
    at = np.concatenate([[0], np.cumsum(end - start + space)])[count].tolist()
    return [out[i:j] for i, j in zip(at, at[1:])]


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word that lies in `width` words which a smaller doc_id also has in a row.

    Words are compared as written.  Windows are judged on the input, so all but
    the first document lose a shared passage.  Returns the columns of `docs`,
    with n_words, n_removed and kept_sha256 (of the kept words joined by one
    space) added or replaced; `text` becomes the joined kept words where
    something was removed and stays as it was elsewhere.

    Null texts have no words and stay null.  Rows with one doc_id, and windows
    that repeat within a document only, remove nothing from each other.  A null
    doc_id counts as later than all others.  No rows give no rows.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    runs = pack_runs(spark, docs)
    total = runs.agg(F.sum("n_bytes")).first()[0] or 0
    widths, buckets = doubling_widths(width), key_buckets(total)
    # false repeats of a short key only cost a test at the next level
    bits = min(62, max(1, total).bit_length() + 6)

    def keys_of(level: int):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run, body, replies in zip(*(batch[c] for c in ("run", "body", "replies"))):
                    windows = Windows(unpack_table(body), widths, bits, buckets)
                    for done in range(level):
                        windows.settle(done, replies.as_py())
                    start, keys = windows.candidates(level)
                    keys, least, several = distinct_keys(keys, windows.ids[windows.row[start]])
                    last = level == len(widths) - 1
                    yield by_bucket(run.as_py(), keys, windows.level_bits(level), buckets,
                                    lambda p: pack_ids(least[p]) if last else np.packbits(several[p]).tobytes())
        return send

    replies: list[DataFrame] = []
    for level in range(len(widths)):
        keyed = with_replies(runs, replies).mapInArrow(keys_of(level), KEYED)
        judge = starts_earlier if level == len(widths) - 1 else in_several_documents
        replies.append(written(spark, reply_bits(keyed, judge, level), "replies"))

    added = StructType.fromDDL("n_words long, n_removed long, kept_sha256 string")
    schema = StructType([*docs.schema, *added])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, answers in zip(batch["body"], batch["replies"]):
                table = unpack_table(body)
                windows = Windows(table, widths, bits, buckets)
                for level in range(len(widths)):
                    windows.settle(level, answers.as_py())
                gone = windows.removed()
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[windows.words.first])
                kept = joined_words(windows.texts, windows.words, ~gone)
                text = pa.array(kept, pa.binary()).cast(pa.string())
                text = pc.if_else(pa.array(removed > 0), text, table["text"].combine_chunks().cast(pa.string()))
                table = table.set_column(table.schema.get_field_index("text"), "text", text)
                for name, column in (("n_words", pa.array(np.diff(windows.words.first), pa.int64())),
                                     ("n_removed", pa.array(removed, pa.int64())),
                                     ("kept_sha256", pa.array([hashlib.sha256(k).hexdigest() for k in kept]))):
                    table = table.append_column(name, column)
                yield from table.to_batches()

    return with_replies(runs, replies).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after cutting repeated 13-word passages.

    Columns: doc_id, n_words, n_removed, kept_sha256.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return cut_repeated_passages(spark, docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
