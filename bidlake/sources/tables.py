"""Keyed tables on shared storage: upsert by batch directory, read latest.

A keyed table is a folder of Parquet batch directories (``batch_id=N``).
Writing a batch overwrites only its own directory, so replaying a batch is
idempotent.  Readers keep, per key, the row with the greatest ordering
tuple (by default the source record's arrival time and stream position),
and compaction writes that same result to a new folder.  Within a batch that
row is found as the batch is written: rows with one key are dealt to one task
anyway, and all but the latest are marked.  A table of one batch is thus read
without a shuffle.  The live stream
writes one batch per micro-batch; a whole-log rewrite (backfill) owns its
own batch id, so the two can share a table.  Daily documents are further
partitioned by ``event_date`` inside each batch, so a time-range read
opens only the dates it spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.documents import event_date, search_documents
from ..operators.keyed import latest_per_key
from ..session import shared_dir

POSITION_ORDER = ["arrival_ts", "partition", "offset"]
SLICES_PER_PARTITION = 8
#: True for a stored row that a later one of its batch replaces.
REPLACED = "_replaced"
SLICE = "_slice"
#: True for a stored event whose document that of a later event of its batch replaces.
DOCUMENT_REPLACED = "_document_replaced"
#: Up to so many outdated keys are sent to every task that reads a table.
BROADCAST_KEYS = 500_000
NOTHING_STORED = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure to read it is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_STORED:
            raise
        return None


def staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    For rows that several steps read: the work before them runs once, needs no
    executor memory and is not repeated when an executor is lost.
    """
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class KeyedTable:
    """A table of batch directories resolved to the latest row per key."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 order: Sequence[str] = tuple(POSITION_ORDER), cluster_by: Sequence[str] | None = None,
                 partition_by: Sequence[str] | None = None, find_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.cluster_by = list(cluster_by) if cluster_by else list(keys)
        self.partition_by = list(partition_by or [])
        # files get a Bloom filter on this column, so that a lookup skips those without the value
        self.find_by = find_by
        self.schema = None

    def _filtered(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.option(f"parquet.bloom.filter.enabled#{self.find_by}", "true") if self.find_by else writer

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={int(batch_id)}"

    def spread(self, rows: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
        """Deal rows over tasks the way they are stored, and mark those that a later one replaces."""
        return self.marked(self.dealt(rows), [SLICE] if self.partition_by else [], order).drop(SLICE)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Rows dealt over tasks the way they are stored.

        Hashing on all clustering columns (user and time, say) spreads one busy
        user's rows over every task.  With ``partition_by`` each value gets a
        few hash slices, numbered in the column ``SLICE``: a busy day is written by
        several tasks, and no task writes a file into every day.  The clustering
        columns are part of the key, so rows with one key meet in a task.
        """
        n = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        if self.partition_by:
            rows = rows.withColumn(SLICE, F.pmod(F.xxhash64(*self.cluster_by), F.lit(SLICES_PER_PARTITION)))
            return rows.repartition(n, *self.partition_by, SLICE)
        return rows.repartition(n, *self.cluster_by)

    def marked(self, rows: DataFrame, dealt_by: Sequence[str] = (), order: Sequence[str] | None = None) -> DataFrame:
        """``rows`` with the column ``REPLACED``.

        ``dealt_by`` names columns that depend on the key and by which the rows were
        dealt, so that Spark need not deal them again.  The rows are left in
        order of the key.
        """
        latest_first = [F.col(c).desc() for c in order or self.order if c in rows.columns]
        later = F.lag(F.lit(True)).over(Window.partitionBy(*dict.fromkeys([*self.keys, *dealt_by])).orderBy(*latest_first))
        return rows.withColumn(REPLACED, later.isNotNull())

    def write_batch(self, rows: DataFrame, batch_id: int, shuffle: bool = True, sort: bool = True) -> None:
        """Replace batch ``batch_id`` with ``rows`` (already one row per key or not).

        With ``partition_by`` (say ``event_date``) the batch is split into
        sub-folders, so readers filtering on it skip the others.  Rows that
        were spread before, or a small micro-batch, can skip the clustering
        shuffle (``shuffle=False``); each task writes its rows sorted by the
        clustering columns.  Rows that :meth:`marked` left in that order need no sort
        (``sort=False``), which is a large one once they hold their records.
        """
        if shuffle:
            rows = self.spread(rows)
        if sort:
            rows = rows.sortWithinPartitions(*dict.fromkeys([*self.partition_by, *self.cluster_by]))
        w = self._filtered(rows.write.mode("overwrite"))
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.batch_path(batch_id))

    def write_batches(self, rows: DataFrame, batch_col: str, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write many batches in one pass, one directory per ``batch_col`` value.

        ``derive`` adds columns row by row; it runs in the writing tasks, so what it
        adds is not shuffled.
        """
        out = rows.withColumnRenamed(batch_col, "batch_id")
        n = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        rows = derive(out.repartitionByRange(n, "batch_id", *self.cluster_by).sortWithinPartitions("batch_id", *self.cluster_by))
        self._filtered(rows.write.mode("overwrite").partitionBy("batch_id")).parquet(self.root)

    def stored(self) -> DataFrame:
        """Every stored row of every batch, with its ``batch_id``."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self.root)

    def rewritten(self, target: str, rows: DataFrame, in_order: bool = False) -> "KeyedTable":
        """A new version of this table in the new folder ``target``, holding ``rows``.

        ``rows`` are stored rows that were filtered or changed; each stays in its
        batch, so later batches go on replacing earlier ones.  This table is only
        read.  There may be no rows left.  Stored rows that were only filtered are still
        ``in_order``; if one folder holds them all, they are written as they lie.
        """
        out = KeyedTable(self.spark, target, self.keys, self.order, self.cluster_by, self.partition_by, self.find_by)
        folders = ["batch_id", *self.partition_by]
        batches = self._batches() if in_order and not self.partition_by else set()
        if len(batches) == 1:
            self._filtered(rows.drop("batch_id").write).parquet(out.batch_path(*batches))
        else:
            ordered = rows.sortWithinPartitions(*dict.fromkeys([*folders, *self.cluster_by]))
            self._filtered(ordered.write.partitionBy(*folders)).parquet(out.root)
        out.schema = rows.schema
        return out

    def read(self, order: Sequence[str] | None = None, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The table's current content: one row per key, ordering columns kept.

        ``only`` picks keys among the stored rows, before the current row of each is looked for.
        """
        rows = only(self.stored()) if only else self.stored()
        return self._current(rows, order)

    def read_whole(self) -> DataFrame:
        """As :meth:`read`, for a large table of many batches: its rows are not shuffled.

        A batch marks what it replaces itself, so few rows are outdated.  They are
        looked for by key alone, in a job of its own, and left out.
        """
        rows = self.stored()
        if REPLACED not in rows.columns or len(self._batches()) <= 1:
            return self.read()
        rows = rows.where(~F.coalesce(REPLACED, F.lit(False))).drop(REPLACED)
        row = [*self.keys, "batch_id"]
        later = F.lag(F.lit(True)).over(Window.partitionBy(*self.keys).orderBy(*(F.col(c).desc() for c in self.order)))
        narrow = rows.select(*dict.fromkeys([*row, *self.order])).withColumn("_later", later)
        outdated = staged(self.spark, narrow.where("_later").select(*(F.col(c).alias(f"_old_{c}") for c in row)), "outdated-keys")
        if outdated.count() > BROADCAST_KEYS:
            return self.read()
        same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in row]
        return rows.join(F.broadcast(outdated), same, "left_anti").select(*self.keys, *[c for c in rows.columns if c not in self.keys])

    def _batches(self) -> set[str]:
        return {re.search(r"/batch_id=([^/]+)/", f)[1] for f in self.stored().inputFiles()}

    def _current(self, rows: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
        if REPLACED in rows.columns:
            rows = rows.where(~F.coalesce(REPLACED, F.lit(False))).drop(REPLACED)
            if len(self._batches()) <= 1:
                return rows.select(*self.keys, *[c for c in rows.columns if c not in self.keys])
        return latest_per_key(rows, self.keys, list(order or self.order), drop_order=False)

    def compact(self, target: str, order: Sequence[str] | None = None) -> "KeyedTable":
        """Write the current content to ``target`` as a single batch."""
        out = KeyedTable(self.spark, target, self.keys, self.order, self.cluster_by, self.partition_by, self.find_by)
        rows = self.spread(self.stored().drop(REPLACED), order).where(~F.col(REPLACED))
        out.write_batch(rows.drop("batch_id"), 0, shuffle=False)
        return out

    def scan(self, t_from, t_to, ts_col: str = "ts") -> DataFrame:
        """Current rows with ``t_from <= ts <= t_to`` of a table partitioned by
        ``event_date``.

        The date predicate prunes partitions before any file is opened.  The
        time predicate applies to the current row of each key, so a row that a
        later one replaced never shows, wherever the range ends.
        """
        lo, hi = F.lit(t_from).cast("timestamp"), F.lit(t_to).cast("timestamp")
        rows = self.stored().where(F.col("event_date").between(F.to_date(lo), F.to_date(hi)))
        return self._current(rows).where(F.col(ts_col).between(lo, hi))


def write_events_with_documents(valid: DataFrame, dealt_by: Sequence[str], enrich: Callable[[DataFrame], DataFrame],
                                events: KeyedTable, documents: KeyedTable, batch_id: int) -> DataFrame:
    """Store enriched events and their daily documents as batch ``batch_id``; return the stored events.

    ``valid`` are events with their ``event_date``, dealt over tasks by ``dealt_by``: by date
    and bid id, which both keys hold.  So the current rows of both tables are known as the
    events are written, and the documents, made from these, are not shuffled.
    """
    rows = documents.marked(valid, dealt_by).withColumnRenamed(REPLACED, DOCUMENT_REPLACED)
    rows = events.marked(rows, ["event_date", *dealt_by])
    rows = enrich(rows.drop(*{"event_date", *dealt_by} - set(events.keys)))
    events.write_batch(rows, batch_id, shuffle=False, sort=False)

    stored = events.spark.read.schema(rows.schema).parquet(events.batch_path(batch_id))
    found = stored.drop(REPLACED).withColumnRenamed(DOCUMENT_REPLACED, REPLACED).withColumn("event_date", event_date())
    documents.write_batch(search_documents(found), batch_id, shuffle=False)
    return stored
