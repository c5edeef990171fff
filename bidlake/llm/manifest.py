"""A Merkle tree over a dataset, so that one root digest vouches for every record.

Records are leaves of one tree per group (say, per language); the groups' own
digests are leaves of a tree above them.  Each level of a tree is one equijoin of
its nodes with their computed siblings, and the nodes in the first slot of each
run emit the parents.  All trees grow at once, so the number of joins is the depth
of the largest, and no task holds a whole level or group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.storage import written

def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(*fields: str | Column) -> Column:
    """Digest of a record: each field as its byte count, a colon and its text, or `-` if null.

    The counts keep two records apart whose texts joined together are the same.
    """
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path (see `with_proofs`)."""
    steps = F.filter(F.split(path, ","), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda below, step: digest(F.replace(step, F.lit("*"), below)))


def placed(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with `_slot`, their place in `_tree` from 0, and `_nodes`, the size of that tree.

    Rows are range-partitioned and sorted, so a large tree is spread over many
    tasks.  What earlier partitions hold of a tree comes from a table with one row
    per tree and partition.
    """
    by = [F.col("_tree"), *(F.col(c).asc_nulls_first() for c in order)]
    rows = written(spark, leaves.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_at", 33)
    earlier = Window.partitionBy("_tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("_tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
             .select("_tree", "_part", F.sum("_rows").over(Window.partitionBy("_tree")).alias("_nodes"),
                     (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (rows.withColumn("_part", part).join(parts, ["_tree", "_part"])
            .withColumn("_slot", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests `before` and `after` them in their run of `arity` slots."""
    place = F.col("_slot") % arity
    others = nodes.select(F.col("_tree").alias("_t"), F.col("_slot").alias("_s"), F.col("_digest").alias("_d"))
    found = []
    for step in range(1, arity):
        sibling = F.col("_slot").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("_slot") - place + (place + step) % arity
        name = f"_sibling{step}"
        nodes = (nodes.join(others.withColumnRenamed("_d", name), (F.col("_tree") == F.col("_t")) & (sibling == F.col("_s")), "left")
                 .drop("_t", "_s"))
        found.append(name)
    # the sibling `step` slots on stands after the node unless the count went round to the first slot
    wraps = [place + step >= arity for step in range(1, arity)]
    before = [F.when(w, F.coalesce(name, F.lit(""))).otherwise("") for w, name in zip(wraps, found)]
    after = [F.when(~w, F.coalesce(name, F.lit(""))).otherwise("") for w, name in zip(wraps, found)]
    return nodes.withColumn("_step", F.concat(*before, F.lit("*"), *after)).drop(*found)


def grown(spark: SparkSession, leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The levels of all trees from the leaves up, each node with `_step`: its siblings, and `*` for itself.

    `leaves` has _tree, _slot, _nodes and _digest; its other columns stay in the first level.
    """
    nodes, levels = leaves, []
    largest = leaves.agg(F.max("_nodes")).first()[0] or 1
    while largest:
        levels.append(written(spark, with_siblings(nodes, arity), "tree-level"))
        nodes = (levels[-1].filter((F.col("_nodes") > 1) & (F.col("_slot") % arity == 0))
                 .select("_tree", F.floor(F.col("_slot") / arity).alias("_slot"), F.ceil(F.col("_nodes") / arity).alias("_nodes"),
                         digest(F.replace("_step", F.lit("*"), "_digest")).alias("_digest")))
        largest = -(-largest // arity) if largest > 1 else 0
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree: _tree, _digest."""
    return reduce(DataFrame.unionByName, [level.filter("_nodes = 1").select("_tree", "_digest") for level in levels])


def with_paths(levels: list[DataFrame], ends: DataFrame, arity: int) -> DataFrame:
    """The first level with `path`, and with what `ends` (_tree, path, ...) says of each tree.

    Every node hands its own path down to the nodes below it, so each leaf is joined
    once, with its parent.
    """
    given = [c for c in ends.columns if c != "_tree"]
    nodes = None
    for i, level in enumerate(reversed(levels)):
        kept = level.columns if i == len(levels) - 1 else ["_tree", "_slot"]
        here = level.filter("_nodes = 1").join(ends, "_tree").select(*kept, *given)
        if nodes is not None:
            above = nodes.withColumnsRenamed({"_slot": "_parent", "path": "_rest"})
            below = level.filter("_nodes > 1").withColumn("_parent", F.floor(F.col("_slot") / arity))
            here = here.unionByName(below.join(above, ["_tree", "_parent"])
                                    .withColumn("path", F.concat_ws(",", "_step", F.when(F.col("_rest") != "", F.col("_rest"))))
                                    .select(*kept, *given))
        nodes = here
    return nodes


def with_proofs(spark: SparkSession, leaves: DataFrame, group: str, order: str, arity: int = 2) -> DataFrame:
    """Build the trees over `leaves` and give each leaf its proof.

    `leaves` has a column `leaf` (see `record_digest`), `group` and `order`, and may
    have others, which pass through.  Within a group, leaves ascend by `order`, equal
    ones by `leaf`.  Every `arity` nodes in a row become the digest of their digests
    joined together, a last run of fewer too, until one node is left: the group's
    subroot.  Subroots in the order of their groups, null first, give the root in the
    same way.  Adds `subroot`, `root` and `path`, which has for every level up to the root
    the digests of one run, with `*` for the leaf's own branch: `folded(leaf, path)` is the root.
    Null keys are values like others, repeated rows are leaves of their own, and no
    leaves give no rows.  Columns of the three added names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("g"), F.col(group).cast("string")), F.lit(""))
    rows = placed(spark, leaves.withColumn("_tree", tree), [order, "leaf"]).withColumn("_digest", F.col("leaf"))
    levels = grown(spark, written(spark, rows, "placed-leaves"), arity)
    groups = placed(spark, tops(levels).select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest"), ["_group"])
    above = grown(spark, written(spark, groups, "placed-subroots"), arity)
    root = tops(above).select(F.col("_digest").alias("root"), "_tree", F.lit("").alias("path"))
    ends = with_paths(above, root, arity).select(F.col("_group").alias("_tree"), F.col("_digest").alias("subroot"), "root", "path")
    return with_paths(levels, written(spark, ends, "subroots"), arity).select(*leaves.columns, "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's level to the root."""
    return digest(F.translate(path, "*,", ""))
