"""The Merkle tree against one built step by step."""

import hashlib

import pytest
from pyspark.sql import functions as F

from bidlake.llm.manifest import folded, proof_digest, record_digest, with_proofs


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes, arity):
    """The top of a tree, and each leaf's siblings as (before, after) by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, a in zip(paths, at):
            run = a // arity * arity
            path.append(("".join(nodes[run:a]), "".join(nodes[a + 1:run + arity])))
        nodes = [H(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
        at = [a // arity for a in at]
    return nodes[0], paths


def expected(rows, arity):
    groups = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, H(field(doc_id), field(text)), doc_id))
    groups = [sorted(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [tree([leaf[2] for leaf in leaves], arity) for leaves in groups]
    root, above = tree([top for top, _ in trees], arity)
    return sorted(((leaf[3], leaf[2], top, root, H(*(b + a for b, a in path + up)))
                   for leaves, (top, paths), up in zip(groups, trees, above) for leaf, path in zip(leaves, paths)), key=str)


ODD = [(1, "a", "en"), (1, "a", "en"), (1, "b", "en"), (None, "c", "en"), (2, None, None), (3, "", None), (4, "é\n:", ""),
       (5, "x", "de"), *((i, f"t{i}", "fr") for i in range(20, 43))]


@pytest.mark.parametrize("arity", [2, 3])
def test_trees_equal_those_built_step_by_step(spark, arity):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string").repartition(5)
    leaves = docs.withColumn("leaf", record_digest("doc_id", "text")).withColumn("root", F.lit("old"))
    found = with_proofs(spark, leaves, "lang", "doc_id", arity).cache()
    rows = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path"))).collect()
    assert sorted((tuple(r) for r in rows), key=str) == expected(ODD, arity)
    assert found.filter(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert found.filter(folded(F.lit(H("other")), F.col("path")) == F.col("root")).count() == 0


def test_one_leaf_is_its_own_root_and_none_give_none(spark):
    one = spark.createDataFrame([(1, "en", H("x"))], "doc_id long, lang string, leaf string")
    row = with_proofs(spark, one, "lang", "doc_id").first()
    assert (row.leaf, row.subroot, row.root, row.path) == (H("x"), H("x"), H("x"), "")
    assert with_proofs(spark, one.limit(0), "lang", "doc_id").count() == 0
