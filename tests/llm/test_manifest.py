"""Merkle manifests of small made-up tables, against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import merkle_manifest as mm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k : k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def way(levels, at):
    found = []
    for level in levels[:-1]:
        first = at - at % 3
        found.append(("".join(level[first:at]), "".join(level[at + 1 : first + 3])))
        at //= 3
    return found


def expected(rows):
    """``(source, doc_id, leaf): (subroot, root, path)`` for leaves (doc_id, source, leaf)."""
    sources = {}
    for doc_id, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        sources.setdefault(source, []).append((doc_id, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in sources[s]]) for s in names]
    whole = tree([t[-1][0] for t in trees])
    return {(s, *sources[s][k]): (t[-1][0], whole[-1][0], way(t, k) + way(whole, i))
            for i, (s, t) in enumerate(zip(names, trees)) for k in range(len(t[0]))}


def test_proofs_equal_plain_trees(spark, tmp_path):
    rows = [(i, "big", sha(str(i))) for i in range(800)]
    rows += [(1000 + i, f"s{i % 11}", sha(f"s{i}")) for i in range(45)]
    rows += [(5, None, sha("a")), (None, "s1", sha("b")), (7, "", sha("c")), (7, "", sha("c2")), (8, "é", sha("d")), (9, "\U0001f600", sha("e")), (10, "￿", sha("f"))]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("tree", F.lit("extra column")).repartition(7)
    mm.write_manifest(leaves, str(tmp_path / "m"))
    found = mm.proofs(spark, str(tmp_path / "m")).withColumn("folded", mm.folded(F.col("leaf"), F.col("path"))).collect()
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root and r.tree == "extra column" for r in found)


@pytest.mark.parametrize("n", [1, 3, 243, 244])
def test_sizes_at_the_edges_of_subtrees(spark, tmp_path, n):
    rows = [(i, "s", sha(str(i))) for i in range(n)]
    mm.write_manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string"), str(tmp_path / "m"))
    found = mm.proofs(spark, str(tmp_path / "m")).collect()
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == expected(rows)


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    mm.write_manifest(spark.createDataFrame([], "doc_id long, source string, leaf string"), str(tmp_path / "m"))
    assert mm.proofs(spark, str(tmp_path / "m")).count() == 0


def test_a_changed_row_breaks_its_proof_only(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"s{i % 2}", f"line {i}\nend") for i in range(20)], "doc_id long, source string, text string")
    leaf = mm.row_digest(F.col("doc_id"), F.col("text"))
    mm.write_manifest(rows.select("doc_id", "source", leaf.alias("leaf")), str(tmp_path / "m"))
    changed = F.when(F.col("doc_id") == 3, sha("other")).otherwise(F.col("leaf"))
    found = mm.proofs(spark, str(tmp_path / "m")).withColumn("holds", mm.folded(changed, F.col("path")) == F.col("root")).collect()
    assert [r.doc_id for r in found if not r.holds] == [3]


def test_row_digest_tells_nulls_and_joined_values_apart(spark):
    row = spark.createDataFrame([("é", None, "1:a")], "a string, b string, c string").select(
        mm.row_digest(*map(F.col, "abc")).alias("d")).first()
    assert row.d == sha("2:é-3:1:a")
