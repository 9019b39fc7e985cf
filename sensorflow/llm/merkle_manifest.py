"""Merkle manifest of a dataset: one hash per row, one per source and one for the whole.

Every source has a tree: its rows in order are the leaves, and every three
consecutive nodes of a level become one node of the next, until one is left. The
sources' top nodes are in turn the leaves of the tree of the whole dataset.

``write_manifest`` stores one level in ``STRIDE`` only. A stored row holds an aligned
subtree: up to 3 ** STRIDE neighbouring nodes, from which the levels in between
follow. ``proofs`` goes from the top down, recomputes those levels one subtree at a
time, gives every node below its siblings and drops the levels again. So the
manifest takes little more room than the leaves, no row holds more than a subtree,
and a source may have any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import broadcast_if_small, checkpointed

#: Nodes that become one node of the next level.
ARITY = 3
#: Levels between two stored ones.
STRIDE = 5
#: The tree that has the sources' top nodes as leaves.
WHOLE = "whole"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: ``-`` for each null, else the value's bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a row in its ``tree`` from 0, and ``size``, the tree's number of rows.

    The rows are sorted by range over all tasks, so a large tree spans many of them.
    """
    ranged = checkpointed(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    shifts = parts.select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(broadcast_if_small(shifts), ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def next_level(nodes: Column) -> Column:
    """The digests of every three consecutive nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda k: digest(F.array_join(F.slice(nodes, k * ARITY + 1, ARITY), "")))


def levels_of(members: Column, steps: Column) -> Column:
    """The levels of a subtree over ``members``: theirs and ``steps`` more."""
    return F.aggregate(F.array_repeat(F.lit(0), steps), F.array(members["node"]),
                       lambda levels, _: F.concat(levels, F.array(next_level(F.element_at(levels, -1)))))


def siblings(levels: Column, place: Column, steps: Column) -> Column:
    """For the member at ``place``, what stands before and after its ancestor in each run, from the leaf up."""
    def beside(k: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(ARITY), k)).cast("int")
        first = at - at % ARITY
        level = F.get(levels, k)
        return F.struct(F.array_join(F.slice(level, first + 1, at % ARITY), "").alias("before"),
                        F.array_join(F.slice(level, at + 2, ARITY - 1 - at % ARITY), "").alias("after"))

    return F.transform(F.filter(F.sequence(F.lit(0), F.lit(STRIDE)), lambda k: k < steps), beside)


def write_trees(leaves: DataFrame, folder: str) -> DataFrame:
    """Store the trees over ``leaves`` (``tree, at, size, node, item``) in ``folder``; returns ``tree, node``, the top nodes."""
    spark = leaves.sparkSession
    nodes, level, most = leaves, 0, leaves.agg(F.max("size")).first()[0] or 0
    while True:
        # A tree of n leaves has as many levels above them as n - 1 has digits to the base 3.
        height = F.when(F.col("size") > 1, F.length(F.conv(F.col("size") - 1, 10, ARITY))).otherwise(0)
        grouped = nodes.groupBy("tree", F.floor(F.col("at") / ARITY**STRIDE).alias("at")).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct((F.col("at") % ARITY**STRIDE).cast("int").alias("place"), "node", "item"))).alias("members"))
        grouped.withColumn("steps", F.greatest(F.lit(0), F.least(F.lit(STRIDE), height - level)).cast("int")).write.parquet(f"{folder}/level={level}")
        stored = spark.read.parquet(f"{folder}/level={level}")
        top = F.element_at(F.element_at(levels_of(F.col("members"), F.col("steps")), -1), 1)
        nodes = stored.select("tree", "at", "size", top.alias("node"), F.lit(None).cast("string").alias("item"))
        level += STRIDE
        if ARITY**level >= most:
            spark.range(1).select(F.lit(level).alias("levels")).write.parquet(f"{folder}/height")
            return nodes.select("tree", "node")


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the manifest of ``leaves`` (``doc_id, source, leaf`` and narrow columns to keep) to a new ``folder``.

    Rows of a source are ordered by doc_id, null first; rows that repeat a doc_id by
    their leaf. Sources are ordered by their UTF-8 bytes; rows without source form
    the first tree. An empty table gives a manifest without rows.
    """
    spark = leaves.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    keyed = checkpointed(leaves.select(tree.alias("tree"), F.col("doc_id").alias("first"), F.col("leaf").alias("node"), F.struct(*leaves.columns).alias("item")))
    tops = write_trees(placed(keyed, ["first", "node"]), f"{folder}/sources")
    sources = tops.select(F.lit(WHOLE).alias("tree"), F.col("tree").alias("item"), "node")
    root = write_trees(placed(sources, ["item"]), f"{folder}/{WHOLE}")
    root.select(F.col("node").alias("root")).write.parquet(f"{folder}/root")


def paths(spark: SparkSession, folder: str, above: DataFrame) -> DataFrame:
    """All leaves of the trees in ``folder``: ``tree, item, path`` and the other columns of ``above``.

    ``above`` has the ``tree, path`` from each top node on; ``path`` then leads from the leaf.
    """
    height = spark.read.parquet(f"{folder}/height").first()["levels"]
    kept = [c for c in above.columns if c not in ("tree", "path")]
    found = above.withColumn("at", F.lit(0).cast("long"))
    for level in range(height - STRIDE, -1, -STRIDE):
        # A generated column is computed once for each subtree, a projected one would be for each member.
        levels = F.explode(F.array(levels_of(F.col("members"), F.col("steps"))))
        stored = spark.read.parquet(f"{folder}/level={level}").select("*", levels.alias("levels"))
        own = F.transform("members", lambda m: F.struct(
            m["place"].alias("place"), m["item"].alias("item"), siblings(F.col("levels"), m["place"], F.col("steps")).alias("path")))
        members = stored.select("tree", "at", own.alias("members")).join(broadcast_if_small(found, 20_000), ["tree", "at"])
        found = members.select("tree", "at", "path", *kept, F.explode("members").alias("m")).select(
            "tree", (F.col("at") * ARITY**STRIDE + F.col("m.place")).alias("at"), F.col("m.item").alias("item"), F.concat("m.path", "path").alias("path"), *kept)
        if level:
            found = checkpointed(found.drop("item"))
    return found.drop("at")


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the manifest in ``folder`` with their ``subroot``, ``root`` and ``path``.

    ``path`` has one entry for each level from the leaf to the root: the joined
    digests of the siblings ``before`` and ``after`` the node on the way.
    """
    root = spark.read.parquet(f"{folder}/root").select(F.lit(WHOLE).alias("tree"), F.array().cast(PATH).alias("path"), "root")
    subroots = spark.read.parquet(f"{folder}/{WHOLE}/level=0").select(F.explode("members").alias("m")).select(F.col("m.item").alias("tree"), F.col("m.node").alias("subroot"))
    sources = paths(spark, f"{folder}/{WHOLE}", root).select(F.col("item").alias("tree"), "path", "root").join(broadcast_if_small(subroots), "tree")
    return paths(spark, f"{folder}/sources", checkpointed(sources)).select("item.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(path, leaf, lambda node, run: digest(F.concat(run["before"], node, run["after"])))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))
