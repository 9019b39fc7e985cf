"""Groups of near-duplicate documents by SuperMinHash signatures.

A document's set holds its distinct five-word shingles. Documents whose sets
have a Jaccard similarity of at least the threshold are linked, and a group is
a connected component of the links.

1. One pass over the texts gives every document the digest of its set and a
   SuperMinHash signature cut into bands.
2. Documents with equal sets form a class; only one document of each class
   goes on, however many copies there are.
3. Classes that share a band are candidates. Within such a bucket a few
   classes are leaders, which are compared with all others. After two rounds of
   this, most buckets have merged into one group. In the others, the classes
   outside the largest group are compared with all that are not in their own
   group, so that no link is missed, while a group's own pairs cost nothing.
   Pairs whose sizes, own shingles, signatures or shingle bitmaps rule out the
   threshold are left out.
4. Candidates are confirmed on their full sets, and links are merged into
   groups after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpointed, mix64, rolling_hashes

#: Documents whose shingles are signed together, by their number of shingles.
SHINGLES_AT_ONCE = 100_000
#: Leaders of a bucket in the rounds before the last.
LEADERS = (4, 32)
#: Classes of a bucket that one task compares with the leaders.
CLASSES_AT_ONCE = 200
#: Bits of a class's shingle bitmap.
BITMAP_BITS = 1024
#: Rows of buckets for which the steps between comparisons get one more task, and their fewest tasks.
ROWS_PER_TASK, FEWEST_TASKS = 10_000, 8


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles.

    Words are compared without regard to the case of A-Z. A text of fewer than
    ``width`` words has one shingle, all its words; a text without words has none.
    """
    words = text.encode().lower().split() if text else []
    units = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return units
    # np.unique fills a hash table first, which takes several times as long as sorting.
    hashes = np.sort(rolling_hashes(units, min(width, len(words))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def superminhash(elements: np.ndarray, owners: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures of ``n_sets`` sets, one row of ``size`` numbers each.

    ``owners`` names the set of each element. In step j every element puts a
    random number in [j, j + 1) into the next slot of its own random
    permutation of the slots, and each slot keeps its minimum. A set is done
    once all of its slots are below j + 1, which large sets reach after a few
    steps.
    """
    signatures = np.full(n_sets * size, np.inf)
    if not n_sets:
        return signatures.reshape(0, size)
    slots = None
    for j in range(size):
        drawn = mix64(elements + np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        ranks = (drawn >> np.uint64(32)) * 2.0**-32 + j
        picked = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
        if slots is None:
            taken = picked
        else:
            rows = np.arange(len(elements))
            taken = slots[rows, picked].astype(np.int64)
            slots[rows, picked] = slots[:, j]
        np.minimum.at(signatures, owners * size + taken, ranks)
        open_sets = signatures.reshape(n_sets, size).max(axis=1) >= j + 1
        left = np.flatnonzero(open_sets[owners])
        if not len(left):
            break
        if slots is None:
            slots = np.tile(np.arange(size, dtype=np.min_scalar_type(size - 1)), (len(left), 1))
            slots[np.arange(len(slots)), picked[left]] = 0
        elif len(left) < len(elements):
            slots = slots[left]
        elements, owners = elements[left], owners[left]
    return signatures.reshape(n_sets, size)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for k in range(parts.shape[2]):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Four bits of each number of a signature, sixteen to a 64-bit integer."""
    bits = (mix64(signatures.view(np.uint64)) & np.uint64(15)).reshape(len(signatures), -1, 16)
    return (bits << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


def may_be_similar(x: str, y: str, size: int, percent: int) -> Column:
    """Whether two sketches of signatures of ``size`` numbers allow the similarity ``percent``.

    Numbers that differ show different bits 15 times in 16. The bound lies 4.5
    standard deviations above the differences expected at that similarity, which
    excludes a pair about as rarely as the bands miss one.
    """
    differ = F.lit(0)
    for k in range(size // 16):
        bits = F.col(x)[k].bitwiseXOR(F.col(y)[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        differ = differ + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    share = (1 - percent / 100) * 15 / 16
    return differ <= size * share + 4.5 * (size * share * (1 - share)) ** 0.5


def sign(docs: DataFrame, bands: int, rows: int, width: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, digest`` of its set, its ``bands`` and ``sketch``."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(sizes)
            owners = np.repeat(np.arange(len(full)), sizes[full])
            signatures = superminhash(np.concatenate(sets), owners, len(full), bands * rows)

            def lists(values: np.ndarray) -> pa.Array:
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * values.shape[1])])
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))

            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 lists(band_keys(signatures, bands)), lists(sketches(signatures))],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"])

        ids: list[int | None] = []
        sets: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                sets.append(shingles(text.as_py(), width))
                held += len(sets[-1]) + 50
                if held >= SHINGLES_AT_ONCE:
                    yield flush()
                    ids, sets, held = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """``BITMAP_BITS`` bits as 64-bit integers; a bit is set if it is the hash of some shingle."""
    bits = np.zeros(BITMAP_BITS, np.uint8)
    bits[hashes % np.uint64(BITMAP_BITS)] = 1
    return np.packbits(bits).view(np.int64)


def most_shared(x: str, y: str) -> Column:
    """The most shingles that two classes can share by their bitmaps ``bits`` and sizes.

    Each shared shingle sets a bit in both bitmaps. Only shingles that fall on the
    bit of another one of their set add to that; ``doubled`` counts them. The bound
    always holds, and is close for sets of up to some hundred shingles.
    """
    common = F.lit(0)
    for k in range(BITMAP_BITS // 64):
        common = common + F.bit_count(F.col(f"bits{x}")[k].bitwiseAND(F.col(f"bits{y}")[k]))
    return common + F.least(f"doubled{x}", f"doubled{y}")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """The set of each class (``class_id, text``) as the bytes of its sorted hashes, and its bitmap."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), width) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["class_id"], pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([bitmap(s) for s in sets], pa.list_(pa.int64()))],
                names=["class_id", "shingles", "bits"])

    return texts.select("class_id", "text").mapInArrow(packed, "class_id long, shingles binary, bits array<long>")


def own_shingles(sets: DataFrame) -> DataFrame:
    """How many of its shingles a class shares with no other one in ``sets``: ``class_id, own`` (no row: none)."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for class_id, octets in zip(batch["class_id"].to_pylist(), batch["shingles"].to_pylist()):
                hashes = np.frombuffer(octets, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), class_id)), pa.array(hashes)], names=["class_id", "shingle"])

    return (
        sets.mapInArrow(unpacked, "class_id long, shingle long").groupBy("shingle").agg(F.min("class_id").alias("class_id"), F.count("*").alias("n"))
        .where("n = 1").groupBy("class_id").agg(F.count("*").alias("own"))
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                both = np.frombuffer(x.as_buffer().to_pybytes() + y.as_buffer().to_pybytes(), np.uint64).copy()
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b").mapInArrow(verified, "a long, b long")
    )


def with_keys(placed: DataFrame) -> DataFrame:
    """``placed`` with the keys of all buckets of each class."""
    return placed.join(placed.groupBy("class_id").agg(F.collect_list("key").alias("keys")), "class_id")


def candidate_pairs(placed: DataFrame, leads: str, tested: int, similar: Column, few: int) -> DataFrame:
    """Pairs of a leader and another class of its bucket that is in another group.

    ``placed`` has the classes of each bucket with their group's ``root``;
    ``leads`` tells which are leaders. Classes that led in an earlier round
    (``draw * size`` below ``tested``) have met all others. The classes of a large
    bucket are dealt out over many tasks, each with a copy of the leaders. Classes
    that share several buckets are compared in the one with the smallest key.
    At most ``few`` tasks deal the classes out.
    """
    spark = placed.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = f"cast(ceil(size / {CLASSES_AT_ONCE}) as int)"
    fresh = with_keys(placed).where(f"draw * size >= {tested}").withColumn("leads", F.expr(leads)).coalesce(few)
    dealt = fresh.withColumn("part", F.expr(f"pmod(hash(class_id), {parts})")).repartition(tasks, "key", "part")
    first = (
        fresh.where("leads").withColumn("part", F.explode(F.expr(f"sequence(0, {parts} - 1)"))).repartition(tasks, "key", "part")
        .select("key", "part", *(F.col(c).alias(f"{c}_x") for c in fresh.columns if c != "key"))
    )
    once = "(not leads or class_id > class_id_x) and array_min(array_intersect(keys, keys_x)) = key"
    return first.join(dealt, ["key", "part"]).where("root != root_x").where(similar).where(once).select(
        F.least("class_id_x", "class_id").alias("b"), F.greatest("class_id_x", "class_id").alias("a"))


def connected_components(links: DataFrame, few: int) -> DataFrame:
    """Component of every node of ``links`` (a, b): ``node, root``, root being its smallest node.

    Every round points the neighbours of a node to the smallest of them (first
    the larger neighbours, then the smaller ones), which at least halves long
    chains. Nodes that are roots get no row of their own. Tables are kept in at most
    ``few`` partitions: links are short, and every partition costs files in each round.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .where("node != root").distinct().coalesce(few))
    state = None
    while True:
        both = edges.select(F.explode(F.array(
            F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))).alias("e")).select("e.*")
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        outer = (
            both.join(least.select("node", F.least("node", "low").alias("low")), "node")
            .where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).coalesce(few).distinct().coalesce(few)
        )
        lowest = outer.groupBy("node").agg(F.min("root").alias("low"))
        inner = (
            outer.join(lowest, "node").select(F.explode(F.array(
                F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root"))
            )).alias("e")).select("e.node", "e.root").where("node != root").coalesce(few).distinct().coalesce(few)
        )
        edges = checkpointed(inner)
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == state:
            return edges
        state = now


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group the documents (``doc_id, text``) by near-duplicate links.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest doc_id of its group) and ``kept`` (whether
    it is that document). Two documents are linked if 100 * shared shingles is at
    least ``percent`` times the size of the union. The default bands miss a pair at
    similarity 0.75 with a probability of five in a million, and more similar pairs
    more rarely.

    A null text, or one without words, has no shingles and links with nothing.
    Rows that repeat a doc_id count as one document and share its links. A row
    without doc_id can't stand for a group: it is kept and has no component
    unless a document with an id has the same set. Other columns are ignored.
    """
    signed = checkpointed(sign(docs, bands, rows, width))
    classes = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    members = checkpointed(signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").drop("digest"))
    single = signed.join(classes, "digest").where("doc_id = class_id")
    # Most keys belong to one class only, so sketches are added once those are gone.
    keyed = single.select("class_id", F.explode("bands").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = checkpointed(
        keyed.join(sizes, "key").join(single.select("class_id", "n_shingles", "sketch").distinct(), "class_id")
        .withColumn("draw", F.expr("pmod(xxhash64(class_id), 1000000007) / 1000000007D")))
    few = max(FEWEST_TASKS, buckets.count() // ROWS_PER_TASK)
    buckets = buckets.coalesce(few)
    candidates = buckets.select("class_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), "text").join(candidates, "class_id", "left_semi")
    sets = checkpointed(shingle_sets(texts, width)).coalesce(few)
    # Two sets can't share more than what the smaller one shares with anyone.
    shared = "least(n_shingles - own, n_shingles_x - own_x)"
    similar = F.expr(f"100 * {shared} >= {percent} * (n_shingles + n_shingles_x - {shared})") & may_be_similar(
        "sketch", "sketch_x", bands * rows, percent)
    overlapping = (100 + percent) * most_shared("", "_x") >= percent * (F.col("n_shingles") + F.col("n_shingles_x"))

    pairs = candidate_pairs(buckets.withColumn("root", F.col("class_id")).withColumn("own", F.lit(0)), f"draw * size < {LEADERS[0]}", 0, similar, few)
    groups = connected_components(confirmed(pairs, sets, percent), few)
    for tested, leaders in zip(LEADERS, (*LEADERS[1:], None)):
        root = F.coalesce("root", "class_id")
        placed = buckets.where(f"size > {tested}").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("root", root).coalesce(few)
        largest = (
            placed.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
        )
        placed = checkpointed(placed.join(largest, "key").coalesce(few))
        left = sets.join(placed.select("class_id").distinct(), "class_id", "left_semi")
        set_bits = F.aggregate("bits", F.lit(0), lambda n, bits: n + F.bit_count(bits))
        placed = checkpointed(
            placed.join(left.select("class_id", "bits"), "class_id").join(own_shingles(left), "class_id", "left")
            .withColumns({"own": F.coalesce("own", F.lit(0)), "doubled": F.col("n_shingles") - set_bits}).coalesce(few))
        leads = f"draw * size < {leaders}" if leaders else "root != main"
        links = confirmed(candidate_pairs(placed, leads, tested, similar & overlapping, few), sets, percent)
        groups = connected_components(links.union(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))), few)

    component = F.coalesce("root", "class_id", "doc_id")
    return members.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that near-duplicate another one with a smaller doc_id.

    All columns stay. Rows without doc_id stay, and rows that repeat a doc_id stay or go together.
    """
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["_copy"], "left_anti")
