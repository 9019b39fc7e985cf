"""What each of five text filters removes, alone and in every order with the others.

A stream of document files is processed in micro-batches:

1. Every text gets a mask of the filters it fails by itself, and a digest.
2. The state has the smallest doc_id of each text met so far, and where it was
   counted. All documents count as copies at first. The one with the smallest id is
   put right, and if a smaller one arrives later, the earlier one is counted as a copy
   again.
3. These changes are summed up to one counter for each part, mask and label.

The result for any order of the filters follows from the counters alone.

The state is a table with about 60 bytes for each text. A micro-batch adds its own
rows and looks its texts up in those before, so micro-batches should be large: some
dozens for the whole input, not thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.streaming.ingest import start_ingest
from sensorflow.streaming.runs import await_query

#: Short, repetitive, loud (capitals), symbols and copy. A document's mask has bit k for the k-th of them.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: An id above all others, for rows without one.
NO_ID = 2**63 - 1
COUNTERS = "part string, mask int, good boolean, toxic boolean, n long"
TEXTS = "digest string, mask int, part string, good boolean, toxic boolean, doc_id long, n long, batch_id int"


def own_mask(text: str) -> int:
    """The filters A to D that a text fails."""
    octets = text.encode()
    words = octets.split()
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(octets) - len(octets.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text)) << 2
        | (len(octets.translate(None, SYMBOLS)) < len(octets)) << 3
    )


def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mask and digest of every text."""
    for batch in batches:
        texts = [text.as_py() or "" for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(map(own_mask, texts), pa.int32()), pa.array([xxhash.xxh3_128_hexdigest(t.encode()) for t in texts])],
            names=["doc_id", "part", "mask", "digest"])


def changes(texts: DataFrame, batch_id: int) -> DataFrame:
    """What a micro-batch adds to the counters: ``part, mask, good, toxic, n``.

    ``texts`` has the rows of this micro-batch and of all before.
    """
    now = texts.where(F.col("batch_id") == batch_id)
    first = F.min(F.struct("doc_id", "part", "good", "toxic"))
    latest = now.groupBy("digest", "mask").agg(first.alias("new"))
    before = texts.where(F.col("batch_id") < batch_id).join(latest.select("digest"), "digest", "left_semi").groupBy("digest").agg(first.alias("old"))

    def moved(row: str, n: int) -> list:
        place = [F.col(f"{row}.{c}").alias(c) for c in ("part", "good", "toxic")]
        return [F.struct(*place, "mask", F.lit(n).alias("n")), F.struct(*place, F.col("mask").bitwiseOR(COPY).alias("mask"), F.lit(-n).alias("n"))]

    corrections = (
        latest.join(before, "digest", "left").where("old is null or new < old")
        .select(F.explode(F.concat(F.array(*moved("new", 1)), F.when(F.col("old").isNotNull(), F.array(*moved("old", -1))).otherwise(F.array()))).alias("c"))
        .select("c.part", "c.mask", "c.good", "c.toxic", "c.n")
    )
    copies = now.select("part", F.col("mask").bitwiseOR(COPY).alias("mask"), "good", "toxic", "n")
    return copies.union(corrections).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def count_failures(documents: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Process all files of the stream ``documents`` (``doc_id, source, text``); returns the counters.

    ``labels`` has ``doc_id, quality, toxic``. ``folder`` keeps the checkpoint, the
    state and the counters of each micro-batch; calling this again with the same folder takes in
    what has arrived since. A null text is an empty one, a null source an empty part. A
    row without doc_id comes after all others of its text. Rows that repeat a doc_id
    and its text are copies but for one.
    """
    spark = documents.sparkSession
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        known = (
            batch.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
            .mapInArrow(judged, "doc_id long, part string, mask int, digest string").join(marks, "doc_id", "left")
            .fillna(False, ["good", "toxic"])
        )
        # Copies come together before the shuffle, so a very common text costs a few rows.
        texts = known.groupBy("digest", "mask", "part", "good", "toxic").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        texts.write.mode("overwrite").parquet(f"{folder}/texts/batch_id={batch_id}")
        stored = spark.read.schema(TEXTS).parquet(f"{folder}/texts")
        changes(stored, batch_id).write.mode("overwrite").parquet(f"{folder}/counters/batch_id={batch_id}")

    await_query(start_ingest(documents, take_in, f"{folder}/checkpoint"))
    return spark.read.schema(COUNTERS).parquet(f"{folder}/counters").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def orders() -> list[tuple[int, int, list[tuple[str, int]]]]:
    """For every set of filters that may come before another one: both as bits, and the orders and steps where it happens."""
    found: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            found.setdefault((before, 1 << k), []).append(("".join(FILTERS[i] for i in order), step))
            before |= 1 << k
    return [(before, own, places) for (before, own), places in found.items()]


def audit(counters: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``. No counters give no rows.
    """
    spark = counters.sparkSession
    cases = F.from_json(F.lit(str([{"before": b, "own": o} for b, o, _ in orders()]).replace("'", '"')), "array<struct<before:int,own:int>>")
    mask, before, own = F.col("mask"), F.col("case.before"), F.col("case.own")
    fails, passed = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) == 0
    sums = {
        "kept": passed & ~fails, "removed": passed & fails, "redundant": ~passed & fails, "unique_fails": mask == own,
        "good_lost": passed & fails & F.col("good"), "toxic_lost": passed & fails & F.col("toxic"),
    }
    effects = (
        counters.select("*", F.explode(cases).alias("case")).groupBy("part", before.alias("before"), own.alias("own"))
        .agg(*(F.sum(F.when(where, F.col("n")).otherwise(0)).alias(name) for name, where in sums.items()))
    )
    others = len(FILTERS) - 1
    weight = F.get(F.array(*(F.lit(factorial(k) * factorial(others - k)) for k in range(others + 1))), F.bit_count("before"))
    shapley = effects.groupBy("part", "own").agg(F.sum(F.col("removed") * weight).alias("shapley"))
    places = spark.createDataFrame([(b, o, *place) for b, o, at in orders() for place in at], "before int, own int, filter_order string, step int")
    return effects.join(shapley, ["part", "own"]).join(F.broadcast(places), ["before", "own"]).select(
        "part", "filter_order", "step", *sums, "shapley")
