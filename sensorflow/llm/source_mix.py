"""Mixing the documents of several sources to target weights.

Every source is cut into blocks of documents by a hash of the doc_id. The
number of blocks and the number of documents in a block both grow with the
square root of the source, so neither the list of blocks nor a single block gets
large. A source gives whole passes over its blocks plus the first blocks, and
then some documents of the next block, of one more permuted pass: this is its
quota. What the next block leaves open is filled from the blocks after it, until
no document fits that this pass has not taken.

The quotas are dealt out to output shards by a splitting tree. Each node halves
its range of shards and draws, from a multivariate hypergeometric distribution,
how much of each source's quota goes to the left half. So every shard is a fair
sample of the whole mix, while all quotas are kept exactly. Shards then take
disjoint runs of each source's permuted blocks and shuffle them locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import WORD, broadcast_if_small, checkpointed

#: Most copies of a document in a mix.
MAX_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives to a mix as large as the corpus.

    ``sizes`` has one row per source (``source, source_size``). Sources in the order
    of their code points, null last, have the ``weights`` in turn. No target
    exceeds ``repeats`` times its source's size; what is cut off goes to the other
    sources by weight. Sources fill up in the order of their limit per weight,
    so the common level of the others follows from running sums.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    limit = (F.col("source_size") * repeats).cast("double")
    filling = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.sum(limit).over(filling) + limit) / (
        F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight"))
    leveled = ranked.withColumn("limit", limit).withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return leveled.withColumn("common", first["level"]).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("common") * F.col("weight")), F.lit(0.0)).alias("target"))


def _uniform(*parts: Column | str) -> Column:
    """A reproducible random number above 0 and below 1."""
    return (F.pmod(F.xxhash64(*parts), F.lit(2**52 - 1)) + 1) / F.lit(float(2**52))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not copied to every place that uses it."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(u: Column, marked: Column, others: Column, drawn: Column) -> Column:
    """How many of ``marked`` are among ``drawn`` taken from both kinds, by inversion of ``u``.

    The distribution is summed outwards from its smallest likely value, within 12
    standard deviations of its mean; its first term follows from Stirling's series.
    """
    total = marked + others
    mean = drawn * marked / F.greatest(total, F.lit(1))
    deviation = F.sqrt(mean * others / F.greatest(total, F.lit(1)) * (total - drawn) / F.greatest(total - 1, F.lit(1)))
    ends = F.struct(F.greatest(F.lit(0), drawn - others, F.floor(mean - 12 * deviation)).cast("long").alias("low"),
                    F.least(marked, drawn, F.ceil(mean + 12 * deviation)).cast("long").alias("high"))

    def log_factorial(n: Column) -> Column:
        x = n + 8.0  # the series is good from 8 on; the factors below are divided out
        series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
        divided = F.lit(1.0)
        for k in range(1, 9):
            divided = divided * (n + k)
        return series - F.log(divided)

    def log_choose(n: Column, k: Column) -> Column:
        return _let(n, log_factorial) - _let(k, log_factorial) - _let(n - k, log_factorial)

    def search(e: Column) -> Column:
        low, high = e["low"], e["high"]
        start = F.exp(log_choose(marked, low) + log_choose(others, drawn - low) - log_choose(total, drawn))
        state = F.struct(u.alias("left"), start.alias("p"), low.alias("k"))

        def step(s: Column, _: Column) -> Column:
            k = s["k"]
            following = s["p"] * ((marked - k) * (drawn - k)) / ((k + 1) * (others - drawn + k + 1))
            return F.when((s["left"] <= s["p"]) | (k >= high), F.struct(F.lit(-1.0).alias("left"), s["p"].alias("p"), k.alias("k"))).otherwise(
                F.struct((s["left"] - s["p"]).alias("left"), following.alias("p"), (k + 1).alias("k")))

        return F.aggregate(F.sequence(low, high), state, step)["k"]

    return _let(ends, search)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``quotas`` (``source, quota``; distinct sources) out to ``shards``: ``source, shard, first, quota``.

    ``first`` counts what earlier shards take of the source. The number of
    shards is rounded up to a power of two; their numbers of blocks differ by one at most.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source", F.lit(0).cast("long").alias("first"), "quota"))).alias("parts")).withColumn("node", F.lit(0).cast("long"))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["quota"])
    for _ in range(max(0, math.ceil(math.log2(shards)))):
        nodes = nodes.withColumn("all", total)
        state = F.struct(F.col("all").alias("pool"), F.floor(F.col("all") / 2).alias("draws"),
                         F.expr("cast(array() as array<struct<source:string,first:bigint,quota:bigint,left:bigint>>)").alias("done"))

        def draw(s: Column, p: Column) -> Column:
            u = _uniform(F.lit(seed), F.col("all"), F.col("node"), F.coalesce(p["source"], F.lit("")), p["source"].isNull())

            def after(left: Column) -> Column:
                part = F.struct(p["source"].alias("source"), p["first"].alias("first"), p["quota"].alias("quota"), left.alias("left"))
                return F.struct((s["pool"] - p["quota"]).alias("pool"), (s["draws"] - left).alias("draws"), F.concat(s["done"], F.array(part)).alias("done"))

            return _let(hypergeometric(u, p["quota"], s["pool"] - p["quota"], s["draws"]), after)

        drawn = checkpointed(nodes.select("node", F.aggregate("parts", state, draw)["done"].alias("drawn")))
        halves = [
            F.struct((F.col("node") * 2).alias("node"), F.transform("drawn", lambda p: F.struct(p["source"].alias("source"), p["first"].alias("first"), p["left"].alias("quota"))).alias("parts")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.transform("drawn", lambda p: F.struct(p["source"].alias("source"), (p["first"] + p["left"]).alias("first"), (p["quota"] - p["left"]).alias("quota"))).alias("parts")),
        ]
        nodes = drawn.select(F.explode(F.array(*halves)).alias("half")).select("half.*")
    return nodes.select("node", F.explode("parts").alias("part")).select(F.col("part.source").alias("source"), F.col("node").alias("shard"), "part.first", "part.quota").where("quota > 0")


def _filled(units: DataFrame) -> DataFrame:
    """Fill the ``open`` words of each block with its ``units``, the longest that still fit first.

    ``units`` has ``_source, block, turn, open, words, cut, n``: the documents of one
    ``cut`` have ``n`` words, those of the block ``words``. Returns a row for each
    block, with the ``cuts`` taken and the words ``left`` open.
    """
    block = ("_source", "block", "turn", "open", "words")
    found = units.groupBy(*block).agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "cut"))).alias("found"))
    return checkpointed(found.select(*block, F.expr("""
        aggregate(found, named_struct('left', open, 'cuts', cast(array() as array<bigint>)), (a, d) ->
            if(a.left + d.n >= 0, named_struct('left', a.left + d.n, 'cuts', concat(a.cuts, array(d.cut))), a))""").alias("fit")).select(*block, "fit.*"))


def fill_from_later_blocks(units: DataFrame, filled: DataFrame) -> DataFrame:
    """``filled`` blocks, and those after them that fill what they leave open.

    ``units`` (``_source, block, turn, cut, n``) are the documents of all blocks. Each
    round takes the next blocks' documents that fit, up to the block where they
    are too many. That block leaves less than half of the gap, so the rounds are few.
    """
    everything, order = filled, Window.partitionBy("_source").orderBy("turn")
    while True:
        gaps = filled.where("open < words and left >= 1").select(F.col("_source").alias("s"), F.col("turn").alias("after"), "left")
        if gaps.isEmpty():
            return everything
        units = checkpointed(units.where("n > 0").join(broadcast_if_small(gaps), F.expr("_source <=> s and turn > after and n <= left")).drop("s", "after"))
        blocks = units.groupBy("_source", "turn", "left").agg(F.sum("n").alias("words")).withColumn("open", F.col("left") - F.sum("words").over(order) + F.col("words"))
        reached = checkpointed(blocks.where("open > 0").select(F.col("_source").alias("s"), F.col("turn").alias("t"), "open", "words"))
        units = units.drop("left")
        filled = _filled(units.join(broadcast_if_small(reached), F.expr("_source <=> s and turn = t")))
        everything = everything.unionByName(filled)


def draw_documents(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``docs`` with what the mix takes of each row.

    Adds ``_size`` (words), ``_source_size``, ``_target`` (words of its source) and
    ``_draws``, an array with the output shard of every copy that the mix takes,
    three at most. The same table always gives the same draws.

    Null texts have no words. A null source is a source of its own. Rows that
    repeat a doc_id lie in the same block and are drawn together; rows
    without doc_id share one block of their source.
    """
    return drawn_rows(docs, shards, seed).select("row.*", "_size", "_source_size", "_target", "_draws")


def drawn_rows(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draw_documents`` with the columns of ``docs`` in the struct ``row``, whatever their names are."""
    cut = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))
    sizes = checkpointed(docs.select("source", word_count().alias("_size"), cut.alias("cut")))
    sources = checkpointed(sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("_size").alias("source_size")))
    targets = checkpointed(
        source_targets(sources.select("source", "source_size")).withColumnRenamed("source", "_source")
        .join(sources.select("source", F.ceil(F.sqrt("n")).alias("n_blocks")), F.expr("source <=> _source")).drop("source"))
    same_source = F.expr("source <=> _source")

    placed = sizes.join(broadcast_if_small(targets), same_source).withColumn("block", F.expr("pmod(cut, n_blocks)"))
    turn = F.struct(F.xxhash64(F.lit(seed + 1), "block").alias("hash"), "block")
    blocks = (
        placed.groupBy("_source", "block").agg(F.sum("_size").alias("words"), F.first("n_blocks").alias("n_blocks"),
                                               F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    )
    order = Window.partitionBy("_source").orderBy(turn)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    blocks = checkpointed(
        blocks.withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-9), F.lit(0)))
        .withColumn("place", F.row_number().over(order) - 1).withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumn("open", rest - F.col("before")))
    # A block whose words all fit gives another copy of each document, the next one of those that fit.
    extra = F.when(F.col("open") >= F.col("words"), 1).otherwise(0)
    quotas = blocks.groupBy("_source").agg(F.sum(F.col("passes") + F.when(F.col("open") > 0, 1).otherwise(0)).alias("quota"))
    runs = split_quotas(quotas.select(F.col("_source").alias("source"), F.col("quota").cast("long")), shards, seed)
    runs = runs.groupBy(F.col("source").alias("run_source")).agg(F.array_sort(F.collect_list(F.struct("first", "shard"))).alias("runs"))
    units = placed.groupBy("_source", "block", "cut").agg(F.sum("_size").alias("n")).withColumn("turn", turn)
    short = broadcast_if_small(blocks.where("open > 0 and open < words").select(F.col("_source").alias("s"), F.col("block").alias("b"), "open", "words"))
    fitted = fill_from_later_blocks(units, _filled(units.join(short, F.expr("_source <=> s and block = b")))).select(
        F.col("_source").alias("cut_source"), F.col("block").alias("cut_block"), "cuts")
    plan = checkpointed(
        blocks.withColumn("whole", extra).join(runs, F.expr("_source <=> run_source"), "left").join(fitted, F.expr("_source <=> cut_source and block = cut_block"), "left")
        .select("_source", "block", "n_blocks", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "whole", "cuts",
                F.expr("""transform(sequence(0, cast(passes as int)), pass ->
                    element_at(filter(runs, r -> r.first <= pass * n_blocks + place), -1).shard)""").alias("shards")))
    copies = F.size("shards") - 1 + F.when((F.col("whole") == 1) | F.array_contains("cuts", F.col("_cut")), 1).otherwise(0)
    rows = docs.select(F.struct(*docs.columns).alias("row"), word_count().alias("_size"), F.col("source").alias("_from"), cut.alias("_cut"))
    return (
        rows.join(broadcast_if_small(targets.select(F.col("_source").alias("_s"), F.col("n_blocks").alias("_n"))), F.expr("_from <=> _s"))
        .withColumn("_block", F.expr("pmod(_cut, _n)")).join(broadcast_if_small(plan), F.expr("_s <=> _source and _block = block"))
        .withColumn("_draws", F.slice("shards", 1, F.least(copies, F.lit(MAX_REPEATS))))
        .select("row", "_size", "_source_size", "_target", "_draws")
    )


def mixed(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for every copy taken, shuffled within its shard.

    Each shard is a fair sample of the mix. Its rows are spread over as many
    partitions as Spark finds fit, in the order of a hash.
    """
    taken = drawn_rows(docs, shards, seed).select("row", F.posexplode("_draws").alias("copy", "shard"))
    place = F.xxhash64(F.lit(seed + 2), "row.doc_id", "copy")
    return taken.withColumn("place", place).repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*")
