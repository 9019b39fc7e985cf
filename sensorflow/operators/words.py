"""Word counts over lines of text.

A line is cut at every single space (U+0020) and nowhere else, with Java's
split rules: empty tokens from leading or doubled spaces are kept, trailing
empty tokens are dropped, an empty line is one empty token, a line of spaces
is none.  Tokens compare as exact code-point sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.fields import java_split
from sensorflow.operators.scan import running_rank


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(java_split(F.col(line_col), " ")).alias("pos", "word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` over all lines; the aggregate pre-combines before the shuffle."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, line_col: str = "line", order: str = "line_id") -> DataFrame:
    """Per token occurrence, in (line, position) order, how often its word occurred so far.

    The running count is a prefix scan per word, cut into chunks of the line
    order, so very frequent words are spread over many tasks.
    """
    occ = tokens(lines, line_col, keep=(order,)).withColumn("pos", F.col("pos").cast("int"))
    counted = running_rank(occ, ["word"], [order, "pos"], name="count")
    return counted.select(F.col(order).alias("line_id"), "pos", "word", "count")


def word_index(lines: DataFrame, path_col: str = "path", line_col: str = "line", order: str = "line_id") -> DataFrame:
    """Per word and file: ``word, path, count, first_line, files, weight``, to rank search results.

    ``files`` is the number of files with the word.  ``weight`` is the count times the
    logarithm of all files over those, so a word of every file weighs 0.
    """
    found = tokens(lines, line_col, keep=(path_col, order)).groupBy("word", F.col(path_col).alias("path")).agg(
        F.count(F.lit(1)).alias("count"), F.min(order).alias("first_line"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    n = lines.select(path_col).distinct().count()
    return found.join(spread, "word").select("word", "path", "count", "first_line", "files",
                                             (F.col("count") * F.log(F.lit(n) / F.col("files"))).alias("weight"))


def distinct_words_per_file(lines: DataFrame, path_col: str = "path", line_col: str = "line",
                            rsd: float = 0.01) -> DataFrame:
    """Per file: exact line and token counts and an estimate of distinct tokens (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate.
    """
    counted = lines.select(path_col, F.size(java_split(F.col(line_col), " ")).alias("_n"))
    per_file = counted.groupBy(path_col).agg(F.count(F.lit(1)).alias("lines"),
                                             F.sum("_n").cast("bigint").alias("tokens"))
    distinct = (tokens(lines, line_col, keep=(path_col,)).groupBy(path_col)
                .agg(F.approx_count_distinct("word", rsd).alias("distinct_tokens")))
    return (per_file.join(distinct, path_col, "left")
            .select(F.col(path_col).alias("path"), "lines", "tokens",
                    F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens")))
