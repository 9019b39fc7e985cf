"""Conversations from reply trees: the best branch of each tree as one formatted text.

Messages name the message that they reply to. Self-joins that double the
distance each time give every message its path to the root, in as many rounds as
the logarithm of the longest path. Branches are ranked by the mean score of
their messages, and the messages of the chosen ones are put in order and
formatted with a chat template.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpointed

#: Marks of the template, and marks of other chat formats that a tokenizer may know.
START, END = "<|im_start|>", "<|im_end|>"
CONTROL = (START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: A control string with any number of backslashes behind its first character.
_MARKED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash behind the first character of every control string."""
    return _MARKED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """Format (role, text) pairs; also gives the spans, in code points, that a model learns from.

    These are the texts of the role ``learned``, without any mark. Line feeds and
    backslashes of a role are written as \\\\n and \\\\\\\\.
    """
    out, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    roles = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda m: roles[m[0]], unescape(m[1])), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _in_tree(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``tree_id``, where null equals null, and ``key``."""
    right = right.withColumnRenamed("tree_id", "_tree").withColumnRenamed(key, "_key")
    return left.join(right, F.expr(f"tree_id <=> _tree and {key} = _key"), how).drop("_tree", "_key")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Messages on the best root-to-leaf paths: ``tree_id, branch, place, role, text``.

    ``messages`` has ``tree_id, message_id`` (together unique), ``parent_id, role,
    text, score``. A message without parent, or whose parent isn't there, is a root. ``branch``
    counts from 1, the path with the highest mean score (null: 0); ties go to the
    smaller message_id of the leaf. ``place`` counts from 0, the root. Messages on
    a circle of replies belong to no path. Messages without tree_id form one tree.
    """
    nodes = checkpointed(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jump = checkpointed(_in_tree(nodes, known, "parent_id", "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("n")))
    jumps, rounds = [jump], max(1, nodes.count()).bit_length() + 1
    while len(jumps) <= rounds and jump.where("up is not null").limit(1).count():
        above = jump.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("total").alias("more"), F.col("n").alias("m"))
        jump = checkpointed(_in_tree(jump, above, "up", "left").select(
            "tree_id", "message_id", F.col("further").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("m", F.lit(0))).alias("n")))
        jumps.append(jump)

    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    ranking = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "message_id")
    paths = (
        _in_tree(jump.where("up is null"), parents, "message_id", "left_anti").withColumn("branch", F.row_number().over(ranking))
        .where(F.col("branch") <= per_tree).select("tree_id", "branch", "message_id", (F.col("n") - 1).alias("place"))
    )
    for k, step in enumerate(jumps[:-1]):  # the messages known so far, and those 2 ** k above them
        up = step.where("up is not null").select("tree_id", "message_id", "up")
        paths = checkpointed(paths.union(
            _in_tree(paths, up, "message_id").select("tree_id", "branch", F.col("up").alias("message_id"), F.col("place") - 2**k)))
    return _in_tree(paths, messages.select("tree_id", "message_id", "role", "text"), "message_id").select("tree_id", "branch", "place", "role", "text")


def formatted(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Each chosen branch as one text: ``tree_id, branch, conversation, learned``.

    ``learned`` has the spans (``start, end`` in code points) of the assistant's texts.
    Null roles and texts are empty ones.
    """

    @F.pandas_udf("conversation string, learned array<struct<start: long, end: long>>")
    def write(turns: pd.Series) -> pd.DataFrame:
        rows = [render([(t["role"], t["text"]) for t in found]) for found in turns]
        return pd.DataFrame([(text, [{"start": a, "end": b} for a, b in spans]) for text, spans in rows], columns=["conversation", "learned"])

    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        branches(messages, per_tree).groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("tree_id", "branch", write("turns").alias("w")).select("tree_id", "branch", "w.*")
    )


def chains(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees in which each row replies to the one before.

    Rows with the same turn, or without one (first), are ordered by role and text.
    Rows without conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree_id"), place.cast("long").alias("message_id"), (place - 1).cast("long").alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from their text: see the columns.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, and the
    ``loss_`` columns the unescaped text in the learned spans.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, learned: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, learned):
            turns = parse(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("tree_id", "branch", digest("conversation", "learned").alias("d")).select("tree_id", "branch", "d.*")

