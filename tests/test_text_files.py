"""Text files: line numbers in file order, whatever the splits."""

from __future__ import annotations

import os
import tempfile

import pytest

from sensorflow.operators.words import word_count
from sensorflow.sources.text import text_lines

#: Made up: marks at the start and inside, carriage returns, empty lines, no line feed at the end.
FILES = {"a.txt": "﻿x,1,20\n﻿y,2,21\r\n\n", "b.txt": "bad\rline\nlast,3,22.5", "c.txt": "", "e.txt": "\n" * 50 + "end\n"}


def lines_of(text):
    return text.split("\n")[: None if text and not text.endswith("\n") else -1]


def test_text_lines_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    # Made-up prose for the test.
    files = {"a.txt": ["hello world", "", "hello  again", "x" * 50], "b.txt": ["b one", "b two"]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = text_lines(spark, folder).orderBy("line_id").collect()
    assert [r.line_id for r in got] == list(range(1, 7))
    assert [r.line for r in got] == files["a.txt"] + files["b.txt"]
    counts = {r.word: r["count"] for r in word_count(text_lines(spark, folder)).collect()}
    assert counts["hello"] == 2 and counts[""] == 2


def test_lines_stay_in_the_tasks_that_read_them(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = text_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
