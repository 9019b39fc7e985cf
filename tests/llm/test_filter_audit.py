"""The filter audit over files that arrive in turn, against a plain count over all documents."""

import os
from itertools import permutations


from sensorflow.llm import filter_audit
from sensorflow.streaming.sources import table_stream

PLAIN = " ".join(f"word{k}" for k in range(60))
#: Made up: texts that fail different filters.
TEXTS = [PLAIN, PLAIN + " more", "short", "SHORT # text", "same words " * 40, "SAME WORDS " * 40, PLAIN + " & more", "", None, PLAIN.upper(), "é" * 300]
DOCS = "doc_id long, source string, text string, mask int"


def expected(docs, labels):
    """All result rows, counted document by document."""
    first = {}
    for i, _, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    marked = []
    for i, part, text, _ in docs:
        text = text or ""
        words = text.encode().split()
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in text for c in "#$%&*|"), "E": first[text] < i,
        }
        marked.append((part or "", {k for k in fails if fails[k]}, *labels.get(i, (0, 0))))
    rows = set()
    for part in {m[0] for m in marked}:
        own, removals = [m for m in marked if m[0] == part], {}
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                redundant = sum(f in m[1] for m in own) - len(gone)
                removals[f] = removals.get(f, 0) + len(gone)
                rows.add((part, "".join(order), step, len(left), len(gone), redundant, sum(m[1] == {f} for m in own), sum(m[2] == 1 for m in gone), sum(m[3] == 1 for m in gone)))
    return rows, {(p, f): sum(r[4] for r in rows if r[0] == p and r[1][r[2] - 1] == f) for p in {m[0] for m in marked} for f in "ABCDE"}


def land(spark, folder, name, rows):
    """Add one file to the table, newer than those before."""
    os.makedirs(f"{folder}/documents.parquet", exist_ok=True)
    path = f"{folder}/documents.parquet/{name}.parquet"
    spark.createDataFrame(rows, DOCS).toPandas().astype({"mask": "Int32"}).to_parquet(path)
    os.utime(path, (name, name))


def test_counters_follow_smaller_ids_that_arrive_later(spark, tmp_path):
    docs = [(i, ("s1", "s2", None)[i % 3], TEXTS[i * 7 % len(TEXTS)], 1) for i in range(60)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    for k in range(3):
        land(spark, tmp_path, 1_000_000 + k, docs[40 - 20 * k : 60 - 20 * k])
    counters = filter_audit.count_failures(table_stream(spark, str(tmp_path), "documents", 1), marks, f"{tmp_path}/run")
    assert len(os.listdir(f"{tmp_path}/run/counters")) == 3
    found = filter_audit.audit(counters).collect()
    rows, shapley = expected(docs, labels)
    assert {tuple(r)[:-1] for r in found} == rows and len(found) == len(rows)
    assert {(r.part, r.filter_order[r.step - 1]): r.shapley for r in found} == shapley

    docs.append((-1, "s3", PLAIN, 1))
    land(spark, tmp_path, 1_000_010, docs[-1:])
    counters = filter_audit.count_failures(table_stream(spark, str(tmp_path), "documents", 1), marks, f"{tmp_path}/run")
    assert {tuple(r)[:-1] for r in filter_audit.audit(counters).collect()} == expected(docs, labels)[0]


def test_rows_without_id_and_repeated_rows(spark, tmp_path):
    land(spark, tmp_path, 1_000_000, [(None, "s", PLAIN, 1), (4, "s", PLAIN, 1), (4, "s", PLAIN, 1), (None, "s", "x", 1)])
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counters = filter_audit.count_failures(table_stream(spark, str(tmp_path), "documents"), marks, f"{tmp_path}/run")
    assert {r["mask"]: r.n for r in counters.where("n != 0").collect()} == {0: 1, 16: 2, 1: 1}


def test_an_empty_table_has_no_parts(spark, tmp_path):
    land(spark, tmp_path, 1_000_000, [])
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counters = filter_audit.count_failures(table_stream(spark, str(tmp_path), "documents"), marks, f"{tmp_path}/run")
    assert filter_audit.audit(counters).count() == 0
