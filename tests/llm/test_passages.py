"""Benchmark passages in texts: against a plain edit distance, in slices, and short ones."""

from __future__ import annotations

import random

import pytest

from sensorflow.llm import decontamination
from sensorflow.llm.decontamination import characters, index_passages, passages_in


def fewest_edits(passage: bytes, text: bytes) -> int:
    """Edit distance between ``passage`` and the nearest part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        before, row = row, [i]
        for j, b in enumerate(text):
            row.append(min(before[j] + (a != b), before[j + 1] + 1, row[j] + 1))
    return min(row)


@pytest.fixture(params=[1 << 20, 50])
def slices(request, monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE", request.param)


def test_passages_match_edit_distance(slices):
    draw = random.Random(4)
    passages = [(k, "".join(draw.choices("abcd ef", k=draw.randrange(30, 120)))) for k in range(6)]
    passages += [(9, "ab" * 40), (10, "abc " * 20)]
    sought = index_passages(passages, 0.05)
    near = 0
    for _ in range(60):
        text = list("".join(draw.choices("abcd ef", k=80)) + draw.choice(passages)[1] + draw.choice(["", "ab" * 90, "abc " * 50]))
        for _ in range(draw.randrange(6)):
            text[draw.randrange(len(text))] = draw.choice(["", "x", "ab"])
        text = "".join(text)
        found = {int(sought.ids[k]): edits for k, edits in passages_in(text, sought).items()}
        distances = {int(i): fewest_edits(t, characters(text)) for i, t in zip(sought.ids, sought.texts)}
        expected = {int(i): distances[int(i)] for i, e in zip(sought.ids, sought.edits) if distances[int(i)] <= e}
        assert found == expected
        near += any(expected.values())
    assert near > 5


def test_short_passages_stand_at_word_edges():
    sought = index_passages([(1, "Oslo"), (2, "北京大学"), (3, " "), (4, "1889"), (5, "oslo")], 0.05)

    def ids(text):
        return {int(sought.ids[k]) for k in passages_in(text, sought)}

    assert ids("In OSLO, 1889.") == {1, 4, 5}
    assert ids("Oslofjord 18890") == ids("") == ids(None) == ids("Osl") == set()
    assert ids("他在北京大学读书") == {2}


def test_a_benchmark_of_several_blocks(spark):
    benchmark = spark.createDataFrame([(k, f"question number {k} about the river and the {k * 7} bridges over it") for k in range(12)], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"before. {r.text} after." if k % 2 else "nothing of it") for k, r in enumerate(benchmark.collect())] + [(99, None)],
                                 "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark, block_chars=200)
    assert {(r.doc_id, r.item_id) for r in found.where("edits = 0").collect()} == {(k, k) for k in range(1, 12, 2)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark, block_chars=200).collect()) == [0, 2, 4, 6, 8, 10, 99]
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).count() == 0
