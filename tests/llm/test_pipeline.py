"""The corpus pipeline on a small made-up table."""

import random

import pyarrow.parquet as pq

import corpus_pipeline


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark, tmp_path):
    draw = random.Random(8)
    common = "the and of to in that is was for with as his on be at by".split()

    def text(n):
        return " ".join(draw.choice(common) if draw.random() < 0.5 else "".join(draw.choices("etaoinshrdlu", k=6)) for _ in range(n))

    passage = text(60)
    texts = [text(80) for _ in range(60)]
    texts += [texts[3], texts[4] + " more words", f"{text(30)} {passage} {text(30)}", "12345 67890", None]
    docs = [(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{len(seen)}")
        kept = spark.read.parquet(f"{tmp_path}/{len(seen)}")
        seen.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert name == "tokens" or kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    language, copies, leaks, mix, tokens = seen
    assert language == set(range(63)) and copies == set(range(60)) | {62} and leaks == set(range(60))
    assert mix <= leaks and len(mix) > 30 and tokens == mix
    rows = sorted(pq.read_table(f"{tmp_path}/4").to_pylist(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:k]) for k in range(len(rows))]
    assert [r["doc_id"] for r in rows] != sorted(r["doc_id"] for r in rows)
