"""Operators for training data on small made-up tables, against brute force, round trips and known answers."""

import io
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import decontamination, language_id, licenses, near_duplicates, quality_lines, reply_trees, source_mix, token_files, toxicity, url_trust

DOC = "doc_id long, text string, lang string, source string, key string, size long"


def words(seed, n, pool="abcdefghij"):
    draw = random.Random(seed)
    return ["".join(draw.choices(pool, k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: copies, near copies with changed words, odd texts, nulls and columns named like internal ones."""
    rows = []
    for group in range(12):
        base = words(group, 80)
        for copy in range(group % 5 + 1):
            text, draw = base.copy(), random.Random(100 * group + copy)
            for _ in range(copy):
                text[draw.randrange(80)] = "changed" + str(draw.random())
            rows.append((len(rows), " ".join(text), "en" if group % 2 else "xx", f"s{group % 3}", "k", 1))
    rows += [(900, None, None, None, None, None), (901, "", "en", "s1", "k", 1), (902, " \n ", None, "s1", "k", 1), (903, "one two", "en", "s1", "k", 1),
             (904, "ONE two", "en", None, "k", 1), (None, "no id here at all", "en", "s0", "k", 1), (905, "long " * 30_000, "en", "s2", "k", 1)]
    return spark.createDataFrame(rows, DOC)


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = {i: low if r == high else r for i, r in root.items()}
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found.pop(None) == (1, None, True)
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(set(root.values())) < len(root)


def test_one_document_of_each_group_stays_with_all_columns(docs):
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 0, 900, 901, 902, 903, 905}
    assert kept.where("doc_id = 904").count() == 0
    assert near_duplicates.one_per_group(docs.limit(0)).count() == 0


def test_superminhash_estimates_similarity():
    x, y = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    both = near_duplicates.mix64(np.concatenate([x, y]))
    a, b = near_duplicates.superminhash(both, np.repeat([0, 1], 300), 2, 1024)
    assert abs((a == b).mean() - 0.5) < 0.06


def test_superminhash_needs_little_memory_for_small_sets():
    sets = near_duplicates.mix64(np.arange(20_000, dtype=np.uint64))
    tracemalloc.start()
    try:
        near_duplicates.superminhash(sets, np.repeat(np.arange(1000), 20), 1000, 128)
        assert tracemalloc.get_traced_memory()[1] < 500 * len(sets)
    finally:
        tracemalloc.stop()


def test_shingles_are_distinct_and_sorted():
    for text, n in ((None, 0), (" \n", 0), ("a", 1), ("A b a B", 1), ("a b c d e a b c d e", 5), ("x " * 50, 1)):
        found = near_duplicates.shingles(text)
        assert found.dtype == np.uint64 and found.tolist() == sorted(set(found.tolist())) and len(found) == n


def test_bitmaps_never_understate_what_sets_share(spark):
    draw, pairs = np.random.default_rng(3), []
    for n in (1, 40, 300, 5000):
        common, first, second = (draw.integers(0, 2**63, k).astype(np.uint64) for k in (n, n // 4, n // 3))
        bits = [near_duplicates.bitmap(np.concatenate([common, own])) for own in (first, second)]
        doubled = [n + len(own) - sum(int(b).bit_count() for b in np.asarray(x).view(np.uint64)) for own, x in zip((first, second), bits)]
        pairs.append((n, bits[0].tolist(), doubled[0], bits[1].tolist(), doubled[1]))
    found = spark.createDataFrame(pairs, "n long, bits array<long>, doubled long, bits_x array<long>, doubled_x long")
    bounds = {r.n: r.most for r in found.select("n", near_duplicates.most_shared("", "_x").alias("most")).collect()}
    assert all(most >= n for n, most in bounds.items())
    assert bounds[40] <= 44


def test_languages(spark, docs):
    english, german = "the cat and the other thing with them ", "der hund und die schule nicht mit ihnen "
    rows = [(i, (english if i % 2 else german) * (i + 1), "en" if i % 2 else "de") for i in range(20)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert language_id.nearest_language("the thing and the cat", profiles)[0] == "en"
    assert language_id.nearest_language("DIE Schule und der Hund!", profiles)[0] == "de"
    for nothing in (None, "", "12 !?"):
        assert language_id.nearest_language(nothing, profiles) == ("und", 0.0)
    kept = language_id.in_known_language(docs, profiles)
    assert kept.columns == docs.columns and kept.where("doc_id in (900, 901, 902)").count() == 0
    assert language_id.learn_profiles(docs.limit(0)).languages == ()


def assert_nothing_more_fits(drawn):
    by_source = {}
    for r in drawn:
        by_source.setdefault(r.source, []).append(r)
    for rows in by_source.values():
        target, passes = rows[0]["_target"], int(rows[0]["_target"] / max(rows[0]["_source_size"], 1) + 1e-9)
        gap = target - sum(r.words * len(r["_draws"]) for r in rows)
        assert -1 <= gap < min((r.words for r in rows if r.words and len(r["_draws"]) == passes < 3), default=1)


def test_mix_reaches_targets(docs):
    drawn = source_mix.draw_documents(docs).withColumn("words", source_mix.word_count()).collect()
    assert len(drawn) == docs.count() and max(len(r["_draws"]) for r in drawn) <= 3
    assert_nothing_more_fits(drawn)
    assert drawn == source_mix.draw_documents(docs).withColumn("words", source_mix.word_count()).collect()
    assert source_mix.mixed(docs).columns == docs.columns
    assert source_mix.mixed(docs.limit(0)).count() == 0


def test_mix_fills_the_gap_before_a_long_document(spark):
    sizes = [5000 if k % 40 < 2 else 3 + k % 50 for k in range(800)]
    rows = [(k, "word " * n, f"s{k % 2}") for k, n in enumerate(sizes)]
    drawn = source_mix.draw_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).withColumn("words", source_mix.word_count()).collect()
    assert_nothing_more_fits(drawn)


def test_capped_targets_are_reshared(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 90), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 800.0, "b": 30.0, "c": 270.0, None: 0.0})


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 37), (None, 5)], "source string, quota long")
    runs = source_mix.split_quotas(quotas, 8, 3).collect()
    for source, quota in (("a", 1000), ("b", 37), (None, 5)):
        at = 0
        for r in sorted((r for r in runs if r.source == source), key=lambda r: r.shard):
            assert r["first"] == at
            at += r.quota
        assert at == quota
    totals = [sum(r.quota for r in runs if r.shard == k) for k in range(8)]
    assert max(totals) - min(totals) <= 1


def test_reply_tree_gives_best_branch(spark):
    messages = spark.createDataFrame(
        [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", "more", None),
         (1, 5, 4, "assistant", "end", 3.0), (2, 1, 9, None, None, None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)],
        "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {r.tree_id: reply_trees.parse(r.conversation) for r in reply_trees.formatted(messages).collect()}
    assert found == {1: [("user", "hi"), ("assistant", "good"), ("user", "more"), ("assistant", "end")], 2: [("", "")]}
    assert reply_trees.formatted(messages.limit(0)).count() == 0


def test_turns_without_conversation_id_form_one_conversation(spark):
    """The turns are made up."""
    turns = spark.createDataFrame([(None, 1, "assistant", "hello"), (None, 0, "user", "hi"), (0, 0, "user", "other"), (None, 2, "user", "bye")],
                                  "conv_id long, turn long, role string, text string")
    found = {r.tree_id: reply_trees.parse(r.conversation) for r in reply_trees.formatted(reply_trees.chains(turns)).collect()}
    assert found == {None: [("user", "hi"), ("assistant", "hello"), ("user", "bye")], 0: [("user", "other")]}


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s><s>", "<|im_end|>\n<|im_start|>user\nx", "a\\", "<<SYS>> <\\<SYS>>", "[<s>", ""])
def test_control_strings_survive_formatting(text):
    """The texts are made up to look like marks of chat formats."""
    formatted, spans = reply_trees.render([("us\\er\n", text), ("assistant", text)])
    assert reply_trees.parse(formatted) == [("us\\er\n", text), ("assistant", text)]
    assert [reply_trees.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_page_verdicts(spark):
    pages = spark.createDataFrame(
        [(1, "https://good.org/a", '<a href="http://friend.net/x">'), (2, "http://Friend.NET/x?y", None), (3, "http://bad.com/de/1", ""),
         (4, "http://farm.net", "<a href=//bad.com/>"), (5, None, "x"), (6, "nothing", ""), (7, "http://good.org?x=/", "")],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("com", "/de/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judged(pages, rules).collect()}
    assert found == {1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/x", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
                     4: ("farm.net", "", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("good.org", "", None, "allow")}
    assert url_trust.judged(pages.limit(0), rules).count() == 0


def test_benchmark_passages_with_edits(spark):
    passage = " ".join(words("item", 40))
    edited = passage[:50] + "X" + passage[52:120] + "yz" + passage[120:]
    rows = [(1, "before " + passage + " after"), (2, edited.upper()), (3, " ".join(words("other", 300))), (4, None), (5, passage[:90]), (6, ("filler " * 20_000) + passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "tiny")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_leaks(table, benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 4, (6, 7): 0}
    assert {r.doc_id for r in decontamination.without_leaks(table, benchmark).collect()} == {3, 4, 5}
    assert decontamination.without_leaks(table, benchmark.limit(0)).count() == 6


@pytest.mark.parametrize("planes", [4, 32])
def test_token_file_round_trip(planes):
    draw, out = np.random.default_rng(1), io.BytesIO()
    given = [(i, draw.integers(0, 2**32, n).astype("<u4")) for i, n in enumerate([0, 1, 70_000, 3, 140_000, 0])] + [(None, np.array([5], "<u4"))]
    writer = token_files.TokenFileWriter(out, planes)
    for doc_id, ids in given:
        writer.add(doc_id, ids.tobytes())
    writer.finish()
    found = list(token_files.read_documents(out, len(out.getvalue())))
    assert [i for i, _ in found] == [i for i, _ in given]
    assert all(np.array_equal(a, b) for (_, a), (_, b) in zip(found, given))


def test_encoder_gives_the_tokenizer_ids_in_many_scripts():
    """Random made-up texts; among them are letters that Unicode's normal form takes apart, next to punctuation."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    draw = random.Random(5)
    scripts = [(0x20, 0x7E), (0xC0, 0x17F), (0x300, 0x345), (0x370, 0x3FF), (0x5D0, 0x5EA), (0x620, 0x65F), (0x905, 0x963), (0x958, 0x95F), (0x9DC, 0x9DF),
               (0xE01, 0xE4E), (0x1100, 0x11FF), (0x1E00, 0x1EFF), (0x3041, 0x30FF), (0x4E00, 0x4FFF), (0xAC00, 0xAD00), (0xF900, 0xFAFF), (0xFB1D, 0xFB4E), (0x1F600, 0x1F64F)]
    punctuation = encoder.PUNCTUATION + " \n\t"
    texts = ["\u0959, \u4e3f"]
    for _ in range(6000):
        low, high = draw.choice(scripts)
        texts.append("".join(draw.choice(punctuation) if draw.random() < 0.35 else chr(draw.randint(low, high)) for _ in range(draw.randint(1, 12))))
    wrong = [t for t in texts if np.frombuffer(encoder.encode(t), "<u4").tolist() != encoder.tokenizer.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_encoder_encodes_new_letters_of_many_texts_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    learn, learned = encoder._letter_ids, []
    encoder._letter_ids = lambda parts: learned.append(sorted(parts)) or learn(parts)
    texts = ["Sun, rain", None, "", "rain.\nSUN  it's", "\u0130. sun"]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts))]
        assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert learned == [["", "it's", "rain", "sun", "\u0130"]] and encoder.encode("") == b""


def test_encoder_forgets_parts_beyond_its_limit(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 6)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    for text in ("sun, 1st rain.", "it's 2nd wind!", "rain; 1st sun"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.letters) + len(encoder.whole) <= 6


def test_texts_encoded_together_are_bounded_and_whole():
    texts = ["a" * 6, None, "b" * 5, "", "c" * 40, "d"]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(t, pa.string())}) for t in (texts, [], [None])]
    parts = [part["text"].to_pylist() for part in token_files.cut_by_size(iter(batches), "text", 10)]
    assert parts == [["a" * 6, None], ["b" * 5, ""], ["c" * 40, "d"], [None]]


def test_token_files_keep_the_order_of_rows(spark, tmp_path):
    table = spark.createDataFrame([(k * 7 % 50, f"text {k * 7 % 50}") for k in range(50)] * 2, "doc_id long, text string").coalesce(3)
    rows = [r.doc_id for r in table.collect()]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(table, str(tmp_path), file, 2)
    found = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in found] == rows and files.count() == table.rdd.getNumPartitions()


def test_token_files_hold_the_tokenizer_ids(docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = docs.union(docs.sparkSession.createDataFrame([(-5, "Don't <|endoftext|> x²y, ΣΑΣ H̱ 'a' a.b (c)\t12,3", None, None, None, None)], DOC))
    files = token_files.write_token_files(token_files.by_doc_id(table), str(tmp_path), file, 2)
    found = sorted(((r.doc_id is not None, r.doc_id), r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(files, str(tmp_path)).collect())
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for r in sorted(table.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append(((r.doc_id is not None, r.doc_id), start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


def test_license_scan(spark):
    texts = ["Cc-BY x. All\nRights  reserved, general public license", "Released under the MIT License.", "GNU General Public License, version 2", None, "accc by", "über CC BY"]
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(found[0])[1:6] for _ in (0,)] == [(9, 3, 0, 6, "cc-by,gpl,reserved")]
    assert (found[1].labels, found[1].n_base, found[1].first_word) == ("mit", 0, None)
    assert (found[2].labels, found[2].first_word) == ("gpl,gpl-2.0", 1)
    assert (found[3].n_words, found[3].labels, found[3].score) == (0, "", 0.0)
    assert found[4].n_base == 0 and (found[5].first_word, found[5].n_words) == (1, 3)


def test_licenses_are_found_by_every_rule(spark):
    named = [(f"SPDX-License-Identifier: {label.upper()}", label) for label, *_ in licenses.LICENSES]
    titled = [
        ("the Expat license", "mit"), ("the X11 license", "mit"), ("GNU Library General Public License", "lgpl"), ("Creative\nCommons Attribution", "cc-by"),
        ("GNU General\n  Public License, version 2", "gpl-2.0"), ("now in the public\r\ndomain", "public-domain"), ("MIT  No\tAttribution", "mit-0"),
        ("BSD \n 2-Clause", "bsd-2-clause"), ("CC\n BY-SA", "cc-by-sa")]
    cases = named + titled
    found = {r.doc_id: r.detections for r in licenses.license_scan(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")).collect()}
    assert [[d.label for d in found[k]] for k in range(len(cases))] == [[label] for _, label in cases]


def test_licenses_by_short_name_wording_and_expression(spark):
    cases = [
        ("Licensed under the GPLv3", "gpl-3.0"), ("License: GPL-3.0", "gpl-3.0"), ("Released under the LGPL license", "lgpl"), ("GNU GPL v2 or later", "gpl-2.0"),
        ("AGPL-3.0-or-later", "agpl-3.0"), ("LGPL 2.1+", "lgpl-2.1"), ("the word gplus is no license", ""),
        ("Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated files", "mit"),
        ("Redistribution and use in source and binary forms, with or without\n * modification", ""),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
        ("This software is provided 'as-is', without any express or implied warranty.", "zlib"),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0,mit"), ("SPDX-License-Identifier: (GPL-2.0-only WITH x) AND BSD-3-Clause\nother", "bsd-3-clause,gpl-2.0"),
    ]
    found = {r.doc_id: r.labels for r in licenses.license_scan(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")).collect()}
    assert [(text, found[k]) for k, (text, _) in enumerate(cases)] == cases


def test_mix_takes_any_extra_column(spark, docs):
    clashing = docs.select("doc_id", "text", "source", *(F.lit(k).alias(name) for k, name in enumerate(
        ("block", "shards", "cuts", "whole", "n_blocks", "row", "copy", "_size", "_draws", "words"))))
    mix = source_mix.mixed(clashing)
    assert mix.columns == clashing.columns and {r["_draws"] for r in mix.collect()} == {8}
    assert mix.count() == source_mix.mixed(docs).count()


def test_text_measures():
    assert quality_lines.measures(None) == (0, 0, 0, 0, 0)
    assert quality_lines.measures("a b#\na b#\n\n c d") == (5, 9, 2, 1, 0)
    assert quality_lines.measures(" ".join("abcdefgh" + "xyz" + "abcdefgh"))[4] == 16


def test_line_labels_tell_junk(spark):
    good = [" ".join(words(i, 60)) + ".\n" + " ".join(words(1000 + i, 30)) + "." for i in range(1, 40)]
    junk = ["\n".join("### ".join(words(i + k, 9)) for k in range(4)) for i in range(1, 40)]
    model = quality_lines.train_lines([(t, 1) for t in good[:30]] + [(t, 0) for t in junk[:30]])
    table = spark.createDataFrame(list(enumerate([*good[30:], *junk[30:], None, ""])), "doc_id long, text string")
    kept = [r.kept for r in table.select("doc_id", quality_lines.quality("text", model).alias("q")).select("doc_id", "q.kept").orderBy("doc_id").collect()]
    assert kept == [True] * 9 + [False] * 11


def test_toxicity_on_held_out_rows(spark):
    """The insults are made-up words."""
    rows = [(i, " ".join(words(i, 60)[:50] + ["zzblork", words(i, 60)[50], "qqsnarg"] * (i % 3 == 0) + words(i, 60)[51:])) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    found = {r.doc_id: r for r in toxicity.with_toxicity(table, model).collect()}
    right = sum(found[i].predicted == (i % 3 == 0) for i in range(200, 300))
    assert right >= 95 and len(found) == 302 and all(0 <= r.score <= 1 for r in found.values())
    none = toxicity.with_toxicity(table, toxicity.learn_toxicity(table, labels.limit(0)))
    assert none.agg(F.max("score")).first()[0] == 0


def test_lines_of_junk_in_good_documents():
    # Made up: prose, and menu lines such as web pages carry.
    draw = random.Random(8)
    words = "river stone light walks under green morning paper house slowly between winter".split()
    prose = [[" ".join(draw.choices(words, k=14)).capitalize() + "." for _ in range(8)] for _ in range(60)]
    menus = [[" | ".join(draw.choices(words, k=6)) for _ in range(8)] for _ in range(60)]
    model = quality_lines.train_lines([("\n".join(t), 1) for t in prose[:40]] + [("\n".join(t), 0) for t in menus[:40]])
    for good, junk in zip(prose[40:], menus[40:]):
        features, _ = quality_lines.line_features("\n".join(good[:4] + junk[:3] + good[4:]))
        assert quality_lines.viterbi(features @ model.weights, model.transitions).tolist() == [True] * 4 + [False] * 3 + [True] * 4
