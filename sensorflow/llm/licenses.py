"""License statements in texts, found by ordered signature rules.

Three phrases are located word by word in every text. The signature rules are
regular expressions, one set for each license. A text is only tried against a rule
if it has one of the rule's keywords, which every match of the rule contains. Where
detections overlap, one inside another gives way to it, and of two that cross, the
one with the lower priority goes.
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of words and of what separates them, in texts before A-Z are lower-cased.
INSIDE = rf"[0123456789{ascii_letters}\x80-\x{{10FFFF}}]"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that are always located, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: A text without any of these has no such phrase, and no signature.
PHRASE_KEYS = ("cc", "general", "rights")
SIGNATURE_KEYS = ("licen", "spdx", "public domain", "openrail", "wtfpl", "cc0", "cc-by", "cc by", "creative", "bsd", "mit no attribution",
                  "gpl", "permission ", "redistribut", "free software", "provided 'as", "unencumbered")

#: Label, keywords (any of those between bars) and title patterns of each license. Blanks stand for any white space.
LICENSES = (
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?1\.1"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("mit", "mit|expat|x11", r"(?:mit|expat|x11) licen[cs]e"),
    ("mit-0", "mit", r"mit no attribution(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd[- ]2[- ]clause|2[- ]clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd[- ]3[- ]clause|3[- ]clause bsd|new bsd|revised bsd|modified bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd[- ]4[- ]clause|4[- ]clause bsd|original bsd)(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"(?:0bsd|zero[- ]clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd licen[cs]e"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e,? (?:version |v\.? ?)?3(?:\.0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e,? (?:version |v\.? ?)?2\.1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[cs]e,? (?:version |v\.? ?)?3(?:\.0)?"),
    ("lgpl", "lesser|library", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v\.? ?)?3(?:\.0)?"),
    ("gpl", "general public", r"gnu general public licen[cs]e"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:[- ]?v(?:ersion |\. ?)?|-| )?3(?:\.0)?(?:\+|-only|-or-later)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?:[- ]?v(?:ersion |\. ?)?|-| )?2\.1(?:\+|-only|-or-later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?:[- ]?v(?:ersion |\. ?)?|-| )?3(?:\.0)?(?:\+|-only|-or-later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?:[- ]?v(?:ersion |\. ?)?|-| )?2(?:\.0)?(?:\+|-only|-or-later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?:[- ]?v(?:ersion |\. ?)?|-| )?3(?:\.0)?(?:\+|-only|-or-later)?"),
    ("gpl", "gpl", r"(?:gnu gpl|gpl licen[cs]e)"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e,? (?:version |v\.? ?|- v ?)?1(?:\.0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e,? (?:version |v\.? ?|- v ?)?2(?:\.0)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "common public", r"common public licen[cs]e"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e,? (?:version |v\.? ?)?1(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e"),
    ("boost-1.0", "boost", r"boost software licen[cs]e"),
    ("python-2.0", "python", r"python software foundation licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e"),
    ("odbl-1.0", "open database", r"open database licen[cs]e"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", "public domain", r"public domain dedication (?:and|&) licen[cs]e"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?:\+\+)?(?:-[ms])?"),
    ("cc0-1.0", "cc0", r"cc0(?:[- ]1\.0)?(?: universal)?"),
    ("cc-by-nc-sa", "cc", r"cc[- ]by-nc-sa(?:[- ]\d\.\d)?"),
    ("cc-by-nc-nd", "cc", r"cc[- ]by-nc-nd(?:[- ]\d\.\d)?"),
    ("cc-by-nc", "cc", r"cc[- ]by-nc(?:[- ]\d\.\d)?"),
    ("cc-by-sa", "cc", r"cc[- ]by-sa(?:[- ]\d\.\d)?"),
    ("cc-by-nd", "cc", r"cc[- ]by-nd(?:[- ]\d\.\d)?"),
    ("cc-by", "cc", r"cc[- ]by(?:[- ]\d\.\d)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution[- ]non-?commercial[- ]share-?alike"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s"),
    ("cc-by-nc", "creative commons", r"creative commons attribution[- ]non-?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution[- ]share-?alike"),
    ("cc-by-nd", "creative commons", r"creative commons attribution[- ]no-?deriv(?:ative)?s"),
    ("cc-by", "creative commons", r"creative commons attribution"),
)
#: Label, keyword and telling words of licenses that stand in a text themselves, and their priority and relevance.
WORDINGS = (
    ("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "permission to use", r"permission to use, copy, modify,? (?:and|and/or) distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "provided 'as", r"this software is provided 'as-is', without any express or implied warranty"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("gpl-3.0", "free software", r"under the terms of the gnu general public licen[cs]e as published by the free software foundation,? either version 3"),
    ("gpl-2.0", "free software", r"under the terms of the gnu general public licen[cs]e as published by the free software foundation;? either version 2"),
    ("lgpl-2.1", "free software", r"under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation;? either version 2\.1"),
)
WORDING_PRIORITY, WORDING_RELEVANCE = 5, 1.0
#: Keyword, priority, relevance and form of the rule that names a license by its label, {}, alone or in an expression.
IDENTIFIER = ("spdx-license-identifier", 4, 1.0, r"(?<=spdx-license-identifier:[^\n]{0,99}){}(?:-only|-or-later|\+)?")
#: Priority, relevance and form of the other rules of every license; {} is its title.
FORMS = (
    (3, 1.0, r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?{}"),
    (2, 0.9, r"(?:subject to|governed by|covered by|under) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?{}"),
    (1, 0.7, r"{}"),
)


def rule_table() -> dict[str, list[tuple[str, str, int, float]]]:
    """``(label, pattern, priority, relevance)`` of all rules, by their keywords."""
    def rule(label: str, form: str, name: str, priority: int, relevance: float) -> tuple[str, str, int, float]:
        pattern = form.replace("{}", name).replace("[- ]", "(?:-| )").replace(" ", r"\s+").replace(r"\s+?", r"\s*")
        return label, rf"(?i)(?<!{INSIDE}){pattern}(?!{INSIDE})", priority, relevance

    keyword, priority, relevance, form = IDENTIFIER
    table = {keyword: [rule(label, form, label.replace(".", r"\."), priority, relevance) for label in dict.fromkeys(label for label, *_ in LICENSES)]}
    for label, keywords, words in WORDINGS:
        table.setdefault(keywords, []).append(rule(label, "{}", words, WORDING_PRIORITY, WORDING_RELEVANCE))
    for label, keywords, title in LICENSES:
        table.setdefault(keywords, []).extend(rule(label, form, title, priority, relevance) for priority, relevance, form in FORMS)
    return table


def phrase_pattern(phrase: str) -> str:
    return rf"(?i)(?<!{INSIDE}){phrase.replace(' ', BETWEEN)}(?!{INSIDE})"


def words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(INSIDE + "++")).cast("long")


def signatures(text: str, lowered: str) -> Column:
    """Detections of the rules in a text column, as an array of structs, best first where they start alike.

    ``lowered`` is the text in lower case, with one blank for each run of white space.

    Each has ``start`` (code points from 0), ``stop``, ``label`` and ``relevance``.
    """
    def quoted(words: str) -> str:
        return 'r"' + words + '"'

    table = ", ".join(
        "named_struct('keywords', array(" + ", ".join(quoted(keyword) for keyword in keywords.split("|")) + "), 'rules', array("
        + ", ".join(f"named_struct('label', '{label}', 'pattern', {quoted(p)}, 'priority', {priority}, 'relevance', {relevance}D)" for label, p, priority, relevance in rules) + "))"
        for keywords, rules in rule_table().items())
    # The text between two matches and the matches themselves give the places of all matches of a rule.
    return F.expr(f"""
        aggregate(
          array_sort(
            flatten(flatten(transform(
              filter(array({table}), g -> exists(g.keywords, k -> contains({lowered}, k))),
              g -> transform(g.rules, r -> aggregate(
                zip_with(split({text}, r.pattern), regexp_extract_all({text}, r.pattern, 0), (gap, hit) -> named_struct('gap', gap, 'hit', hit)),
                named_struct('at', 0, 'found', cast(array() as array<struct<start:int,back:int,stop:int,priority:int,label:string,relevance:double>>)),
                (a, x) -> if(x.hit is null, a, named_struct(
                  'at', a.at + length(x.gap) + length(x.hit),
                  'found', concat(a.found, array(named_struct(
                    'start', a.at + length(x.gap), 'back', -(a.at + length(x.gap) + length(x.hit)), 'stop', a.at + length(x.gap) + length(x.hit),
                    'priority', -r.priority, 'label', r.label, 'relevance', r.relevance))))),
                a -> a.found)))))),
          cast(array() as array<struct<start:int,back:int,stop:int,priority:int,label:string,relevance:double>>),
          (kept, d) -> case
            when size(kept) = 0 or d.start >= element_at(kept, -1).stop then concat(kept, array(d))
            when d.stop <= element_at(kept, -1).stop or d.priority >= element_at(kept, -1).priority then kept
            else concat(slice(kept, 1, size(kept) - 1), array(d)) end,
          kept -> transform(kept, d -> named_struct('start', d.start, 'stop', d.stop, 'label', d.label, 'relevance', d.relevance)))""")


def license_scan(docs: DataFrame) -> DataFrame:
    """License phrases and signatures of every document (``doc_id, text``).

    Returns ``doc_id, n_words, n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of a place, in words from 0),
    ``base_labels``, ``labels`` (with those of the signatures; both sorted and joined by
    commas), ``score`` (1 if a phrase was found, else the best relevance of a
    signature, else 0) and ``detections``. A null text is an empty one; repeated rows
    are scanned each.
    """
    def has(*parts: str) -> Column:
        found = F.lit(False)
        for part in parts:
            found = found | F.contains("lowered", F.lit(part))
        return found

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "lowered", F.regexp_replace(F.lower("text"), r"[\t-\r]\s*| \s+", " ")).select(
        "doc_id", "text", "lowered", words_in(F.col("text")).alias("n_words"), has(*PHRASE_KEYS).alias("phrased"), has(*SIGNATURE_KEYS).alias("licensed"))
    places = []
    for phrase in PHRASES:
        parts, length = F.split("text", phrase_pattern(phrase), -1), len(phrase.split())
        places.append(F.struct(
            F.lit(PHRASES[phrase]).alias("label"), (F.size(parts) - 1).cast("long").alias("n"), words_in(F.element_at(parts, 1)).alias("first"),
            (F.col("n_words") - words_in(F.element_at(parts, -1)) - length).alias("last")))
    none = F.expr("cast(array() as array<struct<label:string,n:bigint,first:bigint,last:bigint>>)")
    found = rows.select(
        "doc_id", "n_words", F.when(F.col("phrased"), F.filter(F.array(*places), lambda p: p["n"] > 0)).otherwise(none).alias("base"),
        F.when(F.col("licensed"), signatures("text", "lowered")).otherwise(F.expr("cast(array() as array<struct<start:int,stop:int,label:string,relevance:double>>)")).alias("detections"))
    labels = F.array_sort(F.array_distinct("base.label"))
    return found.select(
        "doc_id", "n_words", F.aggregate("base", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
        F.array_min("base.first").alias("first_word"), F.array_max("base.last").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(labels, "detections.label")), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("detections.relevance"), F.lit(0.0))).alias("score"), "detections")
