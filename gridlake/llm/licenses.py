"""Find licence notices in texts with a positional index of rare words.

The words of known notices are weighed by how few documents hold them. Each notice is indexed
under the rarest words of its key phrase, with their places in it. A document's occurrences of each
of these words propose where a notice would start. Where all of a notice's rare words agree on a
start, its key phrase is verified in place. The other words may differ; the share in place is the
score. Short phrases that name a licence are counted besides.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.corpus import texts

WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Short phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


# Rare words that must agree on where a notice starts.
RARE = 2
# A notice and a start as one number: starts lie below SPAN, and may lie up to LEAD words before the text.
SPAN, LEAD = 1 << 32, 1 << 10


@dataclass(frozen=True)
class Notice:
    """A licence notice, and the phrase in it that must be found word for word."""

    label: str
    text: str
    key: str


# Opening words of common licence notices, lower case, without punctuation.
OPENINGS = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("mit-notice", "released under the mit license", "the mit license"),
    Notice("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy",
           "hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0",
           "mozilla public license v 2 0"),
    Notice("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
           "promote products derived from this software", "may be used to endorse or promote products derived from this software"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
           "with or without fee is hereby granted provided that the above copyright notice"),
    Notice("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted the software is provided as is", "with or without fee is hereby granted the software is provided"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("bsl-1.0", "boost software license version 1 0", "boost software license"),
)

# Names that stand for a licence wherever they are found.
NAMES = {
    "apache-2.0": ("apache license 2 0", "apache software license version 2 0", "apache org licenses license 2 0",
                   "license identifier apache 2 0"),
    "bsd": ("the bsd license", "bsd style license"),
    "bsd-2-clause": ("bsd 2 clause", "simplified bsd license"),
    "bsd-3-clause": ("bsd 3 clause", "new bsd license", "modified bsd license"),
    "isc": ("isc license", "license identifier isc"),
    "mit-notice": ("license identifier mit", "opensource org licenses mit"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license"),
    "agpl": ("gnu affero general public license",),
    "cc0-1.0": ("cc0 1 0", "creativecommons org publicdomain zero 1 0"),
}
GNU = (("gpl", "gnu general public license", ("1", "2", "3")), ("lgpl", "gnu lesser general public license", ("2 1", "3")),
       ("lgpl", "gnu library general public license", ("2",)), ("agpl", "gnu affero general public license", ("3",)))
CREATIVE_COMMONS = {
    "by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
    "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}


def by_name(label: str, name: str) -> Notice:
    """A notice that needs no more than the licence's name; the name alone isn't the whole of it."""
    return Notice(label, f"spdx {name}" if name.startswith("license identifier") else f"licensed under the {name}", name)


def versioned_notices() -> list[Notice]:
    """The wordings in which licences with versions are named."""
    found = []

    def add(label: str, *names: str) -> None:
        found.extend(by_name(label, name) for name in names)

    for short, name, versions in GNU:
        for v in versions:
            label = f"{short}-{v.replace(' ', '.') if ' ' in v else v + '.0'}"
            published = f"{name} as published by the free software foundation"
            for key in (f"{published} either version {v}", f"{published} version {v}"):
                found.append(Notice(label, f"under the terms of the {key} of the license", key))
            add(label, f"{name} version {v}", f"{name} v{v}", f"{name} {v}", f"version {v} of the {name}",
                f"{short} version {v}", f"{short} v{v}", f"{short}v{v}", f"{short} {v if ' ' in v else v + ' 0'}")
    for short, name, versions in (("mpl", "mozilla public license", ("1 0", "1 1", "2 0")),
                                  ("epl", "eclipse public license", ("1 0", "2 0"))):
        for v in versions:
            add(f"{short}-{v.replace(' ', '.')}", f"{name} version {v}", f"{name} v {v}", f"{name} v{v}", f"{name} {v}",
                f"license identifier {short} {v}")
    for code, name in CREATIVE_COMMONS.items():
        spaced = name.replace("share", "share ").replace("non", "non ").replace("noderiv", "no deriv")
        for v in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            spellings = {name, spaced, name.replace("derivatives", "derivs")}
            add(f"cc-{code.replace(' ', '-')}-{v.replace(' ', '.')}",
                f"cc {code} {v}", f"creativecommons org licenses {code} {v}",
                *[f"creative commons {n} {v}" for n in sorted(spellings)])
    return found


NOTICES = (*OPENINGS, *[by_name(label, n) for label, names in NAMES.items() for n in names], *versioned_notices())


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def document_counts(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, int]:
    """In how many documents each word of the key phrases stands; at most one row per such word."""
    known = F.array(*[F.lit(w) for w in sorted({w for n in notices for w in n.key.split()})])
    found = texts(docs).select(F.explode(F.array_intersect(words_of(F.lower("text")), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document with its licence phrases and notices.

    ``n_words``, ``places`` (first words of the short phrases, ascending), ``base_labels``,
    ``notice_labels`` (sorted lists) and ``score``: the largest share of a notice's words found
    in their places; a phrase alone counts half. A null text counts as the empty one, which has no words and no labels.
    """
    counts = document_counts(docs, notices)
    postings: list[dict[str, list[dict]]] = [{} for _ in range(RARE)]
    for number, notice in enumerate(notices):
        to_key, key = place_of_key(notice), notice.key.split()
        rarest = sorted((w for w in set(key) if key.count(w) == 1), key=lambda w: (counts.get(w, 0), w))
        for k, index in enumerate(postings):
            word = rarest[min(k, len(rarest) - 1)]
            index.setdefault(word, []).append({"notice": number, "at": to_key + key.index(word)})
    watched = sorted({w for p in PHRASES for w in p.split()}.union(*postings))

    words = texts(docs).select("doc_id", words_of(F.col("text")).alias("words"))
    hits = words.withColumn("hits", F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), F.lower(w).alias("word"))),
        lambda h: h["word"].isin(watched)))
    phrases = {p: F.transform(F.filter("hits", follows(p.split())), lambda h: h["at"]) for p in PHRASES}
    starts = hits.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        *[c.alias(f"phrase{i}") for i, c in enumerate(phrases.values())],
        standing(notices, postings).alias("notices"))
    named = labels([(F.size(f"phrase{i}") > 0, label) for i, label in enumerate(PHRASES.values())])
    return starts.select(
        "doc_id", "n_words",
        F.array_sort(F.concat(*[F.col(f"phrase{i}") for i in range(len(PHRASES))])).alias("places"),
        named.alias("base_labels"),
        F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["label"]))).alias("notice_labels"),
        F.greatest(F.when(F.size(named) > 0, 0.5).otherwise(0.0), F.coalesce(
            F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))).alias("score"))


def follows(phrase: list[str]):
    """Whether a hit starts the phrase: every one of its words is watched, so they are adjacent hits."""
    def test(hit: Column, i: Column) -> Column:
        ok = hit["word"] == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            later = F.get("hits", i + k)
            ok = ok & F.coalesce((later["word"] == word) & (later["at"] == hit["at"] + k), F.lit(False))
        return ok
    return test


def place_of_key(notice: Notice) -> int:
    """How many words of the notice stand before its key phrase."""
    words, key = notice.text.split(), notice.key.split()
    return next(k for k in range(len(words)) if words[k:k + len(key)] == key)


def standing(notices: tuple[Notice, ...], postings: list[dict[str, list[dict]]]) -> Column:
    """The notices in a text: starts on which all their rare words agree, with the key phrases verified there.

    Each has its ``label`` and the ``share`` of its words that stand in their places.
    """
    def proposed(index: dict[str, list[dict]]) -> Column:
        """Each occurrence's notices and their starts, as one number: notice, then start."""
        known = F.from_json(F.lit(json.dumps(index)), "map<string,array<struct<notice:long,at:int>>>")
        rare = F.filter("hits", lambda h: h["word"].isin(sorted(index)))
        return F.flatten(F.transform(rare, lambda h: F.transform(
            known[h["word"]], lambda n: n["notice"] * SPAN + h["at"] - n["at"] + LEAD)))

    templates = F.from_json(F.lit(json.dumps([
        {"label": n.label, "words": n.text.split(), "key": n.key.split(), "to_key": place_of_key(n)} for n in notices])),
        "array<struct<label:string,words:array<string>,key:array<string>,to_key:int>>")
    agreed = reduce(F.array_intersect, map(proposed, postings))
    return F.filter(F.transform(agreed, lambda p: verified(
        F.get(templates, F.floor(p / SPAN).cast("int")), (p % SPAN - LEAD).cast("int"))), lambda n: n.isNotNull())


def verified(notice: Column, start: Column) -> Column:
    """The notice's label and share of words in place, or null if its key phrase isn't there."""
    first = start + notice["to_key"]
    there = F.transform(F.slice("words", F.greatest(first + 1, F.lit(1)), F.size(notice["key"])), F.lower)
    same = F.filter(notice["words"], lambda w, i: F.coalesce(F.lower(F.get("words", start + i)) == w, F.lit(False)))
    return F.when((first >= 0) & (there == notice["key"]), F.struct(
        notice["label"].alias("label"), (F.size(same) / F.size(notice["words"])).alias("share")))


def labels(found: list[tuple[Column, str]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(test, F.lit(label)) for test, label in found])))
