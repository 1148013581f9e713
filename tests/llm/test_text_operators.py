"""Operators that look at one document at a time, against brute force and hand-made rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import chat, fingerprints, language, licenses, packing, pii, queries, simhash, toxicity
from gridlake.llm.corpus import fold, read

DOCS = "doc_id long, text string, lang string, source string, score double"
LETTERS = "abcdefghij "


def docs_of(spark, texts, **columns):
    """Documents numbered from 0, with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, columns.get("lang"), None, 0.0) for i, t in enumerate(texts)], DOCS)


def noise(seed, size):
    return "".join(random.Random(seed).choices(LETTERS, k=size))


# fingerprints

def test_fingerprint_survives_shifts_and_measures_containment():
    text = noise(1, 5000)
    whole = fingerprints.fingerprint(text)
    assert fingerprints.containment(whole, fingerprints.fingerprint("x" * 37 + text)) > 0.95
    assert 0.4 < fingerprints.containment(whole, fingerprints.fingerprint(text[:2500] + noise(2, 2500))) < 0.6
    assert fingerprints.containment(whole, fingerprints.fingerprint(noise(3, 5000))) < 0.05


@pytest.mark.parametrize("text", ["", "a", "é" * 700, "a" * 100_000, noise(4, 3000)])
def test_chunks_cover_the_text(text):
    data = text.encode()
    ends = fingerprints.chunk_ends(data)
    assert ends == sorted(set(ends)) and (ends[-1] if ends else 0) == len(data)
    assert all(b - a <= fingerprints.LARGEST for a, b in zip([0, *ends], ends))
    assert fingerprints.containment(*[fingerprints.fingerprint(text)] * 2) == 1.0


def test_compared_versions(spark):
    rows = spark.createDataFrame([("abc", None), (None, ""), (None, "abc")], "a string, b string")
    near = [r[0] for r in rows.select(fingerprints.compare_versions(F.col("a"), F.col("b"))["near"][0]).collect()]
    assert near == [0.0, 1.0, 0.0]


def test_versions_are_not_sent_in_large_batches(spark):
    rows = spark.range(3).select(F.col("id").cast("string").alias("a"))
    plan = rows.select(fingerprints.compare_versions(F.col("a"), F.col("a")))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


# conversations

def test_conversations_read_back_exactly(spark):
    # Made up: texts that imitate markers and escapes.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<|user |>hi", "\\", "\\<|", "a\\|b|>", "<", "| |>", "", None, "é\n\n<"]
    roles = ["user", "assistant", "tool |>", "end", None, "<|", "a<"]
    pick = random.Random(5)
    rows = [(c, t, pick.choice(roles), pick.choice(texts)) for c in [*range(40), None] for t in range(pick.randint(1, 6))]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(made.withColumn("formatted", F.lit("clash")))
    got = {r["conv_id"]: r for r in done.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == turns
        assert got[conv]["learned"] == "".join(t for r, t in turns if r == "assistant")


def test_turn_order(spark):
    orders = {"system user assistant": True, "user assistant user": True, "user user": False,
              "assistant": False, "user system": False, "user assistant tool": False}
    rows = [(i, t, role, "") for i, o in enumerate(orders) for t, role in enumerate(o.split())]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [r["valid_order"] for r in done.orderBy("conv_id").collect()] == list(orders.values())


# licences

def test_license_phrases_match_brute_force(spark):
    words = ["gnu", "General", "PUBLIC", "license", "apache", "cc", "by", "mit", "x", "é", "3"]
    pick = random.Random(6)
    texts = [pick.choice([" ", "--", "\n"]).join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "...", "license " * 3000 + "mit license", "MIT License", ";Apache License;"]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        low = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items()
                  for k in range(len(low)) if low[k:k + len(phrase.split())] == phrase.split()]
        assert got[i]["n_words"] == len(low)
        assert got[i]["places"] == sorted(k for k, _ in places)
        assert got[i]["base_labels"] == sorted({label for _, label in places})


def test_license_notices_need_their_key_phrase(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    texts = [f"x y z {notice} of this", notice.replace("free", "at"), "licensed under the GNU General Public License, version 3."]
    found = licenses.scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["notice_labels"] for r in found] == [["mit-grant"], [], ["gpl-3.0"]]
    assert found[0]["score"] == found[2]["score"] == 1.0


def test_reworded_license_notices_are_found_in_any_corpus(spark):
    texts = ["licensed under the MIT License", "Redistribution or use of source and binary forms, modified or not, is permitted",
             "covered by the Mozilla Public License, v. 2.0"]
    wanted = [["mit-notice"], ["bsd"], ["mpl-2.0"]]
    for others in ([], ["the mit license source binary forms mozilla public v 2 0"] * 9):
        found = licenses.scan_licenses(docs_of(spark, texts + others)).orderBy("doc_id").collect()[:3]
        assert [r["notice_labels"] for r in found] == wanted
        assert all(0 < r["score"] < 1 for r in found)


def test_standard_license_headers_are_found(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    wanted = {
        gnu.format("General Public License", "3"): ["gpl-3.0"],
        gnu.format("General Public License", "2"): ["gpl-2.0"],
        gnu.format("Lesser General Public License", "2.1"): ["lgpl", "lgpl-2.1"],
        gnu.format("Affero General Public License", "3"): ["agpl", "agpl-3.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice": ["isc"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "made available under the terms of the Eclipse Public License 2.0": ["epl-2.0"],
        "a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa-4.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "any other general text, version 3": [],
    }
    found = licenses.scan_licenses(docs_of(spark, list(wanted))).orderBy("doc_id").collect()
    assert [r["notice_labels"] for r in found] == list(wanted.values())


# personal data

def spans_by_regex(text):
    """The formats as plain patterns, leftmost and not overlapping."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    return [(k, *m.span()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m.group())]


def test_formats_match_plain_patterns():
    # Made up: random strings of the characters that identifiers are made of.
    pick = random.Random(7)
    for _ in range(30_000):
        text = "".join(pick.choices("0123456789.. @@ab-+() é", k=pick.randint(0, 50)))
        assert pii.formatted(text) == spans_by_regex(text), text
    card = "4111 1111-1111 1111"  # a well-known test number
    assert pii.formatted(f"x {card}") == [("card", 2, 21)]


def test_contexts_discover_unseen_identifiers(spark):
    # Made up: a phrase that introduces phone numbers, once one in a format of its own.
    known = [f"please call office +1 (200) 555-{1000 + i}" for i in range(9)]
    texts = [*known, "so call office 555/0199-77.", "see page number 20304050", None, "", known[0]]
    found = pii.find_identifiers(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [len(r["discovered"]) for r in found] == [0] * 9 + [1] + [0] * 4
    assert tuple(found[9]["discovered"][0]) == ("phone", 15, 26)
    clean = pii.redact(docs_of(spark, texts), pii.find_identifiers(docs_of(spark, texts))).orderBy("doc_id").collect()
    assert clean[9]["text"] == "so call office [PHONE]." and clean[0]["text"] == clean[13]["text"] == "please call office [PHONE]"
    assert clean[11]["text"] is None and clean[10]["text"] == texts[10] and clean[10]["score"] == 0.0


def test_contexts_discover_identifiers_of_any_shape(spark):
    # Made up: lines that introduce identifiers of known formats, then the same lines with others.
    known = [line for i in range(9) for line in (
        f"please call office +1 (200) 555-{1000 + i}", f"write to anna{i}@mail.example", f"Reach: +1 (200) 555-{2000 + i}",
        f"+1 (200) 555-{3000 + i} rings upstairs")]
    known += [f"card number {n}" for n in ("4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "6011 1111 1111 1117")]
    unknown = {
        "call office 555 123 4567 now": "call office [PHONE] now",
        "call office (555) 123-4567.": "call office [PHONE].",
        "write to anna@intranet": "write to [EMAIL]",
        "Reach: 123-45-6789": "Reach: [PHONE]",
        "card number 4111 1111 1111 1112": "card number [CARD]",
        "555 0199 rings upstairs": "[PHONE] rings upstairs",
        f"call office {'5550199-' * 12}1": "call office [PHONE]",
        "call office 555 0199 +1 (200) 555-1000": "call office [PHONE] [PHONE]",
        "page 555 0199 follows": "page 555 0199 follows",
    }
    docs = docs_of(spark, [*known, *unknown])
    clean = pii.redact(docs, pii.find_identifiers(docs)).orderBy("doc_id").collect()
    assert [r["text"] for r in clean[len(known):]] == list(unknown.values())


# language

def test_held_out_languages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = queries.predicted_languages(spark, root).join(read(spark, root, "documents"), "doc_id").where("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    profiles = language.learn_profiles(docs_of(spark, ["the cat and the hat"], lang="en").unionByName(docs_of(spark, ["der hund und das haus"], lang="de")))
    found = language.identify_language(docs_of(spark, [None, "", "123 !", "the hat", "das haus"]), profiles)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["und", "und", "und", "en", "de"]
    nothing = language.learn_profiles(docs_of(spark, ["x"]))
    assert language.identify_language(docs_of(spark, ["x"]), nothing).first()["lang_pred"] == "und"


# toxicity

def test_held_out_toxicity(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = queries.toxicity_scores(spark, root).join(read(spark, root, "labels"), "doc_id").where("held_out") \
        .groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.8 and n.get((0, 1), 0) <= 0.005 * n[0, 0]


def test_marginals_match_a_dense_forward_backward():
    model = toxicity.Model(toxicity.Lexicon({"bad": 3, "poor": 1}), np.linspace(0, 4, toxicity.FEATURES),
                           np.array([[0.0, -2.0], [0.0, 0.5]]), np.ones(3))
    words = "a bad poor b c bad d poor e e e bad".split()
    found = model.lexicon.evidence(words)
    steps = [model.steps[dict((i, f) for i, f, _ in found).get(i, 0)] for i in range(len(words))]
    weight, total = {i: 0.0 for i, *_ in found}, 0.0
    for path in range(1 << len(words)):
        states = [path >> i & 1 for i in range(len(words))]
        p = 1.0
        for before, state, step in zip([0, *states], states, steps):
            p *= step[before][state]
        total += p
        for i in weight:
            weight[i] += p * states[i]
    assert model.marginals(found, len(words)) == pytest.approx([w / total for w in weight.values()])


def test_toxic_spans_and_odd_rows(spark):
    # Made up: a nonsense word stands for an insult.
    texts = [f"{noise(i, 80)} {'zorg' if i % 2 else 'fine'} {noise(-i, 40)}" for i in range(200)]
    labelled = docs_of(spark, texts).withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    model = toxicity.learn(labelled, labelled)
    odd = docs_of(spark, ["You ZORG, İ zorg!", None, "", "fine " * 50_000])
    got = toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()
    assert [tuple(s) for s in got[0]["spans"]] == [(4, 8), (12, 16)]
    assert [r["score"] >= 0.5 for r in got] == [True, False, False, False]
    assert [r["doc_id"] for r in toxicity.drop_toxic(odd, model).orderBy("doc_id").collect()] == [1, 2, 3]
    untaught = toxicity.learn(labelled, labelled.where("toxic = 0"))
    assert toxicity.score_toxicity(odd, untaught).agg(F.max("score")).first()[0] == 0.0


# packing

@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file()


def test_token_ids_equal_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ours, theirs = packing.TextEncoder(definition), Tokenizer.from_str(definition)
    pick = random.Random(8)
    texts = ["", " ", "a  b", "x\n\n y", "it's <|endoftext|> 12", "　é 漢字"] + \
        ["".join(pick.choices("ab 's\n\t1é.漢  '", k=40)) for _ in range(2000)]
    for text in texts:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_are_optimal():

    pick = random.Random(9)
    for _ in range(300):
        places = np.cumsum([0] + [pick.randint(1, 9) for _ in range(pick.randint(1, 9))])
        costs = np.array([0.0] + [pick.choice([0.0, 3.0]) for _ in places[1:]])
        cost = lambda cuts: sum(12 - int(places[b] - places[a]) + costs[b] for a, b in zip(cuts, cuts[1:]))
        options = [[0, *[i for i in range(1, len(places) - 1) if pattern >> i & 1], len(places) - 1] for pattern in range(1 << len(places))]
        options = [o for o in options if all(places[b] - places[a] <= 12 for a, b in zip(o, o[1:]))]
        assert cost(packing.choose_cuts(places, costs, 12)) == min(map(cost, options))


def test_pieces_rebuild_every_document(spark, tokenizer_file):
    texts = [None, "", "One. Two. " * 3000, "word " * 5000, *[noise(i, 50 * i) for i in range(60)], "same", "same"]
    docs = docs_of(spark, texts).repartition(3)
    rows = packing.pack_documents(docs, tokenizer_file, 512).collect()
    encoder = packing.TextEncoder(open(tokenizer_file, encoding="utf-8").read())
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = b"".join(part for _, part, _ in sorted(pieces[i]))
        assert ids == encoder.encode(text or "").tobytes() + b"\1\0\0\0" and len(ids) // 4 == pieces[i][0][2]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(len(b) for p in pieces.values() for _, b, _ in p) / 4 > 0.9 * 512 * len(sequences)


def test_only_sentences_longer_than_a_window_are_cut_within(spark, tokenizer_file):
    pick = random.Random(11)
    texts = [" ".join("word " * pick.randint(3, 90) + "end." for _ in range(40)) for _ in range(8)] + ["word " * 1000]
    encoder = packing.TextEncoder(open(tokenizer_file, encoding="utf-8").read())
    ids = [encoder.encode(t) for t in texts]
    starts = [(r["doc_id"], r["start"]) for r in packing.pack_documents(docs_of(spark, texts), tokenizer_file, 256).collect()]
    within = {doc for doc, start in starts if start and not encoder.ends_sentence[ids[doc][start - 1]]}
    assert within == {8} and len(starts) > 60


def test_fold_is_the_crc_of_the_digits(spark):
    import zlib
    got = spark.range(50).select("id", fold("id", 4).alias("f")).collect()
    assert all(r["f"] == zlib.crc32(str(r["id"]).encode()) % 4 for r in got)


def test_empty_tables(spark, tokenizer_file):
    empty = docs_of(spark, ["x"]).where("false")
    assert packing.pack_documents(empty, tokenizer_file).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert pii.find_identifiers(empty).count() == 0
    assert language.identify_language(empty, language.learn_profiles(empty)).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.learn(empty, empty.withColumn("toxic", F.lit(1)))).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_a_toxic_span_anywhere_in_a_long_text_is_learned_from(spark):
    filler = lambda n: " ".join(f"word{chr(97 + i % 26)}" for i in range(n))
    # Made-up insults at the end of long texts.
    texts = [(i, f"{filler(400 + i)} vile grubby knave" if i % 2 else filler(400 + i), i % 2) for i in range(300)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts], "doc_id long, toxic int")
    seen = []
    fit = toxicity.fit_field
    toxicity.fit_field = lambda found: seen.append(found) or fit(found)
    try:
        model = toxicity.learn(docs, labels)
    finally:
        toxicity.fit_field = fit
    assert any(any(features) and toxic for features, toxic in seen[0])
    assert sum(len(features) * n for (features, _), n in seen[0].items()) == sum(len(toxicity.lower_words(t)) for _, t, _ in texts)
    assert model.emission.max() > 0 and model.score(f"vile grubby knave {filler(300)}")[0] > 0.5 > model.score(filler(300))[0]


def test_stages_keep_columns_whatever_their_names(spark):
    names = ["_key", "key", "row", "_kept", "_spans", "spans", "row_key"]
    docs = spark.createDataFrame([(1, "mail me at ann@example.org", *names), (2, "mail me at ann@example.org", *names)],  # made up
                                 ["doc_id", "text", *names])
    kept = simhash.drop_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns and [tuple(r)[2:] for r in kept.collect()] == [tuple(names)]
    masked = pii.redact(docs, pii.find_identifiers(docs))
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(i, "mail me at [EMAIL]", *names) for i in (1, 2)]


def test_training_texts_without_words_make_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "12 34"), (2, "56"), (3, "a plain text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.learn(docs, labels)).count() == 3
