"""Operators that compare documents with one another, and the pipeline, against brute force."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlake.llm import decontamination, sharding, simhash
from gridlake.llm.components import connected_components
from gridlake.llm.corpus import read

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None, None, 0, "clash") for i, t in enumerate(texts)], DOCS)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(words))


def closure(nodes, near):
    """The smallest node that each one reaches, by comparing all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)] \
        + [(pick.randint(300, 360), pick.randint(300, 360)) for _ in range(45)]
    pairs = {*edges, *[(b, a) for a, b in edges]}
    want = closure({n for a, b in edges if a != b for n in (a, b)}, lambda a, b: (a, b) in pairs)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == want and len(got) == len(want)


def test_links_join_all_close_fingerprints(spark):
    pick = random.Random(2)
    codes = {0, (1 << 64) - 1, *[1 << i for i in range(12)]}
    for _ in range(40):
        code = pick.getrandbits(64)
        for _ in range(6):
            codes.add(code)
            for _ in range(pick.randint(1, 4)):
                code ^= 1 << pick.randrange(64)
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    links = simhash.near_links(spark.createDataFrame([(signed(c),) for c in codes], "code long"), 3).collect()
    linked = {(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in links}
    near = lambda a, b: (a ^ b).bit_count() <= 3
    want = closure(codes, near)
    assert closure(codes, lambda a, b: (a, b) in linked or (b, a) in linked) == want


def test_a_crowded_shard_is_split_without_losing_links(spark):
    pick = random.Random(12)
    centre, codes = pick.getrandbits(64), set()
    while len(codes) < 600:
        code = centre
        for bit in pick.sample(range(64), pick.randint(0, 7)):
            code ^= 1 << bit
        codes.add(code)
    frame = spark.createDataFrame([(simhash.signed(c),) for c in codes], "code long")
    near = lambda a, b: (a ^ b).bit_count() <= 3
    want = closure(codes, near)
    whole, split = (simhash.shards(frame, 3, crowd).groupBy("mask", "part").count().agg(F.max("count")).first()[0]
                    for crowd in (1000, 20))
    assert split < whole
    for crowd in (1000, 20):
        links = {(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.near_links(frame, 3, crowd).collect()}
        assert closure(codes, lambda a, b: (a, b) in links or (b, a) in links) == want


def test_split_shards_are_bounded():
    coarse = simhash.block_masks(list(range(64)), 5, 2)
    for mask in coarse:
        rest = [bit for bit in range(64) if not mask >> bit & 1]
        assert max(64 - (mask | m).bit_count() for m in simhash.block_masks(rest, 8, 5)) <= 15


def test_fingerprint_bits_match_a_plain_count(spark):
    import xxhash
    for text in ["a b", "One two  three x four", prose(3, 50)]:
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").split(" ") if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, 3) == want
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0


def test_near_duplicate_groups(spark):
    base = prose(4, 300)
    texts = [None, "", "one", base, base, base + " tail", prose(5, 300), prose(6, 40_000), "one"]
    docs = docs_of(spark, texts)
    codes = [simhash.simhash(t, 3) for t in texts]
    want = closure(range(len(texts)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 3).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame([(None, "one", None, None, 0, "")], DOCS))
    kept = simhash.drop_near_duplicates(twice, 3, 3)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns


def edit_distance(item, text):
    """The smallest distance of ``item`` to any part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_edited_items_are_found_and_measured(spark):
    pick = random.Random(7)
    items = [(i, prose(100 + i, 30)) for i in range(8)] + [(8, None), (9, "  "), (0, prose(100, 30))]
    texts = [None, "", prose(8, 400)]
    for n in range(40):
        passage = list(items[n % 8][1])
        for _ in range(pick.randint(0, 22)):
            at = pick.randrange(len(passage))
            passage[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "Y"])
        texts.append(f"{prose(n, 30)}\n{''.join(passage)}  {prose(-n, 30)}")
    got = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.contaminated(
        docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, item in items[:8]:
            distance = edit_distance(item, decontamination.normal(text))
            if distance <= int(len(item) * decontamination.ERROR_SHARE):
                want[d, i] = distance
    assert got == want and len(want) > 20
    kept = decontamination.drop_contaminated(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_capacity_is_the_smallest(spark):
    from itertools import combinations
    pick = random.Random(8)
    for _ in range(200):
        sizes = [pick.choice([1, 2, 5, 30]) for _ in range(pick.randint(0, 8))]
        cuts = sharding.minimax_cuts(sizes, 3)
        largest = lambda c: max(sum(sizes[a:b]) for a, b in zip([0, *c], [*c, len(sizes)]))
        assert cuts == sorted(cuts) and len(cuts) == 2
        assert largest(cuts) == min(largest(sorted(c)) for c in combinations(list(range(len(sizes) + 1)) * 2, 2))


def test_shards_keep_copies_together(spark):
    texts = [None, "", *[prose(i % 150, 20) for i in range(600)]]
    rows = sharding.shard_documents(docs_of(spark, texts), 4).collect()
    home, slots, sizes = {}, {}, {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert home.setdefault(text, r["shard"]) == r["shard"] and r["size"] == len(text.encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 4 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert sharding.shard_documents(docs_of(spark, texts).where("false"), 4).count() == 0


@pytest.mark.parametrize("root", ["odd", "sf0.001"])
def test_pipeline_stages(spark, data_dir, root):
    root = os.path.join(data_dir, root)
    docs = read(spark, root, "documents").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).cache()
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        assert 0.8 * docs.count() < kept.count() <= docs.count()
        if name != "personal_data":
            assert kept.exceptAll(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
