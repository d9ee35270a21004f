"""Packing, sharding and language identification: exact round trips, laws and held-out accuracy."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm.language_id import codewords, drop_unidentified, identify_languages
from shelfprice.llm.packing import pack_documents, plan_sequences
from shelfprice.llm.sharding import assign_shards, schedule
from tests.llm.corpus import odd_docs, prose


def best_fit_decreasing(counts):
    gaps = []
    for x in range(len(counts) - 1, 0, -1):
        for _ in range(counts[x]):
            fits = [i for i, gap in enumerate(gaps) if gap >= x]
            if fits:
                gaps[min(fits, key=gaps.__getitem__)] -= x
            else:
                gaps.append(len(counts) - 1 - x)
    return len(gaps)


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once_and_few_sequences(seed):
    counts = np.bincount(np.random.default_rng(seed).integers(1, 65, 400), minlength=65)
    used, sequences = np.zeros(65, int), 0
    for times, pattern in plan_sequences(counts):
        assert times > 0 and sum(x * n for x, n in pattern.items()) <= 64
        sequences += times
        for x, n in pattern.items():
            used[x] += times * n
    assert (used == counts).all()
    assert sequences <= best_fit_decreasing(counts) + 3


def test_packed_pieces_hold_the_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_docs(spark)
    tokenizer, expected = Tokenizer.from_file(path), []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(r["doc_id"], k, s, len(ids[s : s + 128]), zlib.crc32(ids[s : s + 128].tobytes())) for k, s in enumerate(range(0, len(ids), 128))]
    rows = pack_documents(docs, path, 128).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert pack_documents(docs.limit(0), path).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [prose(k, random.Random(k).randint(1, 200)) for k in range(600)] + ["same text"] * 300 + [None, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for clash in ("bytes", "group", "shard", "size", "slot"):
        docs = docs.withColumn(clash, F.lit("clashes"))
    rows = assign_shards(docs, 6).collect()
    assert len(rows) == len(texts)
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert len({shard[k] for k in range(600, 900)}) == 1 and shard[900] == shard[902]
    slots, loads = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) <= 1.02 * min(loads.values())
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_largest_groups_go_to_the_least_loaded_shard():
    assert schedule({7: 1, 5: 1, 4: 1, 3: 1}, 2) == {7: {0: 1}, 5: {1: 1}, 4: {1: 1}, 3: {0: 1}}


@pytest.mark.parametrize("seed", range(20))
def test_groups_of_one_size_are_placed_as_if_one_by_one(seed):
    rng = random.Random(seed)
    shards = rng.randint(1, 7)
    counts = {rng.choice([rng.randint(1, 20), rng.randint(1, 3000)]): rng.choice([1, 2, rng.randint(1, 400)]) for _ in range(rng.randint(0, 12))}
    loads, expected = [0] * shards, {}
    for size in sorted(counts, reverse=True):
        taken = expected.setdefault(size, defaultdict(int))
        for _ in range(counts[size]):
            shard = loads.index(min(loads))
            loads[shard] += size
            taken[shard] += 1
    assert schedule(counts, shards) == expected


@pytest.mark.parametrize("n", [2, 4, 6, 12])
def test_codewords_differ_widely(n):
    codes = codewords(n)
    assert len({tuple(c) for c in codes}) == n
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= codes.shape[1] // 4


def test_languages_on_held_out_rows(spark):
    letters = {"xa": "abcdefgh", "xb": "ghijklmn", "xc": "éèàüstuv"}
    rows = [(i, prose(i, 30, letters[lang]), lang) for i, lang in enumerate(list(letters) * 150)]
    rows += [(1000, None, "xa"), (1001, "12 34 !!", "xa"), (1002, "", None), (1003, prose(3, 40, letters["xb"]).upper(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clashes"))
    found = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    unseen = [(found[i]["lang_pred"], lang) for i, _, lang in rows[:450] if found[i]["held_out"]]
    assert len(unseen) > 50 and sum(a == b for a, b in unseen) >= 0.98 * len(unseen)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xb"]
    kept = drop_unidentified(docs)
    assert kept.columns == docs.columns and kept.where("doc_id between 1000 and 1002").count() == 0 and kept.count() >= 445
    assert {r["lang_pred"] for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0
