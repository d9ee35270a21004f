"""Periodic runs and fingerprint groups against plain versions, on small odd rows."""

import hashlib
import random
from collections import Counter

import pytest
import xxhash

from shelfprice.llm.fingerprints import group_by_fingerprint
from shelfprice.llm.periodic_runs import collapse_periodic_runs, summarize_runs
from tests.llm.corpus import SCHEMA, odd_docs, prose, words


def plain_runs(w, min_words, min_rounds):
    runs = {}
    for p in range(1, len(w) // min_rounds + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(min_words, min_rounds * p):
                runs.setdefault((i, j + p - i), p)  # periods rise, so the first one is the smallest
            i = j + 1
    return sorted((i, n, p) for (i, n), p in runs.items())


def plain_collapse(w, runs):
    drop = {k for i, n, p in runs for k in range(i + p, i + n)}
    return " ".join(x for k, x in enumerate(w) if k not in drop)


def periodic_texts():
    """Made-up texts: random ones over few words, which are full of runs, and runs inside runs."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    inner = "x x x x x y "
    texts += [inner * 9, f"{prose(1, 30)} {inner * 4} {prose(2, 30)}", "a " * 24, "a " * 23, (prose(5, 400) + " ") * 3, (prose(6, 12) + "\n") * 2]
    return texts + [f"{'la ' * 40}{'lo ' * 40}", "a b " * 12 + "a", ("q " * 30 + "r ") * 30]


@pytest.mark.parametrize("min_words, min_rounds", [(24, 3), (4, 2)])
def test_runs_equal_a_plain_search(spark, min_words, min_rounds):
    docs = odd_docs(spark).union(spark.createDataFrame([(1000 + i, t, "", "", 0, "", "") for i, t in enumerate(periodic_texts())], SCHEMA))
    rows = [r for r in docs.collect() if len(r["text"] or "") < 20_000]
    expected = Counter()
    for r in rows:
        w = words(r["text"])
        runs = plain_runs(w, min_words, min_rounds)
        expected[r["doc_id"], len(w), tuple(runs), plain_collapse(w, runs)] += 1
    found = [r for r in collapse_periodic_runs(docs, min_words, min_rounds).collect() if r["n_words"] < 20_000]
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["text"]) for r in found) == expected
    assert any(len(runs) > 1 for _, _, runs, _ in expected)


def test_run_summary(spark):
    text = " ".join(["a b"] * 20 + ["c"] + ["d e f"] * 20)
    found = summarize_runs(collapse_periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, found)) == [
        (1, 2, 0, 40, 2, 20000, digest("0,40,2\n41,60,3\n"), digest("a b c d e f")),
        (2, 0, None, None, None, None, digest(""), digest("")),
    ]
    assert summarize_runs(collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def plain_fingerprint(text):
    w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprint_groups_equal_a_plain_search(spark):
    base = prose(50, 900).split()
    near = [" ".join(base[:k] + ["Changed", str(k)] + base[k:]) for k in range(0, 900, 15)]
    docs = odd_docs(spark).union(spark.createDataFrame([(2000 - i, t, "", "", 0, "", "") for i, t in enumerate(near)], SCHEMA)).cache()
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        before = list(group)
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 2)
        if group == before:
            break
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    assert max(Counter(group).values()) > 5 and len({f for _, f in rows[-60:]}) > 5
    found = group_by_fingerprint(docs).collect()
    assert Counter(map(tuple, found)) == Counter((d, f"{f:016x}", least[g]) for (d, f), g in zip(rows, group))


def test_no_documents_have_no_groups(spark):
    assert group_by_fingerprint(spark.createDataFrame([], SCHEMA)).count() == 0
