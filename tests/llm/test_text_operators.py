"""Each operator against a plain version of it, on small odd rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfprice.llm.decontamination import drop_contaminated, find_benchmark_text
from shelfprice.llm.line_dedup import drop_repeated_lines, repeated_lines
from shelfprice.llm.lm_scoring import score_documents
from shelfprice.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelfprice.llm.personal_data import find_personal_data, redact
from shelfprice.llm.quality_rules import judge_quality
from shelfprice.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import odd_docs, prose, words


@pytest.fixture(scope="module")
def docs(spark):
    return odd_docs(spark).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def as_bag(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_are_removed(docs, rows, window):
    seen = Counter(tuple(w[i : i + window]) for w in (words(t) for _, t in rows) for i in range(len(w) - window + 1))
    expected = []
    for doc_id, text in rows:
        w, drop = words(text), set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                drop.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in drop)
        expected.append((doc_id, len(w), len(drop), hashlib.sha256(kept.encode()).hexdigest()))
    assert as_bag(remove_repeated_passages(docs, window).drop("kept_text").collect()) == as_bag(expected)


def test_near_duplicate_groups_and_links(docs, rows):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = {i: {j for j in range(len(rows)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(rows))}
    assert any(links.values())
    found = find_near_duplicates(docs).select("doc_id", "group_id", "n_links").collect()
    assert as_bag((r["doc_id"], r["n_links"]) for r in found) == as_bag((rows[i][0], len(near)) for i, near in links.items())
    group = {r["doc_id"]: r["group_id"] for r in found}
    assert group[5] == group[6] == group[7] == group[8] == 5 and group[9] == 9 and group[0] == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] in (0, 1, 5, 6, 7, 8, 9)) == [0, 1, 5, 9]


def test_language_model_scores(docs, rows):
    counts, total = Counter(), sum(len(words(t)) for _, t in rows)
    for _, text in rows:
        w = words(text)
        counts.update(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    found = defaultdict(list)
    for r in score_documents(docs).collect():
        found[r["doc_id"]].append((r["n_words"], r["score"]))
    for doc_id, text in rows:
        w, score = words(text), 0.0
        for i in range(len(w)):
            most = min(3, i + 1)
            n = next((n for n in range(most, 0, -1) if counts[tuple(w[i - n + 1 : i + 1])] >= 2), 0)
            ratio = counts[tuple(w[i - n + 1 : i + 1])] / (counts[tuple(w[i - n + 1 : i])] if n > 1 else total) if n else 1 / total
            score += math.log10(ratio * 0.4 ** (most - max(n, 1)))
        assert found[doc_id][0] == (len(w), pytest.approx(score, abs=1e-6))


def test_benchmark_passages_are_found(spark, docs):
    passage = prose(2, 50).split()
    items = spark.createDataFrame([("7", " ".join(passage[10:30]).upper()), ("7", " ".join(passage[10:30]).upper()), ("8", "Two,words"), ("9", None), ("10", ""), ("11", prose(55, 30))], "item_id string, text string")
    for block_bytes in (1 << 25, 60):
        found = {r["doc_id"]: r for r in find_benchmark_text(docs, items, block_bytes=block_bytes).collect()}
        assert (found[9]["n_hit"], found[9]["n_items"], found[9]["longest_match"], found[9]["matches"][0]["doc_word"]) == (20, 1, 20, 50)
        assert (found[11]["n_hit"], found[4]["n_hit"], found[4]["items_sha256"]) == (40, 2, hashlib.sha256(b"8").hexdigest())
        assert not any(found[k]["contaminated"] for k in (0, 1, 2, 5, 16)) and found[0]["n_words"] == 0
    for block_bytes in (1 << 25, 60):
        kept = drop_contaminated(docs, items, block_bytes=block_bytes)
        assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_benchmark_items_without_an_id_count_as_hits(spark, docs):
    items = spark.createDataFrame([(None, " ".join(prose(2, 50).split()[10:30]))], "item_id string, text string")
    found = {r["doc_id"]: r for r in find_benchmark_text(docs, items).collect()}
    assert (found[9]["n_hit"], found[9]["contaminated"], found[9]["n_items"]) == (20, True, 0)
    assert drop_contaminated(docs, items).count() == docs.count() - 3


def test_later_copies_of_three_lines_go(docs, rows):
    found = {r["doc_id"]: r for r in repeated_lines(docs).collect()}
    assert found[12]["n_removed"] == 0 and (found[13]["n_lines"], found[13]["n_removed"]) == (8, 6)
    assert found[13]["text"] == f"{prose(5, 8)}\n{prose(6, 8)}"
    assert all(found[i]["text"] == t for i, t in rows if i != 13)
    assert drop_repeated_lines(docs).columns == docs.columns and drop_repeated_lines(docs).count() == docs.count()


def test_quality_counts_and_verdicts(docs, rows):
    found = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for doc_id, text in rows:
        w = words(text)
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert found[5]["kept"] and not found[0]["kept"] and not found[15]["kept"]


def test_symbol_limits_follow_the_group(spark):
    rows = [(i, prose(i, 40), "en", "plain") for i in range(250)] + [(1000, " ".join(w + "###" for w in prose(1, 40).split()), "en", "plain")]
    rows += [(2000 + i, " ".join(w + "##%" for w in prose(i, 40).split()), "en", "code") for i in range(250)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept[1000] and all(v for k, v in kept.items() if k != 1000)


def test_table_debris_fails_beside_clean_text(spark):
    clean = [(i, prose(i, 60), "en", "web") for i in range(300)]
    # Made up for the test: bars between words are about a tenth of all characters; one bar alone is no table.
    debris = [(1000 + i, " | ".join(prose(i, 60, "abcdefghijkl").split()[k] + "abcd" * (k % 2) for k in range(60)), "en", "web") for i in range(15)]
    rows = [*clean, *debris, (2000, prose(2000, 60) + " | end", "en", "web")]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {k for k, v in kept.items() if not v} == {i for i, *_ in debris}


def test_a_long_clean_text_may_hold_a_few_symbols(spark):
    clean = [(i, prose(i, 60), "en", "web") for i in range(300)]
    # Made up for the test: percent signs here and there in long prose, and long and short rows of a torn table.
    long = prose(5000, 5000).split()
    some = " ".join(w + ("%" if k % 700 == 5 else "") for k, w in enumerate(long))
    torn = [(3000 + n, " | ".join(prose(n, n).split()), "en", "web") for n in (30, 400, 4000)]
    rows = [*clean, (2000, some, "en", "web"), *torn]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[2000]["n_symbols"] == 8 and {k for k, r in found.items() if not r["kept"]} == {i for i, *_ in torn}


def test_personal_data(spark):
    # Made up for the test: reserved domains, test card numbers and unused phone numbers.
    texts = {
        1: "é\U0001f600 mail a.b+c@x-y.example.com. now", 2: "at 10.0.0.255, not 10.0.0.256 or 1.2.3", 3: "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        4: "call +1 (555) 010-9999 or +12", 5: None, 6: "", 7: "x" * 100_000 + "@", 8: "1 " * 50_000, 9: "a@b.cc_d@e.ff"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").union(spark.createDataFrame([(1, texts[1])]))
    found = find_personal_data(docs)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == 10
    expected = {1: "email:8:29", 2: "ip:3:13", 3: "card:5:24", 4: "phone:5:22", 5: "", 6: "", 7: "", 8: "", 9: "email:0:6,email:6:12"}
    strict = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    expected[9] = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(strict, texts[9]))
    assert {k: r["spans"] for k, r in rows.items()} == expected
    assert rows[2]["base_sha256"] == hashlib.sha256(b"ip:3:13").hexdigest() and rows[4]["n_phone"] == 1
    clean = docs.join(found.select("doc_id", "spans").distinct(), "doc_id").where("doc_id in (2, 3)").select("doc_id", redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r["doc_id"]: r["t"] for r in clean.collect()} == {2: "at [ip], not 10.0.0.256 or 1.2.3", 3: "card [card] not 4111 1111 1111 1112"}


def test_common_forms_of_personal_data_are_found(spark):
    # Made up for the test: reserved domains and unused phone numbers.
    asks = ["call ", "phone: ", "reach us: ", "write to "]
    texts = [f"{asks[i % 4]}+1 555 010 {1000 + i} or {asks[i // 4 % 4]}u{i}@site.example.org now" for i in range(150)]
    texts += [f"{asks[i % 4]}555-010-{2000 + i} now" for i in range(100)] + [f"{asks[i % 4]}name{i} (at) site (dot) org now" for i in range(100)]
    texts += [t for i in range(30) for t in (f"part 12 555 010 {3000 + i} 77", f"lunch{i} (at) noon. Then home")]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i in range(150, 350):
        start, kind = len(asks[(i - 150) % 4]), "phone" if i < 250 else "email"
        assert found[i] == f"{kind}:{start}:{len(texts[i]) - 4}"
    assert not any(found[i] for i in range(350, 410))


@pytest.mark.parametrize("contacts", [0, 400])
def test_numbers_that_only_look_like_contacts_stay(spark, contacts):
    """The same answers beside few contacts and many.  All made up: reserved domains and unused numbers."""
    wrong = ["We sold 200 300 4000 units", "rows 512 768 1024 wide", "Part number 555 123 4567", "we met @ home.It was late", "sizes 100 200 3000 mm", "10.0.0.256 and 4111 1111 1111 1112"]
    right = {"mail jo (at) site (dot) org please": "email:5:27", "call 555-010-1234": "phone:5:17", "Tel: (555) 010-9876, ask Jo": "phone:5:19"}
    many = [f"{['call', 'at', 'so'][i % 3]} +1 555 010 {1000 + i} or u{i}@site.example.org" for i in range(contacts)]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(list(enumerate([*wrong, *right, *many])), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(wrong) + len(right))] == [""] * len(wrong) + list(right.values())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([("1", prose(1, 12))], "item_id string, text string")
    for result in (remove_repeated_passages(none), find_near_duplicates(none), score_documents(none), find_benchmark_text(none, items), repeated_lines(none), judge_quality(none), find_personal_data(none)):
        assert result.count() == 0
