"""Small made-up corpora for the tests: no text in them is real."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, item_id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def odd_texts():
    """Nulls, empty and blank texts, copies, near copies, shared passages, odd characters and one long text."""
    base, shared = prose(1, 120), prose(2, 50)
    near = base.split()
    near[60] = "changed"
    lines = "\n".join(prose(k, 9) for k in range(20, 26))
    texts = [None, "", " \t\n ", "word", "two words", base, base, " ".join(near), base.replace(" ", "  "), f"{prose(3, 40)} {shared}", f"{shared}\n{prose(4, 40)}", f"{shared} {shared}"]
    texts += [lines, f"{prose(5, 8)}\n{lines}\n{prose(6, 8)}", "ä ß     \U0001f600 é", "la " * 80, prose(7, 30_000), None, "\x00 zero", "Ünï cödé " * 12]
    return texts + [prose(k, 60) for k in range(100, 130)]


def odd_docs(spark, extra=True):
    """The odd texts with extra columns of clashing names, a null id, and one row repeated."""
    texts = odd_texts()
    rows = [(i, t, ["en", "de", None][i % 3], ["a", None][i % 2], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    rows += [(None, prose(9, 50), "en", "a", 1, "x", "y"), rows[5]]
    return spark.createDataFrame(rows, SCHEMA)
