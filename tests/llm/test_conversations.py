"""Conversation repair against a search of all edits.  All turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from shelfprice.llm.conversations import edit, repair, repair_conversations, summarize_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def plain_edits(turns):
    """Tries every choice of edits, with up to as many insertions as could ever help."""
    best = (10**9, "")
    options = [[("D", "", 3)] + ([] if gone else [("K", role, left), ("R", "u", 2 + left), ("R", "a", 2 + left)]) for role, gone, left in turns]
    for chosen in product(*options):
        for inserted in product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1):
            roles = inserted[0] + "".join(c[1] + i for c, i in zip(chosen, inserted[1:]))
            if SOUND.fullmatch(roles):
                letters = "I" * len(inserted[0]) + "".join(c[0] + "I" * len(i) for c, i in zip(chosen, inserted[1:]))
                best = min(best, (sum(c[2] for c in chosen) + 2 * letters.count("I"), letters))
    return best


def made_up_turns(seed, n):
    rng = random.Random(seed)
    return [(rng.choice("suuaa "), rng.random() < 0.2, int(rng.random() < 0.3)) for _ in range(n)]


def test_edits_are_the_cheapest_and_least():
    for seed in range(80):
        turns = made_up_turns(seed, 4 if seed % 30 == 0 else seed % 4)
        assert edit(turns) == plain_edits(turns), turns


def test_sections_do_not_change_the_answer():
    for seed in range(60):
        turns = made_up_turns(seed, 40)
        assert edit(turns, 7) == edit(turns, 3) == edit(turns)


def test_a_long_conversation_is_repaired():
    turns = [("u", False, 0), ("a", False, 1)] * 3000
    assert edit(turns) == (3000, "K" * 6000)


def test_faults_and_repaired_turns():
    say = lambda turn, role, text: {"turn": turn, "role": role, "text": text}
    rows = [say(0, "system", "Be kind."), say(1, "user", "Hi!"), say(1, "user", "Hi!"), say(4, "assistant", "well"), say(5, None, " "), say(6, "assistant", "Bye.")]
    found = repair(rows)
    assert [found[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 3]
    assert (found["cost"], found["audit"]) == (9, "KKDDDK")
    assert found["turns"] == [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi!"}, {"role": "assistant", "text": "Bye."}]


def test_odd_tables(spark):
    schema = "conv_id long, turn int, role string, text string, cost string, rows string"
    rows = [(1, None, "user", "Hello.", "x", "y"), (1, 0, "assistant", "Hi.", "x", "y"), (2, 5, None, None, "x", "y"), (None, 1, "user", "Alone.", "x", "y"), (3, 1, "tool", "?", "", "")]
    turns = spark.createDataFrame(rows, schema)
    found = {r["conv_id"]: r for r in summarize_repairs(repair_conversations(turns.where("conv_id is null or conv_id != 3")), turns).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1]["audit"] == "KK" and found[1]["repaired_sha256"] == digest("user:Hello.\nassistant:Hi.")
    assert found[2]["audit"] == "D" and found[2]["blank"] == 1
    assert found[None]["audit"] == "KI" and found[None]["repaired_sha256"] == digest("user:Alone.\nassistant:")
    assert found[3]["audit"] == "" and found[3]["cost"] == 0 and found[3]["repaired_sha256"] == digest("")
    assert summarize_repairs(repair_conversations(turns.limit(0)), turns.limit(0)).count() == 0
