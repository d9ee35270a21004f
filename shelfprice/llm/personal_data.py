"""Finds e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Strict patterns with their checks (number range, card checksum, count of digits)
give the base spans, which are always reported; strict matches that fail their check never are.
Wider patterns propose more: addresses written out with "at" and "dot", and phone numbers
without a country code.  Boosted trees judge these proposals by format and by the text around
them.

The trees learn from three kinds of examples.  EXAMPLES, which are part of this module, are short
texts with a known answer: contacts on one side, and number series, part numbers, measures and
broken sentences on the other.  The corpus adds its own base spans, rewritten in the wider forms
in their own surroundings, and proposals that can't be right, since they are part of a longer number or reach
over two sentences.  Each kind counts as much in total as the EXAMPLES do, so a corpus of any size gets its
say and none drowns the others.  A proposal is added if its score reaches the threshold from
which ``precision`` of the examples of its kind are right; those from the corpus are of documents
that the trees haven't seen.  All steps are DataFrame expressions.

Positions count code points; ends are exclusive.  Cases: a null text is empty.
A text without a span has counts of 0 and an empty list.  Repeated rows
all get the same result.  An empty table gives an empty one.  Columns other than ``doc_id``
and ``text`` are not read.  A text of any length is searched whole, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.boosting import Pattern, calibrated_threshold, fit, model_score, score_column
from shelfprice.llm.scratch import Scratch

KINDS = ["email", "ip", "card", "phone"]

#: Strict patterns.  Possessive repeats and the checks of what stands before keep them linear on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Wider patterns, which may overlap the strict ones and each other.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{2,63}+){1,4}",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

#: A text in which this isn't found has no match of the pattern.
NEEDS = {
    (True, "email"): "@",
    (True, "ip"): r"[0-9]\.[0-9]",
    (True, "card"): r"[0-9](?:[\x20-]?[0-9]){15}",
    (True, "phone"): r"\+[0-9]",
    (False, "email"): r"@|\(at\)|\[at\]",
    (False, "phone"): r"[0-9]{3}[ .-][0-9]{4}",
}
CONTEXT = 24
FEATURES = 14
ASKS_FOR = r"(?i)\b(?:(?:e-?)?mail|phone|tel|telephone|telefon|call|dial|ring|fax|text|mobile|contact|kontakt|reach|write|address|adresse)\b(?:\s\w{1,4})?\W*$"
NAMES_A_THING = r"(?i)\b(?:part|serial|model|order|invoice|item|number|no|nr|sku|id|isbn|code|version|page|row|rows|size|sizes|sold|between|of|about|from|scored?)\b\W*$"
UNIT = r"(?i)^\s?(?:units?|pieces|pcs|items|rows|points|times|people|copies|words|bytes|pixels|wide|high|long|deep|px|mm|cm|km|kg|dollars|euros?|percent)\b"

#: Texts with a known answer, made up: reserved domains and unused numbers.
EXAMPLES = {
    True: [
        "call 555-010-2000 now", "phone: (555) 010-1234", "tel. 555.010.4321", "reach us: 555 010 1234", "Fax 555 010 7788.", "text me 555-010-9137", "555-010-1234", "(555) 010 4410 after six",
        "ask Jo, 555-010-6161, for keys", "write to jo (at) site (dot) org", "jo.doe [at] site [dot] org", "mail: info (at) site.org", "jo(at)site(dot)org", "contact sales [at] shop.example.com today", "e-mail jo @ site.org",
        "ann [at] site [dot] org knows more", "call Ann on 555 010 2299 today", "her number is 555-010-8080 if needed",
    ],
    False: [
        "sold 200 300 4000 units", "rows 512 768 1024 wide", "Part number 555 123 4567", "order no. 123-456-7890", "between 100 200 3000 people", "the series 128 256 1024 goes on", "we saw 120 340 5600 birds", "invoice 300.400.5000",
        "about 450 600 1200 euros", "model 700-800-9000 is out", "serial 111 222 3333", "in 250 500 1000 steps", "we met @ home.It was late", "lunch (at) noon. Then home", "see you @ work.Bye now", "price @ 20.50 each", "stand (at) gate.Then left", "3 pens @ shop.We paid",
    ],
}


def _found(text: Column, kind: str, strict: bool) -> Column:
    """Matches of a pattern, each with the text between it and the one before."""
    pattern = (STRICT if strict else WIDE)[kind]
    gaps = F.split(text, pattern, -1)
    match = lambda m, i: F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("i"), m.alias("value"), F.get(gaps, i).alias("gap"), F.substring(F.get(gaps, i + 1), 1, CONTEXT).alias("after"))
    return F.when(text.rlike(NEEDS[strict, kind]), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), match))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the card checksum holds: every second digit from the right counts double, by its digit sum."""
    each = F.split(F.reverse(digits), "")
    value = F.transform(F.filter(each, lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(value, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    in_range = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == "ip", in_range)
        .when(kind == "card", F.length(digits).between(16, 19) & passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True))


def _impossible() -> Column:
    """Whether a wider match is part of a longer number, or reaches over two sentences."""
    longer = (F.col("before").rlike(r"[0-9][ .-]?$") & ~F.col("before").rlike(r"(?:^|[^0-9])1[ .-]$")) | F.col("after").rlike(r"^[ .-]?[0-9]")
    return F.when(F.col("kind") == "phone", longer).otherwise(F.col("value").rlike(r"\. "))


def _rewritten(rows: DataFrame) -> DataFrame:
    """Base e-mail addresses and phone numbers as they would stand in a wider form."""
    email = F.regexp_replace(F.regexp_replace("value", "@", " (at) "), r"\.", " (dot) ")
    mark = F.get(F.array(F.lit(" "), F.lit("-"), F.lit(".")), F.pmod(F.xxhash64("value"), F.lit(3)).cast("int"))
    phone = F.regexp_replace(_digits(F.col("value")), "^[0-9]*([0-9]{3})([0-9]{3})([0-9]{4})$", "$1 $2 $3")
    rows = rows.where("base and kind in ('email', 'phone')")
    return rows.withColumn("value", F.when(F.col("kind") == "email", email).otherwise(F.replace(phone, F.lit(" "), mark)))


def _features() -> Column:
    """What a wider match looks like, and what stands around it."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    asked = [
        F.col("kind") == "email", value.rlike(r"\(at\)|\[at\]"), value.rlike(r"\(dot\)|\[dot\]"), value.rlike(r"\. |\.[A-Z]"), value.rlike(r"[a-z]{2}$"), value.rlike(r"^\(|[0-9][.-]"),
        value.rlike(r"0\D+[0-9]{2}0\D+[0-9]{3}0$"), before.rlike(ASKS_FOR), before.rlike(NAMES_A_THING), before.rlike(r"[0-9][ .,x-]*$"), before.rlike(r"(?:^|\s)$"),
        after.rlike(UNIT), after.rlike(r"^[ .,x-]*[0-9]"), after.rlike(r"^(?:$|[.,;:!?)])"),
    ]
    return F.array(*[F.coalesce(x, F.lit(False)) for x in asked]).alias("features")


def _candidates(found: DataFrame) -> DataFrame:
    """One row per match with its place, whether it is a base span, and what it overlaps."""
    rows = found.select("row_key", F.explode("found").alias("m")).select("row_key", "m.*").dropDuplicates(["row_key", "kind", "strict", "i"])
    up_to = Window.partitionBy("row_key", "kind", "strict").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("gap") + F.length("value")).over(up_to)
    rows = rows.select("row_key", "kind", "strict", "value", "after", F.substring("gap", -CONTEXT, CONTEXT).alias("before"), (end - F.length("value")).alias("start"), end.alias("end"))
    rows = rows.withColumn("base", F.col("strict") & _valid(F.col("kind"), F.col("value")))

    def overlaps_base() -> Column:
        order = Window.partitionBy("row_key").orderBy("start", "end", "strict")
        before = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
        after = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
        return F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))

    return rows.withColumn("covered", overlaps_base())


def _matches(text: Column) -> Column:
    empty = F.filter(_found(F.lit("1.1.1.1"), "ip", True), lambda m: F.lit(False))
    return F.concat(*[F.coalesce(_found(text, kind, strict), empty) for strict, kind in NEEDS])


def _known(rows: DataFrame, right: Column, source: str, calibrates: Column) -> DataFrame:
    """Counts of examples by what the trees see of them."""
    rows = rows.select("kind", _features(), right.alias("right"), calibrates.alias("calibrates"), F.lit(source).alias("source"))
    return rows.groupBy("source", "kind", "features", "right", "calibrates").agg(F.count("*").alias("n"))


def _train(rows: DataFrame, precision: float) -> tuple[float, list, dict[str, float]]:
    """The trees, fitted on EXAMPLES and two thirds of the documents, and a threshold for each kind from the others."""
    listed = F.array(*[F.struct(F.lit(t).alias("text"), F.lit(right).alias("right")) for right, texts in EXAMPLES.items() for t in texts])
    shown = rows.sparkSession.range(0, 1, 1, 1).select(F.posexplode(listed).alias("row_key", "x")).select("row_key", "x.*")
    shown = shown.select("right", F.explode(_matches(F.col("text"))).alias("m")).select("right", "m.*", F.col("m.gap").alias("before")).where("not strict")
    fold = F.pmod(F.xxhash64("row_key"), F.lit(3)) == 0
    known = _known(shown, F.col("right"), "shown", F.lit(None).cast("boolean"))
    known = known.union(_known(_rewritten(rows), F.lit(True), "rewritten", fold)).union(_known(rows.where(~F.col("strict") & ~F.col("covered") & _impossible()), F.lit(False), "impossible", fold))
    seen = known.collect()  # one row for each combination of features at most
    wanted = len(EXAMPLES[True] + EXAMPLES[False])

    def part(calibrates: bool) -> list[tuple[str, Pattern]]:
        """Examples of one fold, each source weighted to the same total; shown ones belong to both."""
        chosen = [r for r in seen if r["calibrates"] in (None, calibrates)]
        total = {source: sum(r["n"] for r in chosen if r["source"] == source) for source in {r["source"] for r in chosen}}
        weigh = lambda r: min(1.0, wanted / total[r["source"]]) * r["n"]
        return [(r["kind"], Pattern(tuple(r["features"]), weigh(r), weigh(r) * r["right"])) for r in chosen]

    start, model = fit([p for _, p in part(False)])
    judged = [(kind, (model_score(start, model, p.features), p.rows, p.positive)) for kind, p in part(True)]
    return start, model, {kind: calibrated_threshold([x for k, x in judged if k == kind], precision) for kind in WIDE}


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by kind as in KINDS, then by start."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(name, s["k"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Per document the number of base spans of each kind, their checksum, and all spans as text."""
    scratch = Scratch(docs.sparkSession, "personal-data")
    found = _matches(F.coalesce("text", F.lit("")))
    docs = scratch.save(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), found.alias("found")), "found")
    rows = scratch.save(_candidates(docs), "candidates")
    start, model, thresholds = _train(rows, precision)

    least = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(x)) for kind, x in thresholds.items()])
    proposed = rows.where(~F.col("strict") & ~F.col("covered") & ~_impossible()).withColumn("features", _features())
    score = score_column(start, model, [F.get("features", F.lit(i)) for i in range(FEATURES)])
    added = proposed.where(score >= least).drop("features")
    earlier = Window.partitionBy("row_key").orderBy("start", F.desc("end"), "kind", "strict").rowsBetween(Window.unboundedPreceding, -1)
    added = added.withColumn("taken", F.max("end").over(earlier)).where("taken is null or taken <= start").drop("taken")

    span = F.struct((F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")) - 1).cast("int").alias("k"), "start", "end")
    count = lambda k: F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}")
    spans = rows.where("base").union(added).groupBy("row_key").agg(*[count(k) for k in KINDS], _listed(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"), _listed(F.collect_list(span)).alias("spans"))
    out = docs.select("doc_id", "row_key").join(spans, "row_key", "left")
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS]
    return out.select("doc_id", *counts, F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span of ``find_personal_data`` replaced by its kind in brackets."""
    parts = F.transform(F.filter(F.split(spans, ","), lambda s: s != ""), lambda s: F.split(s, ":"))
    ordered = F.sort_array(F.transform(parts, lambda p: F.struct(F.get(p, 1).cast("int").alias("start"), F.get(p, 2).cast("int").alias("end"), F.get(p, 0).alias("kind"))))
    before = lambda s, i: F.concat(F.substring(text, F.coalesce(F.get(ordered, i - 1)["end"], F.lit(0)) + 1, F.greatest(s["start"] - F.coalesce(F.get(ordered, i - 1)["end"], F.lit(0)), F.lit(0))), F.lit("["), s["kind"], F.lit("]"))
    return F.concat(F.array_join(F.transform(ordered, before), ""), F.substring(text, F.coalesce(F.get(ordered, F.size(ordered) - 1)["end"], F.lit(0)) + 1, F.length(text)))


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data in the stored documents."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
