"""Filters documents by measures of their text, with limits that follow each language and source.

Measures are word length, symbols, repeated lines and repeated five-word windows.
For every language and source, quantile sketches of each measure give an outer fence:
the upper quartile plus ``reach`` times the distance between the quartiles, or
times that from the median to the ninth decile if this is wider, both in the group and
in its whole language.  (Most texts have no symbols or repeats, so their quartiles are often equal.)  Sketches of thin
groups are merged into those of their language, and then of the corpus, until ``least_rows``
rows stand behind a limit.

No limit is below the share that a single symbol or repeat makes in a short text of the group,
one at the lowest decile of length.  What a text may hold is its length times the limit, plus the
square root of that, by which counts of so rare events vary by chance.  So a long clean text may hold a few
symbols, in proportion, while table debris fails at any length.  All steps are DataFrame expressions.

Cases: a null text has no words and fails.  Null languages and sources are groups
of their own.  Repeated rows are measured each.  An empty table gives an empty one.  Columns other than
``doc_id``, ``text``, ``lang`` and ``source`` are not read.  A text of any length is measured whole, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20

MEASURES = ["word_length", "symbol_share", "repeated_line_share", "repeated_word_share"]
#: What a share counts, out of what, and how much one event adds: a repeated window covers its words twice.
COUNTED = {"symbol_share": ("n_symbols", "word_chars", 1), "repeated_line_share": ("n_dup_lines", "n_lines", 1), "repeated_word_share": ("n_repeat_words", "n_words", 2 * WINDOW)}
SKETCHED = [*MEASURES, *[length for _, length, _ in COUNTED.values()]]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def measure(docs: DataFrame) -> DataFrame:
    """Counts over the words and lines of each whole text."""
    text = F.coalesce("text", F.lit(""))
    full_line = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c")) != "")
    rows = docs.select("doc_id", "lang", "source", F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), full_line.alias("lines"))
    rows = rows.select(
        "doc_id", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    window = F.transform(F.col("hashes"), lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    rows = rows.withColumn("windows", F.slice(window, F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))).drop("hashes")
    # Most texts repeat no window, and are done after one look at the distinct ones.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("sorted", placed).drop("windows")
    same = lambda x, k: F.get("sorted", k - 1)["h"].eqNullSafe(x["h"]) | F.get("sorted", k + 1)["h"].eqNullSafe(x["h"])
    rows = rows.withColumn("starts", F.sort_array(F.transform(F.filter("sorted", same), lambda x: x["i"]))).drop("sorted")
    covered = _sum(F.transform("starts", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - x, F.lit(WINDOW)))))
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def _shares(rows: DataFrame) -> DataFrame:
    part = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    return rows.select(
        "*", part("word_chars", "n_words").alias("word_length"), part("n_symbols", "word_chars").alias("symbol_share"),
        part("n_dup_lines", "n_lines").alias("repeated_line_share"), part("n_repeat_words", "n_words").alias("repeated_word_share"))


def adaptive_limits(rows: DataFrame, reach: float = 3.0, least_rows: int = 200) -> DataFrame:
    """The most that each measure may be, by language and source."""
    level = lambda keys, rows, merge: rows.groupBy(*keys).agg(*[merge(m).alias(m) for m in SKETCHED], F.sum("n").alias("n"))
    own = level(["lang", "source"], rows.where("n_words > 0").withColumn("n", F.lit(1)), lambda m: F.kll_sketch_agg_double(F.col(m).cast("double")))
    merged = lambda m: F.kll_merge_agg_double(m)
    lang, everything = level(["lang"], own, merged), level([], own, merged)
    rename = lambda df, tag: df.select(*[F.col(c).alias(f"{tag}_{c}") for c in df.columns])
    rows = own.join(rename(lang, "lang"), F.col("lang").eqNullSafe(F.col("lang_lang"))).join(rename(everything, "all"), F.lit(True))

    at = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))

    def sketches(m: str) -> tuple[Column, Column]:
        wide = F.when(F.col("lang_n") >= least_rows, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))
        return F.when(F.col("n") >= least_rows, F.col(m)).otherwise(wide), wide

    def limit(m: str) -> Column:
        near, wide = sketches(m)
        spread = F.greatest(at(near, 0.75) - at(near, 0.25), F.least(*[at(s, 0.9) - at(s, 0.5) for s in (near, wide)]))
        most = at(near, 0.75) + reach * spread
        if m in COUNTED:
            _, length, unit = COUNTED[m]
            most = F.greatest(most, unit / F.greatest(at(sketches(length)[0], 0.1), F.lit(1.0)))
        return most.alias(f"most_{m}")

    return rows.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *[limit(m) for m in MEASURES])


def judge_quality(docs: DataFrame, reach: float = 3.0, least_rows: int = 200) -> DataFrame:
    """Per document its counts, whether it fails the fixed rules, and whether it is kept."""
    rows = _shares(Scratch(docs.sparkSession, "quality").save(measure(docs), "measures"))
    limits = adaptive_limits(rows, reach, least_rows)
    rows = rows.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        count, length, unit = COUNTED.get(m, (m, None, 0))
        most = F.col(f"most_{m}") * F.col(length) if length else F.col(f"most_{m}")
        within = within & F.coalesce(F.col(count) <= most + F.sqrt(most * unit), F.lit(True))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(*counts, failed.alias("base_failed"), (~failed & within).alias("kept"))


def quality_report(spark, folder: str) -> DataFrame:
    """Quality verdicts on the stored documents."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
