"""Removes passages of three or more lines that another document, or the same one, showed before.

Every run of three consecutive lines is a window.  A window that occurs more
than once in the whole corpus is kept where it comes first, by ``doc_id`` and
then by place; the lines that its later occurrences cover are merged and
removed.  Single common lines stay, since one line alone makes no window.

Cases: blank lines are not counted and stay.  A text of fewer than three lines
has no window and stays as it is, a null text too.  Rows that repeat both
``doc_id`` and text count as one document, and all of them get its result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import Scratch

BLANK = " \t\r"


def _lines(text):
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK)) != "")


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """One row for each window: its document, its place, and 128 bits of hash."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _lines(F.col("text")).alias("lines")).where(F.size("lines") >= width)
    place = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("lines") - (width - 1)), lambda i: F.slice("lines", i, width))).alias("at", "window")
    return docs.select("doc_id", "text_key", place).select("doc_id", "text_key", "at", F.xxhash64("window").alias("h1"), F.xxhash64(F.lit(1), "window").alias("h2"))


def _with_repeats(docs: DataFrame, width: int) -> DataFrame:
    """Each input row as a struct ``row``, with the places of its windows that occurred before."""
    scratch = Scratch(docs.sparkSession, "line-dedup")
    windows = scratch.save(_windows(docs, width), "windows")
    owner = F.struct("doc_id", "text_key", "at")
    firsts = windows.groupBy("h1", "h2").agg(F.min(owner).alias("first"), F.max(owner).alias("last")).where("first < last")
    firsts = scratch.save(firsts.select("h1", "h2", "first"), "repeated")
    later = windows.join(firsts, ["h1", "h2"]).where(owner > F.col("first"))
    later = later.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("places")).select(F.col("doc_id").alias("id"), "text_key", "places")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_key"))
    return rows.join(later, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")), "left").select("row", "places")


def _without(width: int):
    @F.pandas_udf("string")
    def without(texts: pd.Series, places: pd.Series) -> pd.Series:
        def clean(text, starts):
            if text is None or starts is None or not len(starts):
                return text
            lines = text.split("\n")
            full = [i for i, line in enumerate(lines) if line.strip(BLANK)]
            drop = {i for start in starts for i in full[start : start + width]}
            return "\n".join(line for i, line in enumerate(lines) if i not in drop)

        return pd.Series([clean(t, p) for t, p in zip(texts, places)], dtype=object)

    return without


def _cleaned(docs: DataFrame, width: int) -> DataFrame:
    rows = _with_repeats(docs, width)
    return rows.withColumn("kept", F.when(F.col("places").isNull(), F.col("row.text")).otherwise(_without(width)("row.text", "places")))


def drop_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """The documents with later copies of passages cut out, all other columns as they are.

    A document of which no line is left is dropped.
    """
    rows = _cleaned(docs, width).where("places is null or length(btrim(kept, ' \\t\\r\\n')) > 0")
    return rows.select(*[F.col("kept").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Per document its lines that aren't blank, how many are removed, and the text that is left."""
    count = lambda text: F.coalesce(F.when(text.isNotNull(), F.size(_lines(text))), F.lit(0)).cast("long")
    rows = _cleaned(docs, width).select(F.col("row.doc_id").alias("doc_id"), count(F.col("row.text")).alias("n_lines"), count(F.col("kept")).alias("n_kept"), F.col("kept").alias("text"))
    return rows.select("doc_id", "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_removed"), "text")


def line_dedup_report(spark, folder: str) -> DataFrame:
    """Repeated passages in the stored documents."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
