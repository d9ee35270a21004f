"""Names the language of a text by error-correcting output codes over byte trigrams.

Every language has a codeword of +1 and -1.  One linear classifier for each bit
predicts it from the text's hashed byte trigrams; the language whose codeword
loses least against all predictions wins, each bit counting by how well it was
learned.  A text between two codewords is marked as ambiguous.

The classifiers are fitted on about ``train_rows`` labelled rows for each
language, chosen by a hash of their id, with whole texts; with fewer rows, on
all of them.  Everything else covers all rows.

Cases: a null text, or one without a letter, is ``und`` with score 0.  Rows
without a label are never learned from.  With no labelled row at all, every
text is ``und``; with one language, all others are that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import small_batches
from shelfprice.llm.words import slices, text_bytes

BUCKET_BITS = 12
SLICE_BYTES = 1 << 20
SLICE_ROWS = 256
TRAIN_ROWS = 500
UNKNOWN = "und"
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to six languages get every way to part them in two; more get random
    columns, the best of several draws by the least distance between two rows.
    """
    if n <= 6:
        splits = [k for k in range(1, 2 ** (n - 1))] or [0]
        return np.array([[1 if i == 0 or not k >> (i - 1) & 1 else -1 for k in splits] for i in range(n)], np.float32)
    bits = int(np.ceil(10 * np.log2(n)))
    draws = (np.random.default_rng(seed).choice([-1, 1], (n, bits)) for seed in range(50))
    return max(draws, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(n))).astype(np.float32)


def features(texts: pa.Array) -> np.ndarray:
    """A unit vector of hashed byte trigrams for each lower-case text; all that isn't a letter counts as a space."""
    data, offsets = text_bytes(texts)
    size, n = 1 << BUCKET_BITS, len(texts)
    letters = np.concatenate([[0], _LETTERS[data], [0]]).astype(np.uint32)
    if not len(data):
        return np.zeros((n, size), np.float32)
    trigram = (letters[:-2] * np.uint32(65536) + letters[1:-1] * np.uint32(256) + letters[2:]) * np.uint32(2654435769) >> np.uint32(32 - BUCKET_BITS)
    text = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount((text * size + trigram)[letters[1:-1] > 0], minlength=n * size).reshape(n, size)
    out = np.sqrt(counts, dtype=np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, column, SLICE_BYTES):
        for at in range(0, len(part), SLICE_ROWS):
            yield part.slice(at, SLICE_ROWS)


def _train_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches, "lower_text"):
        rows = features(part.column("lower_text")).astype(np.float16)
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "features"])


def _lower(text: Column) -> Column:
    return F.lower(text).alias("lower_text")


def train(rows: DataFrame, train_rows: int = TRAIN_ROWS, ridge: float = 0.1) -> Model | None:
    """Fits the bit classifiers on labelled rows (doc_id, text, lang)."""
    small_batches(rows.sparkSession)
    rows = rows.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(1e6 * min(1, train_rows / sizes[lang])) + 1)])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")]).select("lang", _lower(F.col("text")))
    sample = chosen.mapInArrow(_train_rows, "lang string, features binary").collect()
    langs = sorted({r["lang"] for r in sample})
    x = np.array([np.frombuffer(r["features"], np.float16) for r in sample], np.float32)
    codes = codewords(len(langs))
    own = np.array([langs.index(r["lang"]) for r in sample])
    share_of = 1 / np.bincount(own)[own]  # every language weighs the same
    scale = np.sqrt(share_of / share_of.mean())[:, None].astype(np.float32)
    scaled = x * scale
    weights = scaled.T @ np.linalg.solve(scaled @ scaled.T + ridge * np.eye(len(x), dtype=np.float32), codes[own] * scale)
    right = np.mean(np.sign(x @ weights) == codes[own], axis=0)
    return Model(langs, codes, weights.astype(np.float32), np.maximum(2 * right - 1, 0.01).astype(np.float32))


def decode(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its share of the likelihood, and whether the runner-up is close, for lower-case texts."""
    margins = (features(texts) @ model.weights)[:, None, :] * model.codes[None]
    loss = (np.maximum(0, 1 - margins) ** 2 * model.bit_weights).sum(2) / model.bit_weights.sum()
    likely = np.exp(-8 * (loss - loss.min(1, keepdims=True)))
    likely /= likely.sum(1, keepdims=True)
    best = likely.argmax(1)
    score = likely.max(1)
    others = np.where(np.arange(likely.shape[1]) == best[:, None], 0, likely).max(1)
    return best, score, others > 0.8 * score


def _predict(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "lower_text"):
            n = len(part)
            lang, score, unsure = np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool)
            known = np.asarray(part.column("has_letter").to_numpy(zero_copy_only=False), bool)
            if model and known.any():
                best, likely, close = decode(model, part.column("lower_text"))
                lang[known], score[known], unsure[known] = np.array(model.languages, object)[best[known]], likely[known], close[known]
            names = [c for c in part.schema.names if c not in ("lower_text", "has_letter")]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], pa.array(lang, pa.string()), pa.array(score), pa.array(unsure)], [*names, "lang_pred", "score", "ambiguous"])

    return run


def predict(rows: DataFrame, text: Column, model: Model | None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``ambiguous`` to the columns of ``rows``, read from ``text`` alone."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return rows.select("*", _lower(text), has_letter).mapInArrow(_predict(model), f"{schema}, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_languages(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Per document the predicted language, learned from the documents that aren't held out."""
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"), train_rows)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(rows, F.col("text"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def drop_unidentified(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """The documents in a language, all columns as they are: those without a letter, or between two languages, go."""
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"), train_rows)
    rows = docs.select(F.struct("*").alias("row"))
    return predict(rows, F.col("row.text"), model).where(f"not ambiguous and lang_pred <> '{UNKNOWN}'").select("row.*")


def language_report(spark, folder: str) -> DataFrame:
    """Languages of the stored documents."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
