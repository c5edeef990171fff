"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary n-gram classifier per bit
tells the languages with a 1 from those with a 0; a text gets the language
whose codeword loses least against the classifiers' margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlake.llm.textarrays import LOWER, SPACE, Texts, slices, texts_of
from bidlake.session import table_path

UNKNOWN = "und"
FEATURES = 1 << 16
GRAM = 4
HELD_OUT = 2

ASCII_LETTER = np.zeros(256, dtype=bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Lower-cased letters and all non-ASCII bytes; everything else reads as a space.
FOLD = np.where(ASCII_LETTER | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to five languages get every split into two groups; more get random
    splits, of several draws the one whose closest two codewords differ most.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]
        return np.array(splits, dtype=float).T
    draw = np.random.default_rng(seed)
    bits = 8 * int(np.ceil(np.log2(languages)))
    best, apart = None, -1
    for _ in range(50):
        half = np.where(np.arange(languages) % 2, 1.0, -1.0)
        code = np.stack([draw.permutation(half) for _ in range(bits)], axis=1)
        agree = code @ code.T - 2 * bits * np.eye(languages)
        if bits - agree.max() > apart:
            best, apart = code, bits - agree.max()
    return best


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of letters of all texts, and where each text's begin."""
    folded = FOLD[texts.data].astype(np.uint32)
    n = max(len(folded) - GRAM + 1, 0)
    code = np.zeros(n, np.uint32)
    for k in range(GRAM):
        code = code * np.uint32(257) + folded[k:k + n]
    code *= np.uint32(2654435761)
    code >>= np.uint32(16)
    # a gram counts if it lies in one text and does not begin with two spaces
    keep = (folded[:n] != 32) | (folded[1:n + 1] != 32)
    for k in range(1, GRAM):
        edge = texts.offsets[1:-1] - k
        keep[edge[(edge >= 0) & (edge < n)]] = False
    at = np.concatenate([[0], np.cumsum(keep)])
    return code[keep], at[np.minimum(texts.offsets, n)]


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values[first[i] : first[i + 1]] for every i."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    found = text_sums(ASCII_LETTER[texts.data], texts.offsets) > 0
    for i in np.flatnonzero(~found):
        raw = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
        found[i] = any(c.isalpha() for c in raw.decode("utf-8", "ignore"))
    return found


@dataclass
class LanguageModel:
    """Codewords with the weights, middle, spread and trust of each bit's classifier."""
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    trust: np.ndarray

    def evidence(self, texts: Texts) -> np.ndarray:
        """Mean log odds of each text's n-grams, per bit."""
        code, first = grams(texts)
        count = np.maximum(np.diff(first), 1)
        return np.stack([text_sums(w[code], first) / count for w in self.weights], axis=1)

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language (-1: no letter), score, and whether two codewords were close."""
        known = has_letter(texts)
        if len(self.languages) < 2:
            best = np.where(known, 0, -1) if self.languages else np.full(len(texts), -1)
            return best, (best >= 0).astype(float), np.zeros(len(texts), bool)
        margin = np.clip((self.evidence(texts) - self.middle) / self.spread, -3, 3)
        loss = np.stack([(self.trust * np.exp(-margin * word)).sum(axis=1) for word in self.code], axis=1)
        loss /= self.trust.sum()
        odds = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        odds /= odds.sum(axis=1, keepdims=True)
        ranked = np.sort(odds, axis=1)
        best = np.where(known, loss.argmin(axis=1), -1)
        return best, np.where(known, ranked[:, -1], 0.0), known & (ranked[:, -1] < 2 * ranked[:, -2])


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit one classifier per codeword bit on labelled texts."""
    names = sorted(set(languages))
    code = codewords(len(names))
    none = np.zeros(0)
    if len(names) < 2:
        return LanguageModel(names, code, np.zeros((0, FEATURES), np.float32), none, none, none)
    label = np.array([names.index(x) for x in languages])
    corpus = texts_of(pa.array(texts, pa.large_string()))
    counts = np.zeros((len(names), FEATURES))
    for at, part in slices(corpus):
        grams_here, first = grams(part)
        owner = np.repeat(label[at:at + len(part)], np.diff(first))
        for k in range(len(names)):
            counts[k] += np.bincount(grams_here[owner == k], minlength=FEATURES)
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    weights = np.stack([np.log(share[bit > 0].mean(axis=0)) - np.log(share[bit < 0].mean(axis=0))
                        for bit in code.T]).astype(np.float32)
    one = np.ones(len(weights))
    model = LanguageModel(names, code, weights, 0 * one, one, one)
    seen = np.concatenate([model.evidence(part) for _, part in slices(corpus)])
    side = code[label]
    high = np.array([seen[side[:, b] > 0, b].mean() for b in range(len(weights))])
    low = np.array([seen[side[:, b] < 0, b].mean() for b in range(len(weights))])
    model.middle, model.spread = (high + low) / 2, np.maximum((high - low) / 2, 1e-6)
    right = ((seen - model.middle) * side > 0).mean(axis=0)
    model.trust = np.maximum(2 * right - 1, 0.05)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT, F.lit(False))


def train_language_model(docs: DataFrame, per_language: int = 400, longest: int = 65_536) -> LanguageModel:
    """Fit on at most `per_language` labelled documents of each language.

    They are drawn by a hash of doc_id among labelled rows that are not held
    out and have at most `longest` bytes, so the sample's size is bounded and
    the same at every run.
    """
    labelled = docs.filter(~held_out() & F.col("lang").isNotNull() & (F.octet_length("text") <= longest))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .filter(F.col("_n") <= per_language).select("doc_id").distinct())
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "lang", "text"]))
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_ambiguous to documents.

    Only the whole `text` decides.  A null text, or one without any letter, is
    `und` with score 0.  All other columns pass through, except that columns of
    these three names are replaced; no rows give no rows.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_ambiguous")
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    added = StructType.fromDDL("lang_pred string, lang_score double, lang_ambiguous boolean")
    schema = StructType([*docs.schema, *added])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.predict(part) for _, part in slices(texts_of(batch["text"]))]
            best, score, close = (np.concatenate(x) for x in zip(*parts)) if parts else ([], [], [])
            best = pa.array(best, pa.int64())
            columns = [names.take(pc.if_else(pc.less(best, 0), len(names) - 1, best)),
                       pa.array(score, pa.float64()), pa.array(close, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, ambiguous."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train_language_model(docs)
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    F.col("lang_ambiguous").alias("ambiguous")))
