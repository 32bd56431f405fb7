"""Tell the language of texts: averaged embeddings of hashed subwords under a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample of labelled
documents. As the softmax is linear and the embeddings are averaged, both collapse into
one table of subword scores; a word's scores are looked up once per task. A temperature
fitted on documents left out of training turns scores into honest probabilities, by which
texts in no known language are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import unused_name, with_column
from rillet.operators.ranking import top_k_per_group

#: Labelled documents to learn from, per language.
TRAIN_ROWS = 300
#: Characters taken from the start, middle and end of each of these.
TRAIN_CHARS = 300
#: Rows of the embedding table that subwords are hashed to, and its width.
BUCKETS, WIDTH = 1 << 16, 16
#: Lengths of subwords, word ends included.
SUBWORDS = (2, 3, 4)
#: Texts whose best language is less likely than this are rejected.
MIN_PROBABILITY = 0.4
#: Words whose scores a task remembers.
CACHED_WORDS = 1 << 19
#: Language of texts without letters.
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def subwords(word: str) -> list[int]:
    """Hashed buckets of a word's subwords."""
    marked = f"<{word}>"
    grams = (marked[i : i + n] for n in SUBWORDS for i in range(len(marked) - n + 1))
    return [crc32(gram.encode("utf-8", "replace")) % BUCKETS for gram in grams]


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class Model:
    """Subword scores per language (in the order of ``languages``), already over the temperature."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray

    def predictor(self) -> Predictor:
        return Predictor(self)


class Predictor:
    """Predicts texts one by one, remembering the scores of words."""

    def __init__(self, model: Model):
        self.model, self.places = model, {}
        self.sums = np.zeros((1024, len(model.languages) + 1))  # the last column counts subwords

    def _place(self, word: str) -> int:
        place = len(self.places)
        if place == len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        found = subwords(word)
        self.sums[place, :-1] = self.model.scores[found].sum(axis=0)
        self.sums[place, -1] = len(found)
        self.places[word] = place
        return place

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for texts without letters."""
        words = words_of(text)
        if not self.model.languages or not any(char.isalpha() for word in words for char in word):
            return UNKNOWN, 0.0
        if len(self.places) > CACHED_WORDS:
            self.places.clear()
        get = self.places.get
        places = [get(word) for word in words]
        if None in places:
            places = [self._place(word) if (place := get(word)) is None else place for word in words]
        total = self.sums[places].sum(axis=0)
        logits = total[:-1] / total[-1] + self.model.bias
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(min(1.0, odds[best] / odds.sum()))


def train(rows: list[tuple[str, str]], epochs: int = 4, rate: float = 2.0, seed: int = 1) -> Model:
    """Fit a model to ``(text, language)`` rows; every fifth row only sets the temperature.

    The texts are also cut into short runs of words, so that short texts are known too.
    """
    languages = sorted({language for _, language in rows})
    rng = np.random.default_rng(seed)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    parts: tuple[list, list] = ([], [])
    for n, (text, language) in enumerate(rows):
        words = words_of(text)
        at = 0
        while at < len(words):
            size = int(rng.choice([2, 5, 15, 60]))
            grams = [g for word in words[at : at + size] for g in subwords(word)]
            parts[n % 5 == 4].append((np.array(grams), languages.index(language)))
            at += size
    fit, held = parts[0] or parts[1], parts[1] or parts[0]
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(fit))
        for start in range(0, len(order), 32):
            chosen = [fit[i] for i in order[start : start + 32]]
            grams, sizes, labels = _stacked(chosen)
            mean = np.add.reduceat(table[grams], np.r_[0, sizes.cumsum()[:-1]]) / sizes[:, None]
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(labels)), labels] -= 1
            error /= len(labels)
            back = np.repeat((error @ weights.T) / sizes[:, None], sizes, axis=0)
            weights -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            np.add.at(table, grams, -step * len(labels) * back)
    scores = table @ weights
    grams, sizes, labels = _stacked(held)
    logits = np.add.reduceat(scores[grams], np.r_[0, sizes.cumsum()[:-1]]) / sizes[:, None] + bias
    loss = lambda heat: -np.log(_softmax(logits / heat)[np.arange(len(labels)), labels] + 1e-12).mean()
    heat = min(np.geomspace(0.1, 10, 41), key=loss)
    return Model(languages, (scores / heat).astype(np.float64), (bias / heat).astype(np.float64))


def _stacked(chosen: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(grams) for grams, _ in chosen])
    return np.concatenate([grams for grams, _ in chosen]), sizes, np.array([label for _, label in chosen])


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def in_test_share(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, rows_per_language: int = TRAIN_ROWS) -> Model:
    """Train on ``text`` and ``lang`` of at most so many documents per language, chosen by a hash of ``doc_id``.

    Documents of the test share, without a language or without text are left out.
    """
    text, size = F.col("text"), F.lit(TRAIN_CHARS)
    middle = (F.length(text) / 2).cast("int")
    excerpt = F.when(F.length(text) <= 3 * TRAIN_CHARS, text).otherwise(
        F.concat_ws(" ", F.substring(text, 1, TRAIN_CHARS), text.substr(middle, size), text.substr(-size, size))
    )
    labelled = docs.where(~in_test_share() & F.col("lang").isNotNull() & text.isNotNull()).select(
        excerpt.alias("text"), F.col("lang").cast("string").alias("lang"), F.xxhash64("doc_id").alias("place")
    )
    order = [F.col("place").asc(), F.col("text").asc()]
    rows = top_k_per_group(labelled, ["lang"], order, rows_per_language).select("place", "text", "lang").collect()
    return train([(row["text"], row["lang"]) for row in sorted(rows)])


def with_language(docs: DataFrame, model: Model, language_col: str, score_col: str) -> DataFrame:
    """``docs`` with the predicted language of each whole ``text`` and its probability.

    The language is ``und`` and the probability 0 if a text is NULL or has no letter.
    Existing columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in (language_col.lower(), score_col.lower())]
    schema = docs.select(*kept).schema.add(language_col, "string").add(score_col, "double")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = shared.value.predictor()
        for batch in batches:
            found = [predictor.predict(text) for text in batch.column("text").to_pylist()]
            batch = with_column(batch, language_col, [x[0] for x in found], pa.string())
            yield with_column(batch, score_col, [x[1] for x in found], pa.float64())

    return docs.select(*kept).mapInArrow(of_batches, schema)


def keep_known_languages(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that their labels teach; columns stay as they are."""
    language, score = unused_name(docs.columns, "language"), unused_name(docs.columns, "probability")
    marked = with_language(docs, fit_languages(docs), language, score)
    return marked.where((F.col(language) != UNKNOWN) & (F.col(score) >= min_probability)).select(docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the prediction is rejected as unsure."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    marked = with_language(docs.select("doc_id", "text"), fit_languages(docs), "lang_pred", "score")
    return marked.select(
        "doc_id",
        in_test_share().alias("held_out"),
        "lang_pred",
        "score",
        ((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_PROBABILITY)).alias("rejected"),
    )
