"""Quality scores of texts from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. Its word vector sums up the index vectors of
the words that stand near it anywhere in the corpus, so words used alike get vectors alike.
Rare words share the vectors of their form, which is known by capitals and ending. A document's vectors are pooled: their mean, their spread and the mean step
from one word to the next, which tells running text from repetition. A two-layer network
scores the pooled vector, and a temperature fitted on texts it has not seen calibrates the
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.llm.characters import DIGIT, LETTER, MARK, kinds, lowered, owners, run_hashes, runs_of, slices, text_codes
from forgeplan.llm.labels import labelled_sample
from forgeplan.llm.tables import ROW_ID, emptied, filled, keep_rows, readable, stored, with_row_id

FORMS = 1 << 14  # hashed forms of rare words, numbers and marks
MOST_WORDS = 1 << 16  # with a vector of their own, the most frequent ones
LEAST_TIMES = 10  # that such a word occurs; fewer neighbours tell little
SIZE = 32  # of a vector
WIDTH = 3 * SIZE + 3  # of a pooled text


def word_forms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Form number, text number, word hash and capitals of every run of letters, digits or marks.

    A form is known by its capitals and its last two letters, a run of digits by its length, a
    run of marks by its last two marks and its length. Every word has a form that way, however
    rare the word. The hash is that of the whole lower-case word, 0 for digits and marks.
    Capitals are 1 for a first one, 2 for a second one, 3 for both.
    """
    codes, starts = text_codes(texts)
    kind = kinds()[codes]
    begin, end = runs_of(kind)
    lower = lowered()[codes].astype(np.int64)
    length = end - begin
    last, before = lower[end - 1], np.where(length > 1, lower[end - 2], 0)
    second = np.minimum(begin + 1, end - 1)
    capitals = (codes[begin] != lower[begin]) + 2 * ((codes[second] != lower[second]) & (length > 1))
    sort = kind[begin].astype(np.int64)
    form = np.select(
        [sort == LETTER, sort == DIGIT, sort == MARK],
        [(capitals * 65536 + last) * 65536 + before, np.minimum(length, 12), (np.minimum(length, 4) * 65536 + last) * 65536 + before],
    )
    with np.errstate(over="ignore"):
        mixed = (form * 4 + sort).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    word = np.where(sort == LETTER, run_hashes(lowered()[codes], begin, end, ())[0].astype(np.int64), 0)
    return (mixed >> np.uint64(50)).astype(np.int64), owners(begin, starts), word, np.where(sort == LETTER, capitals, 0)


def numbered(form: np.ndarray, word: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted hashes ``words``, after all forms; its form if it is not there."""
    if not len(words):
        return form
    place = np.minimum(np.searchsorted(words, word), len(words) - 1)
    return np.where(words[place] == word, FORMS + place, form)


def index_vectors(words: np.ndarray) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, one for each form and word; the same in every run."""
    seeds = np.concatenate([np.arange(1, FORMS + 1), words]).astype(np.uint64)[:, None]
    with np.errstate(over="ignore"):
        draw = (seeds ^ (seeds >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(SIZE, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        draw = (draw ^ (draw >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        draw = ((draw ^ (draw >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)
    return (draw > 0.9 * 2**32).astype(np.int8) - (draw < 0.1 * 2**32).astype(np.int8)


def word_hashes(texts: list[str | None]) -> np.ndarray:
    """The hashes of all words, as ``word_forms`` gives them, without those of digits and marks."""
    codes, _ = text_codes(texts)
    kind = kinds()[codes]
    begin, end = runs_of(kind)
    letters = kind[begin] == LETTER
    return run_hashes(lowered()[codes], begin, end, ())[0].astype(np.int64)[letters]


def frequent_words(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of the words of ``docs`` that get vectors of their own."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (batch["text"].tolist() for batch in batches):
            for part in slices(texts):
                words, times = np.unique(word_hashes(texts[part]), return_counts=True)
                yield pd.DataFrame({"word": words, "times": times})

    counts = docs.select("text").mapInPandas(count, "word bigint, times bigint")
    often = counts.groupBy("word").agg(F.sum("times").alias("times")).where(F.col("times") >= LEAST_TIMES)
    return np.sort(often.orderBy(F.desc("times"), "word").limit(MOST_WORDS).select("word").toPandas()["word"].to_numpy(np.int64))


def word_vectors(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """The unit context vector of every form and of ``words``, from all words of all ``docs``.

    Each task sums up the index vectors near each form in a table of fixed size, which then
    meets the sums of other tasks row by row.
    """

    size = FORMS + len(words)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = index_vectors(words)
        after, sums = np.roll(before, 1, axis=1), np.zeros((SIZE, size))
        for texts in (batch["text"].tolist() for batch in batches):
            for part in slices(texts):
                form, text, word, _ = word_forms(texts[part])
                form = numbered(form, word, words)
                near = np.zeros((len(form), SIZE), np.int8)
                left, right = before[form], after[form]
                for gap in (1, 2):
                    near[gap:] += left[:-gap]
                    near[:-gap] += right[gap:]
                    apart = np.flatnonzero(text[gap:] != text[:-gap])  # neighbours from another text
                    near[apart + gap] -= left[apart]
                    near[apart] -= right[apart + gap]
                for total, part_of_vector in zip(sums, near.T):
                    total += np.bincount(form, part_of_vector, size)
        used = np.flatnonzero(np.abs(sums).sum(axis=0))
        yield pd.DataFrame({"form": used, "vector": pd.Series(list(sums.T[used]), dtype=object)})

    parts = docs.select("text").mapInPandas(add, "form int, vector array<double>")
    total = parts.groupBy("form").agg(F.array(*[F.sum(F.col("vector")[i]) for i in range(SIZE)]).alias("vector"))
    vectors = np.zeros((size, SIZE))
    for form, vector in total.collect():  # FORMS + MOST_WORDS rows at most
        vectors[form] = vector
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(length, 1e-9)).astype(np.float32)


def pool(texts: list[str | None], words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean step of each text's word vectors, its share of capitals and log length."""
    form, text, word, capitals = word_forms(texts)
    form = numbered(form, word, words)
    out = np.zeros((len(texts), WIDTH), np.float32)
    if not len(form):
        return out
    first = np.flatnonzero(np.diff(text, prepend=-1))
    own, count = text[first], np.diff(first, append=len(text))[:, None]
    sums = np.empty((len(first), 3, SIZE), np.float32)
    for total, start, length in zip(sums, first.tolist(), count[:, 0].tolist()):
        found = vectors[form[start : start + length]]
        # marks alternate with words in some texts, so a step leads to the next but one
        step = found[2:] - found[:-2]
        found.sum(axis=0, out=total[0])
        np.abs(step, out=step).sum(axis=0, out=total[2])
        np.square(found, out=found).sum(axis=0, out=total[1])
    mean, squares, steps = (sums[:, i] / count for i in range(3))
    spread = np.sqrt(np.maximum(squares - mean**2, 0))
    shares = np.add.reduceat(np.stack([capitals & 1, capitals >> 1], axis=1), first, axis=0) / count
    out[own] = np.hstack([mean, spread, steps, shares, np.log1p(count) / 10])
    return out


@dataclass
class Network:
    """Two layers: a hidden one of rectified units, and a logistic output divided by ``heat``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    heat: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.out + self.out_bias[0]

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.heat, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 60, seed: int = 1) -> Network:
    """Fit by Adam on four fifths of the rows, calibrate the temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    check, fit = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(
        x.mean(axis=0), x.std(axis=0) + 1e-3,
        random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], units)), np.zeros(units),
        random.normal(0, units**-0.5, units), np.zeros(1),
    )
    weights = [net.hidden, net.hidden_bias, net.out, net.out_bias]
    means, squares, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    scaled = (x - net.centre) / net.scale
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
            a = scaled[rows]
            inner = np.maximum(a @ net.hidden + net.hidden_bias, 0)
            error = 1 / (1 + np.exp(-np.clip(inner @ net.out + net.out_bias[0], -30, 30))) - y[rows]
            back = error[:, None] * net.out * (inner > 0)
            slopes = [a.T @ back, back.sum(axis=0), inner.T @ error, np.array([error.sum()])]
            turn += 1
            for w, g, m, v in zip(weights, slopes, means, squares):
                g = g / len(rows) + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    if len(check):
        logits, truth = net.logits(x[check]), y[check]

        def loss(heat: float) -> float:
            return float(np.mean(np.logaddexp(0, logits / heat) - truth * logits / heat))

        net.heat = min(np.geomspace(0.25, 16, 61), key=loss)
    return net


@dataclass
class QualityModel:
    words: np.ndarray  # sorted hashes
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    The word vectors sum up all texts; the network learns from up to ``most_rows`` labelled
    ones. Without any labelled text every score is one half.
    """
    words = frequent_words(docs)
    vectors = word_vectors(docs, words)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                yield pd.DataFrame({"pooled": list(pool(texts[part], words, vectors)), "label": batch["label"].iloc[part]})

    sample = labelled_sample(docs, labels, most_rows).mapInPandas(pooled, "pooled array<float>, label int")
    sample = stored(sample, "pooled").toPandas()  # most_rows short vectors
    if sample.empty:
        zero = Network(np.zeros(WIDTH), np.ones(WIDTH), np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
        return QualityModel(words, vectors, zero)
    x = np.stack(sample["pooled"]).astype(np.float64)
    order = np.lexsort(x.T)  # the order in which rows arrive must not matter
    return QualityModel(words, vectors, train(x[order], sample["label"].to_numpy(np.float64)[order]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: good) and row ids of every row of ``docs``.

    An empty or NULL text is scored as a text of no words; repeated rows get equal scores.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                chance = model.network.chance(pool(texts[part], model.words, model.vectors))
                yield batch.iloc[part].assign(score=chance)

    docs = readable(docs)
    rows = with_row_id(docs, {"doc_id": filled(docs["doc_id"]), "text": docs["text"]})
    scores = rows.mapInPandas(score, "doc_id bigint, row_file bigint, row_index bigint, score double")
    return scores.withColumn("doc_id", emptied("doc_id"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, all columns unchanged."""
    docs = readable(docs)
    scores = score_quality(docs, fit_quality(docs, labels))
    return keep_rows(docs, scores.where(F.col("score") >= least).select(*ROW_ID))
