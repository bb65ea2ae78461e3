"""Toxicity scores of texts whose disguised words are restored first.

Writers hide insults by digits and signs for letters, by blanks between letters and by
repeated letters. Such spots become a lattice of possible readings, and a Viterbi search
finds the likeliest one under a character language model of the whole corpus. Words and word
beginnings of the restored text that are commoner in toxic documents then give the score, with
weights that a logistic model fits to all of them together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.llm.characters import BLANK, DIGIT, LETTER, MARK, kinds, lowered, owners, run_hashes, runs_of, slices, text_codes
from forgeplan.llm.labels import labelled_sample
from forgeplan.llm.tables import ROW_ID, emptied, filled, keep_rows, readable, stored, with_row_id

# Letters that a digit or sign may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SYMBOLS = 64  # blank, 26 letters, 36 classes of other letters, one of digits and signs
PREFIXES = (4, 5, 6)
SWAP_COST = 1.0  # of reading a sign as a letter
KEEP_COST = 2.0  # of reading a sign in a word as itself
LEAST_RATIO = 16.0  # chance alone gives a higher one to about 1 feature in 16,000
PENALTY = 0.3  # on the squares of weights
_SIGNS = re.escape("".join(READINGS))
_TOKEN = re.compile(rf"[^\W_{_SIGNS}]*(?:[{_SIGNS}]+[^\W_{_SIGNS}]+)+[0-9]*|[^\W\d_]+[0-9]+|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
_SPACED = re.compile(rf"(?<![\w{_SIGNS}])[\w{_SIGNS}](?:[ .*_-][\w{_SIGNS}]){{2,}}(?![\w{_SIGNS}])")
# A search from every letter of a long run takes quadratic time, so there only what follows a spot is searched.
# The two classes must not overlap: a digit that fits both would double the ways to fail.
_SOLID = rf"(?:[^\W_]|[{re.escape(''.join(c for c in READINGS if not c.isalnum()))}])"
_RUN, _LONG_RUN = re.compile(f"{_SOLID}+"), re.compile(f"{_SOLID}{{200}}")
_SPOT = re.compile(rf"[{_SIGNS}][^\W_{_SIGNS}]|[^\W\d_][0-9]|([^\W\d_])\1\1")


def symbols() -> np.ndarray:
    """The language model's symbol for every 16-bit code."""
    kind, lower = kinds(), lowered().astype(np.int64)
    plain = (lower >= 97) & (lower <= 122)
    ends = (kind == MARK) & ~np.isin(np.arange(65536), [ord(c) for c in READINGS])  # stops and commas end a word
    return np.select([(kind == BLANK) | ends, plain, kind == LETTER], [0, lower - 96, 27 + lower % 36], SYMBOLS - 1)


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each run of three symbols occurs in all of ``docs``; at most ``SYMBOLS**3`` sums."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, sums = symbols(), np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                s = table[text_codes(texts[part])[0]]
                sums += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        found = np.flatnonzero(sums)
        yield pd.DataFrame({"run": found, "times": sums[found]})

    rows = docs.select("text").mapInPandas(count, "run bigint, times bigint").groupBy("run").agg(F.sum("times"))
    counts = np.zeros(SYMBOLS**3)
    for run, times in rows.collect():
        counts[run] = times
    return counts


def language_model(counts: np.ndarray) -> np.ndarray:
    """Negative log probabilities of a symbol after two others, smoothed by shorter contexts."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    two, one = three.sum(axis=0), three.sum(axis=(0, 1))
    p1 = (one + 1) / (one.sum() + SYMBOLS)
    p2 = (two + 5 * p1) / (two.sum(axis=1, keepdims=True) + 5)
    return -np.log((three + 5 * p2) / (three.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


@dataclass
class Restorer:
    """Reads disguised words by the language model ``costs``."""

    costs: np.ndarray
    table: np.ndarray = field(default_factory=symbols)
    known: dict[str, str] = field(default_factory=dict)

    def read(self, word: str) -> str:
        """The likeliest reading of a word, or of letters with blanks between them."""
        if len(word) > 40:  # too rare to keep
            return self._search(word)
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self._search(word)
        return self.known[word]

    def _search(self, word: str) -> str:
        """Viterbi search over the lattice of readings; each blank may stay or go."""
        spaced = " " in word
        paths = {(0, 0): (0.0, None)}  # last two symbols: cost, and the letters so far as a chain
        for m in re.finditer(r"[^ ]" if spaced else r"(.)\1*", word, re.DOTALL):
            char, times = m[0][0], len(m[0])
            kept = KEEP_COST * (char in READINGS)
            options = [(char * min(times, 2), kept)] + [(char, kept)] * (times > 2)
            for letter in READINGS.get(char, ""):
                options += [(letter, SWAP_COST)] + [(letter * 2, SWAP_COST)] * (times > 1)
            if spaced and m.start():
                options += [(" " + letters, extra) for letters, extra in options]
            best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, chain) in paths.items():
                for letters, extra in options:
                    x, y, total = a, b, cost + extra
                    for c in letters:
                        s = int(self.table[min(ord(c), 65535)])
                        total += float(self.costs[x, y, s])
                        x, y = y, s
                    if (x, y) not in best or total < best[x, y][0]:
                        best[x, y] = (total, (chain, letters))
            paths = best
        chain = min(((cost + float(self.costs[a, b, 0]), chain) for (a, b), (cost, chain) in paths.items()), key=lambda x: x[0])[1]
        found = []
        while chain:
            chain, letters = chain
            found.append(letters)
        return "".join(reversed(found))

    def restore(self, text: str) -> str:
        text = _SPACED.sub(lambda m: self.read(" ".join(m[0][::2])), text.lower())
        if _LONG_RUN.search(text):
            return _RUN.sub(lambda m: self.restore_run(m[0]), text)
        return _TOKEN.sub(lambda m: self.read(m[0]), text)

    def restore_run(self, run: str) -> str:
        """The same for one run without blanks, in time that grows with its length only."""
        found, at = [], 0
        while _SPOT.search(run, at) and (m := _TOKEN.search(run, at)):
            found += [run[at : m.start()], self.read(m[0])]
            at = m.end()
        return "".join(found) + run[at:]

    def restore_all(self, texts: list[str | None]) -> list[str | None]:
        """Restore the texts that have a disguised spot; the others are returned as they are."""
        codes, starts = text_codes(texts)
        kind = kinds()[codes]
        letter, low = kind == LETTER, lowered()[codes]
        sign = np.isin(codes, [ord(c) for c in READINGS])
        spots = np.zeros(len(codes), bool)
        spots[1:] = (sign[1:] & letter[:-1] & (kind[1:] == DIGIT)) | (letter[1:] & sign[:-1])
        spots[2:] |= letter[2:] & (low[2:] == low[1:-1]) & (low[2:] == low[:-2])
        alone = np.zeros(len(codes) + 4, bool)
        solid = letter | sign
        gap = np.concatenate([[True], ~solid, [True]])
        alone[: len(codes)] = solid & gap[:-2] & gap[2:]
        spots |= alone[:-4] & alone[2:-2] & alone[4:]
        out = list(texts)
        for i in np.unique(owners(np.flatnonzero(spots), starts)):
            out[i] = self.restore(texts[i])
        return out


def word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning."""
    codes, starts = text_codes(texts)
    kind = kinds()[codes]
    begin, end = runs_of(np.where(kind == MARK, np.uint8(0), kind))
    hashes = run_hashes(lowered()[codes], begin, end, PREFIXES)
    text = np.tile(owners(begin, starts), len(hashes))
    whole = np.concatenate(hashes)
    return text[whole > 0], whole[whole > 0].astype(np.int64)


@dataclass
class ToxicityModel:
    costs: np.ndarray
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    offset: float

    def telling(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Text number and place in ``features`` of the distinct telling features of (restored) texts."""
        text, found = word_features(texts)
        if not len(self.features) or not len(found):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        hit = self.features[place] == found
        pairs = np.unique(text[hit] * len(self.features) + place[hit])
        return pairs // len(self.features), pairs % len(self.features)

    def chance(self, texts: list[str | None]) -> np.ndarray:
        text, place = self.telling(texts)
        evidence = np.bincount(text, self.weights[place], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(evidence + self.offset, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_features: int = 5_000) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    The language model counts all texts. The telling features come from up to ``most_rows``
    labelled ones: those that occur in toxic texts more often than chance explains, be they
    found in clean texts too.
    Without labels of both kinds nothing is telling and every score is one half or less.
    """
    costs = language_model(count_characters(docs))

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(costs)
        for batch in batches:
            texts = batch["text"].tolist()
            yield batch.assign(text=[t for part in slices(texts) for t in restorer.restore_all(texts[part])])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["label"].to_numpy()
            for part in slices(texts):
                text, found = word_features(texts[part])
                pairs = pd.DataFrame({"text": text, "feature": found}).drop_duplicates()
                pairs = pairs.assign(toxic=labels[part][pairs["text"]], texts=1)
                yield pairs.groupby("feature", as_index=False)[["toxic", "texts"]].sum()

    sample = stored(labelled_sample(docs, labels, most_rows).mapInPandas(restore, "text string, label int"), "labelled")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel(costs, np.empty(0, np.int64), np.empty(0), -1.0)
    counts = sample.mapInPandas(count, "feature bigint, toxic bigint, texts bigint")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    # likelihood ratio of the feature's own share of toxic texts against the share of all texts
    clean, share = F.col("texts") - F.col("toxic"), toxic / total
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (F.col("texts") * share))
        + F.when(clean > 0, clean * F.log(clean / (F.col("texts") * (1 - share)))).otherwise(0)
    )
    telling = counts.where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("texts") * share)).withColumn("ratio", ratio)
    lexicon = telling.where(F.col("ratio") > LEAST_RATIO).orderBy(F.desc("ratio"), "feature").limit(most_features)
    features = np.sort(lexicon.select("feature").toPandas()["feature"].to_numpy(np.int64))
    model = ToxicityModel(costs, features, np.zeros(len(features)), -1.0)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                text, place = model.telling(texts[part])
                ends = np.searchsorted(text, np.arange(1, part.stop - part.start))
                places = [p.astype(np.uint16).tobytes() for p in np.split(place, ends)]
                yield pd.DataFrame({"places": places, "label": batch["label"].iloc[part].to_numpy()})

    known = sample.mapInPandas(mark, "places binary, label int").toPandas()  # most_rows short lists
    known = sorted((bytes(p), y) for p, y in zip(known["places"], known["label"]))  # the order in which rows arrive must not matter
    place = np.frombuffer(b"".join(p for p, _ in known), np.uint16).astype(np.int64)
    text = np.repeat(np.arange(len(known)), [len(p) // 2 for p, _ in known])
    model.weights, model.offset = _logistic(text, place, np.array([y for _, y in known], float), len(features))
    return model


def _logistic(text: np.ndarray, place: np.ndarray, y: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and an offset, by Newton steps on the regularised likelihood.

    Text ``text[i]`` has the feature ``place[i]``. Each step is solved by conjugate gradients.
    """
    ridge = np.append(np.full(size, PENALTY), 1e-2)
    beta = np.zeros(size + 1)

    def evidence(b: np.ndarray) -> np.ndarray:
        return np.bincount(text, b[place], minlength=len(y)) + b[-1]

    def back(x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(place, x[text], minlength=size), x.sum())

    def loss(b: np.ndarray) -> float:
        z = evidence(b)
        return float(np.sum(np.logaddexp(0, z) - y * z) + ridge @ (b * b) / 2)

    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence(beta), -30, 30)))
        rest = back(y - p) - ridge * beta
        if np.abs(rest).max() < 1e-4:
            break
        step, way, square = np.zeros(size + 1), rest.copy(), rest @ rest
        least = square * 1e-8
        for _ in range(100):
            bend = back(p * (1 - p) * evidence(way)) + ridge * way
            far = square / (way @ bend)
            step += far * way
            rest = rest - far * bend
            square, last = rest @ rest, square
            if square <= least:
                break
            way = rest + square / last * way
        now, part = loss(beta), 1.0
        while part > 1e-6 and loss(beta + part * step) > now:
            part /= 2
        beta = beta + part * step
    return beta[:-1], float(beta[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic) and row ids of every row of ``docs``.

    An empty or NULL text has no evidence for or against it; repeated rows get equal scores.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model.costs)
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                yield batch.iloc[part].assign(score=model.chance(restorer.restore_all(texts[part])))

    docs = readable(docs)
    rows = with_row_id(docs, {"doc_id": filled(docs["doc_id"]), "text": docs["text"]})
    scores = rows.mapInPandas(score, "doc_id bigint, row_file bigint, row_index bigint, score double")
    return scores.withColumn("doc_id", emptied("doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more, all columns unchanged."""
    docs = readable(docs)
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return keep_rows(docs, scores.where(F.col("score") < least).select(*ROW_ID))
