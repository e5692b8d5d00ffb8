"""Toxicity of whole texts: a small convolutional classifier trained in numpy.

A word's embedding is the mean of hashed embeddings of the word and of its
first three, four and five bytes, so that unseen forms of a known stem are
recognised.  Filters of several widths slide over the text and each keeps its
largest answer, so one insult in a long text counts as much as in a short one.
The score is the same for every language; a threshold of its own turns it into
a verdict for each language.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import map_rows, saved, small_side, text_bytes

HASHES, SIZE, FILTERS, WIDTHS = 1 << 15, 16, 8, (1, 2, 3)
FEATURES = 4
#: Lower-cases A-Z and turns punctuation into spaces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\"'()[]", b"abcdefghijklmnopqrstuvwxyz" + b" " * 12)
#: Words whose filter answers a worker remembers, and words scored at once.
REMEMBERED, BLOCK = 200_000, 100_000
#: Bins of scores for each unit of log-odds, and the largest share of a label's texts to fit on.
BINS, MOST_FITTED = 20, 0.8


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def word_features(word: bytes) -> list[int]:
    """Hashed buckets of a word and its beginnings."""
    return [zlib.crc32(word) % HASHES, *[zlib.crc32(word[:n], n) % HASHES for n in (3, 4, 5)]]


class ToxicityModel:
    """Hashed word embeddings, filters of several widths, max pooling and a logistic layer."""

    def __init__(self, seed: int = 5):
        draws = np.random.default_rng(seed)
        self.words = draws.normal(0, 0.3, (HASHES, SIZE)).astype("f4")
        self.filters = {w: draws.normal(0, 0.3, (w, SIZE, FILTERS)).astype("f4") for w in WIDTHS}
        self.bias = np.zeros(len(WIDTHS) * FILTERS, "f4")
        self.out = draws.normal(0, 0.3, len(WIDTHS) * FILTERS).astype("f4")
        self.offset = np.zeros(1, "f4")

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, passes: int = 5, rate: float = 0.05, seed: int = 6) -> None:
        """Adagrad over texts given as arrays (words, features); ``labels`` are 0 or 1."""
        draws, sums = np.random.default_rng(seed), {}

        def step(name, value, slope, rows=slice(None)):
            total = sums.setdefault(name, np.full(value.shape, 1e-4, "f4"))
            total[rows] += slope**2
            value[rows] -= rate * slope / np.sqrt(total[rows])

        for _ in range(passes):
            for i in draws.permutation(len(texts)):
                vectors = self._padded(self.words[texts[i]].mean(axis=1))
                best, top = [], []
                for width, weights in self.filters.items():
                    n = len(vectors) - width + 1
                    answers = sum(vectors[k : k + n] @ weights[k] for k in range(width))
                    best.append(answers.argmax(axis=0))
                    top.append(answers.max(axis=0))
                pooled = np.maximum(np.concatenate(top) + self.bias, 0)
                error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.offset[0], -30, 30))) - labels[i]
                slope = np.where(pooled > 0, error * self.out, 0).astype("f4")
                step("out", self.out, error * pooled)
                step("offset", self.offset, np.array([error], "f4"))
                step("bias", self.bias, slope)
                places, changes = [], []
                for j, (width, weights) in enumerate(self.filters.items()):
                    part = slope[j * FILTERS : (j + 1) * FILTERS]
                    at = best[j] + np.arange(width)[:, None]
                    changes.append((weights * part).transpose(0, 2, 1).reshape(-1, SIZE))
                    places.append(at.ravel())
                    step(width, weights, (vectors[at] * part[:, None]).transpose(0, 2, 1))
                places, changes = np.concatenate(places), np.concatenate(changes)
                inside = places < len(texts[i])
                rows, index = np.unique(texts[i][places[inside]], return_inverse=True)
                summed = np.zeros((len(rows), SIZE), "f4")
                np.add.at(summed, index.reshape(-1, FEATURES), changes[inside][:, None] / FEATURES)
                step("words", self.words, summed, rows)

    @staticmethod
    def _padded(vectors: np.ndarray) -> np.ndarray:
        """Zero vectors behind a text let it be as short as nothing."""
        return np.concatenate([vectors, np.zeros((max(WIDTHS), vectors.shape[1]), "f4")])


class ToxicityScorer(dict):
    """Scores texts; maps each remembered word to its row of filter answers."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.weights = np.concatenate([w for weights in model.filters.values() for w in weights], axis=1)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.answers = np.zeros((REMEMBERED + BLOCK, self.weights.shape[1]), "f4")

    def _rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self._forget()
        new = [w for w in set(words) if w not in self]
        if new:
            features = np.array([word_features(w) for w in new])
            self.answers[len(self) : len(self) + len(new)] = self.model.words[features].mean(axis=1) @ self.weights
            self.update(zip(new, range(len(self), len(self) + len(new))))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def score(self, text: bytes) -> float:
        words, top = words_of(text), np.full(len(self.model.bias), -np.inf, "f4")
        # Blocks overlap by the widest filter less one word.
        for start in range(0, max(1, len(words)), BLOCK - max(WIDTHS)):
            block = words[start : start + BLOCK]
            answers = ToxicityModel._padded(self.answers[self._rows(block)]) if block else np.zeros((max(WIDTHS), self.weights.shape[1]), "f4")
            at = 0
            for j, width in enumerate(WIDTHS):
                n, total = len(answers) - width + 1, 0
                for k in range(width):
                    total = total + answers[k : k + n, at : at + FILTERS]
                    at += FILTERS
                part = slice(j * FILTERS, (j + 1) * FILTERS)
                top[part] = np.maximum(top[part], total.max(axis=0))
        logit = np.maximum(top + self.model.bias, 0) @ self.model.out + self.model.offset[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def language_thresholds(langs: list[str | None], scores: list[float], labels: list[int], counts: list[int] | None = None,
                        weights: tuple[float, float] = (1, 1), least: int = 20) -> dict[str | None, float]:
    """For each language with ``least`` toxic texts or more: the threshold with the best F1 score.

    An entry stands for ``counts`` texts, and a text of label 0 or 1 weighs ``weights``.
    """
    found, entries = {}, {}
    for lang, *entry in zip(langs, scores, labels, counts or [1] * len(langs)):
        entries.setdefault(lang, []).append(entry)
    for lang, own in entries.items():
        own, toxic, n = np.array(sorted(own, reverse=True)).T
        if (n * toxic).sum() >= least:
            n = n * np.where(toxic == 1, weights[1], weights[0])
            f1 = 2 * np.cumsum(n * toxic) / (np.cumsum(n) + (n * toxic).sum())
            # Equal scores cannot be told apart by a threshold.
            below = np.append(own[1:], 0.0)
            best = int(np.argmax(np.where(np.append(own[1:] < own[:-1], True), f1, -1)))
            found[lang] = float((own[best] + below[best]) / 2)
    return found


def _encode(batch: pa.RecordBatch) -> dict[str, list]:
    features = functools.cache(word_features)
    texts = [np.array([features(w) for w in words_of(t)], "<i4").tobytes() for t in text_bytes(batch.column(0))]
    return {"words": texts, "toxic": batch.column(1)}


def in_sample(chances: dict[int, float]) -> F.Column:
    """Whether a labelled row is drawn, by hash of its id, with the chance of its label."""
    chance = F.lit(0.0)
    for label, share in chances.items():
        chance = F.when(F.col("toxic") == label, share).otherwise(chance)
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < chance * 1_000_003


def draw_sample(labels: DataFrame, rows_per_class: int = 2_000) -> tuple[dict[int, int], dict[int, float]]:
    """Rows of each label in ``labels(doc_id, toxic)``, and the chance of each to be fitted on."""
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    return counts, {label: min(MOST_FITTED, rows_per_class / n) for label, n in counts.items()}


def fit(docs: DataFrame, labels: DataFrame, chances: dict[int, float]) -> ToxicityModel:
    """A model of the drawn labels' whole texts.

    The ids are drawn first, so of ``docs`` only these few texts are gathered.
    """
    drawn = small_side(saved(labels.where(in_sample(chances)), "drawn-labels"))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(drawn, "doc_id").select("text", "toxic")
    rows = sorted(map_rows(texts, "words binary, toxic int", _encode).collect(), key=lambda r: (zlib.crc32(r.words), r.toxic))
    model = ToxicityModel()
    model.fit([np.frombuffer(r.words, "<i4").reshape(-1, FEATURES) for r in rows], np.array([r.toxic for r in rows]))
    if len(chances) == 2:
        # The sample has more toxic texts than the table; scores should speak of the table.
        model.offset += np.float32(np.log(chances[0] / chances[1]))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` of every whole text."""
    scorer = []

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        if not scorer:
            scorer.append(ToxicityScorer(model))
        return {"doc_id": batch.column(0), "lang": batch.column(1), "score": [scorer[0].score(t) for t in text_bytes(batch.column(2))]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")),
                    "doc_id long, lang string, score double", run)


def calibrate(scored: DataFrame, labels: DataFrame, counts: dict[int, int], chances: dict[int, float]) -> dict[str | None, float]:
    """The languages' thresholds, from the scores of all labelled texts that the model was not fitted on."""
    score = F.greatest(F.least("score", F.lit(1 - 1e-12)), F.lit(1e-12))
    place = F.floor(F.log(score / (1 - score)) * BINS).alias("bin")
    judged = scored.join(labels.where(~in_sample(chances)), "doc_id").groupBy("lang", "toxic", place).count().collect()
    # The rest has fewer toxic texts than the table, so each of them weighs more.
    weights = tuple(counts.get(y, 0) / max(1, sum(r["count"] for r in judged if r.toxic == y)) for y in (0, 1))
    scores = [float(1 / (1 + np.exp(-(r.bin + 0.5) / BINS))) for r in judged]
    return language_thresholds([r.lang for r in judged], scores, [r.toxic for r in judged], [r["count"] for r in judged], weights)


def judge_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2_000) -> DataFrame:
    """Learn toxicity from ``labels(doc_id, toxic)`` and score every whole text of ``docs``.

    The model is fitted on about ``rows_per_class`` texts of each label, and at
    most four fifths of them, drawn by hash.  Every text is then scored once, and
    the scores of all other labelled texts set a threshold for each language.
    Labels other than 0 and 1 are ignored.

    One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1, from the text
    alone; null is an empty text) and ``toxic``, whether the score reaches the
    threshold of the document's ``lang`` (0.5 for languages without one).  An
    empty table gives no rows; without labels every text has the same kind of
    score, that of an unfitted model.
    """
    labels = saved(labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")), "toxicity-labels")
    counts, chances = draw_sample(labels, rows_per_class)
    scored = saved(score_texts(docs, fit(docs, labels, chances)), "toxicity-scores")
    thresholds = calibrate(scored, labels, counts, chances)
    least = F.lit(0.5)
    for lang, threshold in thresholds.items():
        least = F.when(F.col("lang").eqNullSafe(F.lit(lang)), threshold).otherwise(least)
    return scored.select("doc_id", "score", (F.col("score") >= least).alias("toxic"))
