"""Log-probabilities of whole texts by causal self-attention over subword ids.

Corpus counts come from every training document: word counts for the plain
score, subword counts for the model.  The attention model predicts from the
context which of some equally frequent groups of subwords comes next, and then
which part of that group.  A frequent subword is a part of its own; rare ones in
the same part share its probability by their corpus counts.  This keeps a step
small while the whole vocabulary is scored.

Every subword of every training document is learned from.  In each pass, each
task fits a copy of the model in numpy on the texts of its partition, and the
copies' changes are averaged for the next pass.

Texts are cut into overlapping windows.  A window's first positions only give
context to the others, so each subword is scored once, by a batched product
over many windows under a causal mask.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcube.llm.packing import END_ID
from pvcube.llm.subwords import encoder
from pvcube.llm.tables import doc_id_of, doc_key, map_partitions, saved, slices, text_bytes

WINDOW, OVERLAP = 32, 16
SIZE, GROUPS, PARTS = 32, 64, 64
#: Windows scored in one product, and distinct words counted before they are handed on.
BATCH, MOST_WORDS = 1024, 300_000
MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, "f4"), 1)
FLOOR = 0.1
#: Windows shuffled together while fitting, and subwords that are worth a fitting task of their own.
SHUFFLED, TASK_SUBWORDS = 16_384, 2_000_000


def _by_group(groups: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings equal groups together, and each group's slice of it."""
    order = np.argsort(groups, kind="stable")
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    return order, [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def _softmax(z: np.ndarray) -> np.ndarray:
    np.exp(z, out=z)
    z /= z.sum(-1, keepdims=True)
    return z


class AttentionModel:
    """One causal attention head with relative positions over subword embeddings."""

    def __init__(self, counts: np.ndarray, seed: int = 3):
        draws = np.random.default_rng(seed)
        shares = (counts + FLOOR) / (counts + FLOOR).sum()
        order = np.argsort(-shares, kind="stable")
        self.group, self.part = np.empty((2, len(counts)), np.int64)
        # Middles of the subwords' shares, as places among all parts of all groups.
        middles = (np.cumsum(shares[order]) - shares[order] / 2) * GROUPS
        self.group[order] = np.minimum(middles, GROUPS - 1).astype(np.int64)
        in_group = np.bincount(self.group, shares, GROUPS)
        before = np.cumsum(in_group) - in_group
        inside = (middles / GROUPS - before[self.group[order]]) / in_group[self.group[order]]
        self.part[order] = np.clip(inside * PARTS, 0, PARTS - 1).astype(np.int64)
        in_part = np.bincount(self.group * PARTS + self.part, shares, GROUPS * PARTS).reshape(GROUPS, PARTS)
        #: Natural logarithm of each subword's probability inside its part.
        self.within = np.log(shares / in_part[self.group, self.part])
        weights = lambda *shape: draws.normal(0, shape[0] ** -0.5, shape).astype("f4")
        self.weights = {
            "words": draws.normal(0, 0.5, (len(counts), SIZE)).astype("f4"), "query": weights(SIZE, SIZE), "key": weights(SIZE, SIZE),
            "value": weights(SIZE, SIZE), "own": weights(SIZE, SIZE), "distance": np.zeros(WINDOW, "f4"),
            "out": weights(SIZE, GROUPS), "bias": np.log(np.maximum(in_group, 1e-9)).astype("f4"),
            "inner": np.zeros((GROUPS, SIZE, PARTS), "f4"), "inner_bias": np.log(np.maximum(in_part, 1e-9)).astype("f4")}

    def fit(self, windows: np.ndarray, passes: int = 2, **settings) -> list[float]:
        """Several passes over ``windows``; see :meth:`fit_chunks`."""
        return self.fit_chunks((windows for _ in range(passes)), **settings)

    def fit_chunks(self, chunks: Iterable[np.ndarray], batch: int = 128, rate: float = 0.02, seed: int = 4) -> list[float]:
        """Adam over arrays of windows as :func:`training_windows` makes them; returns the loss of each step."""
        draws, w, losses, step = np.random.default_rng(seed), self.weights, [], 0
        first = {k: np.zeros_like(v) for k, v in w.items()}
        second = {k: np.zeros_like(v) for k, v in w.items()}
        back, parts = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW)).clip(0), ("query", "key", "value", "own")
        for windows in chunks:
            for rows in np.array_split(draws.permutation(len(windows)), max(1, len(windows) // batch)):
                ids, goals = windows[rows, :-1], windows[rows, 1:].ravel()
                ids, real = np.where(ids < 0, END_ID, ids).ravel(), goals >= 0
                share, every = (real / real.sum()).astype("f4"), np.arange(len(ids))
                group, part = self.group[goals], self.part[goals]
                x, joined = w["words"][ids], np.concatenate([w[name] for name in parts], axis=1)
                answers = (x @ joined).reshape(-1, WINDOW, 4 * SIZE)
                q, k, v, direct = (answers[..., i * SIZE : (i + 1) * SIZE] for i in range(4))
                a = q @ k.transpose(0, 2, 1)
                a *= np.float32(SIZE**-0.5)
                a += w["distance"][back] + MASK
                # Scores are small numbers or masked, so their exponentials need no shift.
                np.exp(np.minimum(a, 60, out=a), out=a)
                a /= a.sum(-1, keepdims=True)
                h = np.tanh(a @ v + direct).reshape(-1, SIZE)
                p = h @ w["out"]
                p += w["bias"]
                p = _softmax(p)
                order, spans = _by_group(group)
                sorted_h, r = h[order], w["inner_bias"][group[order]]
                for g, own in spans:
                    r[own] += sorted_h[own] @ w["inner"][g]
                r = _softmax(r)
                losses.append(float(-(np.log(p[every, group] + 1e-12) * share).sum() - (np.log(r[every, part[order]] + 1e-12) * share[order]).sum()))

                p[every, group] -= 1
                p *= share[:, None]
                r[every, part[order]] -= 1
                r *= share[order, None]
                inner, inner_bias, back_h = np.zeros_like(w["inner"]), np.zeros_like(w["inner_bias"]), np.empty_like(h)
                for g, own in spans:
                    inner[g], inner_bias[g] = sorted_h[own].T @ r[own], r[own].sum(0)
                    back_h[order[own]] = r[own] @ w["inner"][g].T
                back_h += p @ w["out"].T
                dh = (back_h * (1 - h * h)).reshape(-1, WINDOW, SIZE)
                ds = dh @ v.transpose(0, 2, 1)
                ds -= np.einsum("bij,bij->bi", ds, a)[..., None]
                ds *= a
                slope = np.concatenate([ds @ k * np.float32(SIZE**-0.5), ds.transpose(0, 2, 1) @ q * np.float32(SIZE**-0.5), a.transpose(0, 2, 1) @ dh, dh], axis=-1).reshape(-1, 4 * SIZE)
                slopes = {"out": h.T @ p, "bias": p.sum(0), "inner": inner, "inner_bias": inner_bias, "distance": np.bincount(back.ravel(), ds.sum(0).ravel(), WINDOW).astype("f4"),
                          **dict(zip(parts, np.split(x.T @ slope, 4, axis=1)))}
                order = np.argsort(ids, kind="stable")
                starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
                used, summed = ids[order[starts]], np.add.reduceat((slope @ joined.T)[order], starts)
                step += 1
                for name, slope in [*slopes.items(), ("words", summed)]:
                    at = used if name == "words" else slice(None)
                    first[name][at] = mean = 0.9 * first[name][at] + 0.1 * slope
                    second[name][at] = square = 0.99 * second[name][at] + 0.01 * slope**2
                    w[name][at] -= rate / (1 - 0.9**step) * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return losses


class AttentionScorer:
    """Scores id arrays with tables of each subword's projections."""

    def __init__(self, model: AttentionModel):
        w = model.weights
        self.model, self.out, self.bias, self.inner, self.inner_bias = model, w["out"], w["bias"], w["inner"], w["inner_bias"]
        self.query = w["words"] @ w["query"] * np.float32(SIZE**-0.5)
        self.key, self.value, self.own = (w["words"] @ w[name] for name in ("key", "value", "own"))
        back = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW)).clip(0)
        self.places = w["distance"][back] + MASK

    def _windows(self, ids: np.ndarray, goals: np.ndarray) -> np.ndarray:
        """Natural log-probability of each goal after the ids up to its place."""
        a = self.query[ids] @ self.key[ids].transpose(0, 2, 1)
        a += self.places
        # Scores are small numbers or masked, so their exponentials need no shift.
        np.exp(np.minimum(a, 60, out=a), out=a)
        h = a @ self.value[ids]
        h /= a.sum(-1, keepdims=True)
        h += self.own[ids]
        h = np.tanh(h, out=h).reshape(-1, SIZE)
        group, part = self.model.group[goals.ravel()], self.model.part[goals.ravel()]
        z = h @ self.out
        z += self.bias
        found = z[np.arange(len(z)), group] - np.log(np.exp(z, out=z).sum(-1))
        order, spans = _by_group(group)
        for g, own in spans:
            at = order[own]
            z = h[at] @ self.inner[g]
            z += self.inner_bias[g]
            found[at] += z[np.arange(len(z)), part[at]] - np.log(np.exp(z, out=z).sum(-1))
        return found.reshape(goals.shape) + self.model.within[goals]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10-probability of each id array, every id after those before it and the first after an end id."""
        sizes = np.array([len(t) for t in texts], np.int64)
        goals = np.concatenate([*texts, np.zeros(WINDOW, np.int64)]).astype(np.int64)
        ids = np.roll(goals, 1)
        starts = np.cumsum(sizes) - sizes
        ids[starts[sizes > 0]] = END_ID
        steps = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP))), 0)
        text = np.repeat(np.arange(len(texts)), steps)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
        begin = starts[text] + turn * (WINDOW - OVERLAP)
        total, inside = np.zeros(len(texts)), np.arange(WINDOW)
        for at in range(0, len(text), BATCH):
            own = slice(at, at + BATCH)
            places = begin[own, None] + inside
            scores = self._windows(ids[places], goals[places])
            scored = (places < (starts + sizes)[text[own], None]) & ((turn[own, None] == 0) | (inside >= OVERLAP))
            total += np.bincount(text[own], (scores * scored).sum(-1), len(texts))
        return total / np.log(10)


def _ids(vocabulary: str, words: list[bytes]) -> np.ndarray:
    """Subword ids of a text's lower-cased words, joined by single spaces, and an end id."""
    return np.append(np.frombuffer(encoder(vocabulary).ids(b" ".join(words).decode()), "<u4"), np.uint32(END_ID))


def _encode(vocabulary: str):
    kinds = {"doc_id": pa.int64(), "learned": pa.bool_(), "text": pa.string(), "ids": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [_ids(vocabulary, t.lower().split()).astype("<u4").tobytes() for t in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=list(kinds))

    return run


def _count(size: int):
    """Word counts (word, null, n) and subword counts (null, token, n) of a partition."""
    kinds = {"word": pa.binary(), "token": pa.int32(), "n": pa.int64()}

    def rows(words: list, tokens: list, counts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((words, tokens, counts), kinds.values())], names=list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that encoded texts before needs its remembered words no more.
        encoder.cache_clear()
        words, tokens = Counter(), np.zeros(size, np.int64)
        for batch in slices(batches):
            for text in text_bytes(batch.column(0)):
                words.update(text.lower().split())
                if len(words) > MOST_WORDS:
                    yield rows(list(words), [None] * len(words), list(words.values()))
                    words.clear()
            # The end of a text is counted as the empty word.
            words[b""] += batch.num_rows
            tokens += np.bincount(np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4"), minlength=size)
        yield rows(list(words), [None] * len(words), list(words.values()))
        used = np.flatnonzero(tokens)
        yield rows([None] * len(used), used.tolist(), tokens[used].tolist())

    return run


def training_windows(texts: list[np.ndarray]) -> np.ndarray:
    """Rows of WINDOW + 1 ids that together predict each id of each text once; -1 fills up a text's last row."""
    rows = [np.empty((0, WINDOW + 1), np.int32)]
    for ids in texts:
        line = np.full(-(-len(ids) // WINDOW) * WINDOW + 1, -1, np.int32)
        line[0], line[1 : len(ids) + 1] = END_ID, ids
        rows.append(line[np.arange(0, len(line) - 1, WINDOW)[:, None] + np.arange(WINDOW + 1)])
    return np.concatenate(rows)


def _fit_part(model: AttentionModel, seed: int):
    """Changes of the weights by the texts of a partition, times the subwords behind them, and those subwords' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that encoded texts before needs its remembered words no more.
        encoder.cache_clear()
        before, uses = {name: w.copy() for name, w in model.weights.items()}, np.zeros(len(model.group))

        def chunks() -> Iterator[np.ndarray]:
            held = []
            for batch in slices(batches):
                held.append(training_windows([np.frombuffer(ids, "<u4") for ids in batch.column(0).to_pylist()]))
                if sum(map(len, held)) >= SHUFFLED:
                    yield np.concatenate(held)
                    held.clear()
            if sum(map(len, held)):
                yield np.concatenate(held)

        def counted() -> Iterator[np.ndarray]:
            for windows in chunks():
                ids = windows[:, :-1]
                uses[:] += np.bincount(ids[ids >= 0], minlength=len(uses))
                yield windows

        model.fit_chunks(counted(), seed=seed)
        if uses.any():
            changes = [((w - before[name]) * (uses[:, None] if name == "words" else uses.sum())).ravel() for name, w in model.weights.items()]
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(c).astype("<f8").tobytes()], pa.binary()) for c in (changes, [uses])], names=["changes", "uses"])

    return run


def _fit(model: AttentionModel, ids: DataFrame, subwords: int, passes: int) -> None:
    """Fit on all texts of ``ids``; of each pass only the averaged weights reach the driver."""
    # Tasks with few texts would hardly move the weights before they are averaged.
    ids = ids.coalesce(max(1, subwords // TASK_SUBWORDS))
    for turn in range(passes):
        parts = map_partitions(ids, _fit_part(model, turn), "changes binary, uses binary").rdd
        changes, uses = parts.map(lambda r: (np.frombuffer(r.changes), np.frombuffer(r.uses))).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        at = 0
        for name, w in model.weights.items():
            # A subword's vector is averaged over the tasks that met it.
            w += changes[at : at + w.size].reshape(w.shape) / (np.maximum(uses, 1)[:, None] if name == "words" else uses.sum())
            at += w.size


def _score(model: AttentionModel, known: dict[bytes, int]):
    """Scores of each text, and its words without a place in ``known`` for a later join."""
    logs = {word: np.log10(n + FLOOR) for word, n in known.items()}
    rare = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
    kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(), "rare": rare}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()
        scorer = AttentionScorer(model)
        for batch in slices(batches):
            rows = {"doc_id": batch.column(0), "n_tokens": [], "n_known": [], "base": [], "rare": []}
            for text in text_bytes(batch.column(1)):
                words = [*text.lower().split(), b""]
                found = [logs[w] for w in words if w in logs]
                rows["n_tokens"].append(len(words))
                rows["n_known"].append(len(found))
                rows["base"].append(sum(found))
                rows["rare"].append([{"word": w, "n": n} for w, n in Counter(w for w in words if w not in logs).items()])
            rows["score"] = scorer.score([np.frombuffer(ids, "<u4") for ids in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(rows[name], kind) for name, kind in kinds.items()], names=list(kinds))

    return run


def score_texts(docs: DataFrame, learn: Column, vocabulary: str, passes: int = 2, frequent_words: int = 100_000) -> DataFrame:
    """Score all ``docs`` with counts and a model learned from those where ``learn`` is true.

    One row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10-probability by smoothed word counts) and ``score`` (by the attention
    model).  Null texts are empty.  Both scores see lower-cased (A-Z) words, and
    no white space but what separates them.

    The attention weights are fitted in ``passes`` passes over all training
    documents, and all counts cover them too.  A fitting task gets two million
    subwords or more, so the number of weight copies that are averaged follows
    the size of the corpus.  The ``frequent_words`` most frequent counts travel
    to the tasks, all others are joined.  An empty table gives no rows.
    """
    size = encoder(vocabulary).size
    texts = docs.select(doc_key(), learn.alias("learned"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = saved(map_partitions(texts, _encode(vocabulary), "doc_id long, learned boolean, text string, ids binary"), "encoded-texts")
    learned = texts.where("learned")
    counted = saved(map_partitions(learned.select("text", "ids"), _count(size), "word binary, token int, n long"), "corpus-counts")
    tokens = np.zeros(size)
    for r in counted.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")).collect():
        tokens[r.token] = r.n
    words = saved(counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("count")).where("count > 0"), "word-counts")
    n_train, n_words = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    model = AttentionModel(tokens)
    if tokens.any():
        _fit(model, learned.select("ids"), int(tokens.sum()), passes)
    known = {bytes(r.word): r["count"] for r in words.orderBy(F.desc("count"), "word").limit(frequent_words).collect()}

    scored = map_partitions(texts.select("doc_id", "text", "ids"), _score(model, known), "doc_id long, n_tokens long, n_known long, base double, score double, rare array<struct<word: binary, n: long>>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("w")).select("row", "w.word", "w.n").join(words, "word", "left")
    rare = rare.groupBy(F.col("row").alias("rare_row")).agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n"))).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + FLOOR)).alias("more"))
    total = float(np.log10(n_train + FLOOR * (n_words + 1)))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(rare, F.col("row") == F.col("rare_row"), "left").select(
        doc_id_of(), "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more") - F.col("n_tokens") * total).alias("base_score"), "score")
