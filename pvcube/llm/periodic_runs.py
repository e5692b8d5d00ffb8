"""Runs of periodic words inside texts, such as a phrase pasted over and over.

A run is a stretch of words that repeats with some period, at least twice, and
cannot be extended.  For each period p, compare the words at 0, p, 2p and so on
with the words p later: a run of two or more periods always holds one such pair.
This harmonic grid has n log n pairs for n words, and few of them start with
equal words.  For those, the length of the common passage behind and before the
pair gives the whole run.

Common passages are found without sorting all suffixes.  Only positions of a
difference cover are sorted.  Any two positions reach members of the cover
together within a few words, and from there the shortest common prefix between
neighbours in sorted order answers at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import map_partitions, slices, text_bytes

#: Every difference modulo STEP is one of two members of COVER.
STEP, COVER = 13, (0, 1, 3, 9)
IN_COVER = np.isin(np.arange(STEP), COVER)
#: Words from a pair of positions (modulo STEP) to the first pair of cover members.
TO_COVER = np.array([[next(k for k in range(STEP) if IN_COVER[(a + k) % STEP] and IN_COVER[(b + k) % STEP])
                      for b in range(STEP)] for a in range(STEP)])
#: Words compared one by one before any suffix is sorted, and grid pairs handled at once.
NEAR, PAIRS = 8, 1 << 20


def same_words(words: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray | int, way: int = 1) -> np.ndarray:
    """How many words from ``left`` and ``right`` on are equal, up to ``most``; ``way`` -1 reads backwards."""
    equal = np.zeros(len(left), np.int64)
    most = np.broadcast_to(most, len(left))
    open_ = np.flatnonzero(most > 0)
    for k in range(int(most.max(initial=0))):
        open_ = open_[words[left[open_] + way * k] == words[right[open_] + way * k]]
        equal[open_] += 1
        open_ = open_[most[open_] > k + 1]
        if not len(open_):
            break
    return equal


def _ranks(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order by ``keys`` (last first) and the rank of each row, equal rows sharing one."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


class CommonPassages:
    """Length of the common passage from any two positions of ``words``.

    ``words`` must end with a word that occurs nowhere else, as must every text
    in it, so that no common passage leaves a text.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        at = np.flatnonzero(IN_COVER[np.arange(len(words)) % STEP])
        self.place = np.full(len(words), -1)
        self.place[at] = np.arange(len(at))
        padded = np.append(words, np.zeros(STEP, words.dtype))
        order, ranks = _ranks(*[padded[at + k] for k in range(STEP - 1, -1, -1)])
        levels, length = [ranks], STEP
        while ranks[order[-1]] < len(at) - 1:
            # A position STEP further is in the cover too, so known ranks of later samples order twice the length.
            later = at + length
            behind = np.where(later < len(words), ranks[self.place[np.minimum(later, len(words) - 1)]] + 1, 0)
            order, ranks = _ranks(behind, ranks)
            levels.append(ranks)
            length *= 2
        self.rank = ranks
        left, right = at[order[:-1]], at[order[1:]]
        shared = np.zeros(len(left), np.int64)
        for level in reversed(levels[:-1]):
            length //= 2
            a, b = left + shared, right + shared
            inside = np.flatnonzero(np.maximum(a, b) < len(words))
            shared[inside[level[self.place[a[inside]]] == level[self.place[b[inside]]]]] += length
        shared += same_words(words, left + shared, right + shared, STEP)
        self.least = [shared]
        while 2 ** len(self.least) <= len(shared):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = TO_COVER[left % STEP, right % STEP]
        found = same_words(self.words, left, right, steps)
        far = np.flatnonzero(found == steps)
        a = self.rank[self.place[left[far] + steps[far]]]
        b = self.rank[self.place[right[far] + steps[far]]]
        first, last = np.minimum(a, b), np.maximum(a, b)
        for power in np.unique(widths := np.frexp(last - first)[1] - 1):
            some = widths == power
            found[far[some]] += np.minimum(self.least[power][first[some]], self.least[power][last[some] - 2**power])
        return found


def grid_pairs(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid positions with their periods, up to half of the ``longest`` text, where a word equals the one a period later."""
    places, periods, held = [], [], 0
    for period in range(1, longest // 2 + 1):
        at = np.flatnonzero(words[:-period:period] == words[period::period])
        if len(at):
            places.append(at * period)
            periods.append(np.full(len(at), period))
            held += len(at)
        if held > PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _beyond(words: np.ndarray, text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Common passage lengths, sorting suffixes of only those texts that hold the positions."""
    keep = np.isin(text, text[left])
    moved = np.cumsum(keep) - 1
    return CommonPassages(words[keep]).length(moved[left], moved[right])


def find_runs(words: np.ndarray, text: np.ndarray, longest: int, least_words: int) -> np.ndarray:
    """Runs as rows (start, end, smallest period), sorted, in texts laid end to end.

    ``words`` are numbers; its first entry and the one behind each text occur
    only once.  ``text`` numbers the text of each entry.
    """
    runs = np.zeros((0, 3), np.int64)
    for at, period in grid_pairs(words, longest):
        same = text[at] == text[at + period]
        at, period = at[same], period[same]
        ahead = same_words(words, at, at + period, NEAR)
        back = same_words(words, at - 1, at + period - 1, NEAR, way=-1)
        least = np.maximum(least_words, 2 * period)
        hopeful = np.flatnonzero((ahead == NEAR) | (back == NEAR) | (ahead + back + period >= least))
        at, period, ahead, back, least = at[hopeful], period[hopeful], ahead[hopeful], back[hopeful], least[hopeful]
        if len(far := np.flatnonzero(ahead == NEAR)):
            ahead[far] += _beyond(words, text, at[far] + NEAR, at[far] + period[far] + NEAR)
        if len(far := np.flatnonzero(back == NEAR)):
            # Reading backwards is reading the reversed words forwards; the entry before a text then ends it.
            last = len(words) - 1
            back[far] += _beyond(words[::-1], np.append(text[1:], -1)[::-1], last - (at[far] - 1 - NEAR), last - (at[far] + period[far] - 1 - NEAR))
        long = ahead + back + period >= least
        found = np.stack([at - back, at + period + ahead, period], axis=1)[long]
        runs = np.concatenate([runs, found])
        runs = runs[np.lexsort(runs.T[::-1])]
        # A run also shows up with multiples of its period.
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs


class WordNumbers(dict):
    """Numbers words from 1 in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self) + 1
        return self[word]


def runs_of_texts(texts: list[bytes], least_words: int = 12) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs as (start, length, period), and its words without the repeats of any run."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    numbers = WordNumbers()
    line = np.empty(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    line[0] = 0
    for own, start, end in zip(words, starts, ends):
        line[start:end] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
    line[ends] = -1 - np.arange(len(ends))
    text = np.append(-1, np.repeat(np.arange(len(sizes)), sizes + 1))
    runs = find_runs(line, text, int(sizes.max(initial=0)), least_words)
    change = np.zeros(len(line) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    found = [[] for _ in texts]
    for (start, end, period), i in zip(runs.tolist(), text[runs[:, 0]].tolist()):
        found[i].append((start - int(starts[i]), end - start, period))
    kept = [b" ".join(own) if not own_runs else b" ".join([w for w, drop in zip(own, repeated[s:e].tolist()) if not drop])
            for own, own_runs, s, e in zip(words, found, starts, ends)]
    return found, kept


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Find all runs of repeated words in every whole text and collapse them.

    A run has ``least_words`` words or more and at least twice its smallest
    period, and no neighbouring word continues it.  One row per row of ``docs``:
    ``doc_id``, ``runs`` (start, length and period in words, sorted) and
    ``collapsed``, the words left when each run keeps only its first period,
    joined by single spaces.  A null text is an empty one; an empty table gives
    no rows.  A text's memory grows with its words times the logarithm of those
    in repeated texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            found, kept = runs_of_texts(text_bytes(batch.column(1)), least_words)
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, target.field("runs").type), pa.array(kept, pa.binary()).cast(pa.string())], schema=target)

    return map_partitions(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)
