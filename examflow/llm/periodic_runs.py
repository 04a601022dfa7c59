"""Periodic runs: stretches of words that repeat themselves three times or more, and texts without the repeats.

A text that repeats w, as in "w w w ...", holds squares ("w w"). The search sorts the suffixes of the text and looks at
each interval of suffixes that share exactly ``depth`` words. Two of them that start ``depth`` words apart, in different
children of the interval, begin a square that the next word breaks; so for every suffix of the smaller child one look at
the inverse suffix array tells whether the suffix ``depth`` words before or behind it lies in the other child. Rotating
such a square to the left, for as long as the words agree, gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from examflow.llm.arrow_text import utf8


def _equal_stretches(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``words``, and for k = 0, 1, ... a rank that is equal where the next 2^k words are equal.

    A rank is the first place of its group in the suffix array; the last level holds no two equal ranks. Each level has
    one more element, -1, for the end of the text. Only suffixes whose group has several members are sorted again.
    """
    n = len(words)
    suffixes, old, behind, levels, step = np.argsort(words, kind="stable"), np.zeros(n, np.int64), words.astype(np.int64), [], 1
    active, rank = suffixes, np.full(n + 1, -1, np.int64)
    by = behind[suffixes]
    while True:
        # ``active`` is sorted by the old group and what follows; both together make up the new groups
        group, place = old[active], np.arange(len(active))
        first_of_old = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, place, 0))
        starts = (np.diff(group, prepend=-1) != 0) | (np.diff(by, prepend=-2) != 0)
        first = np.maximum.accumulate(np.where(starts, place, 0))
        rank[active] = group + first - first_of_old
        suffixes[group + place - first_of_old] = active
        levels.append(rank.astype(np.int32))
        single = starts & np.append(starts[1:], True)
        active = active[~single]
        if not len(active):
            return suffixes, levels
        old, by = rank, rank[np.minimum(active + step, n)]
        order = np.argsort(rank[active] * (n + 1) + by + 1, kind="stable")
        active, by, step, old = active[order], by[order], 2 * step, rank[:n].copy()


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are the same from ``a`` and from ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    return length


def _shared_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are the same before ``a`` and before ``b``, where a < b."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        start = a - length - (1 << k)
        inside = start >= 0
        length += (inside & (levels[k][start * inside] == levels[k][(start + b - a) * inside])).astype(np.int64) << k
    return length


def _intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that split an interval of suffixes, where the left child begins and where the interval ends.

    ``common`` holds the words shared by neighbours in the suffix array. The child left of place t begins at the last
    value up to ``common[t]`` before t; what is right of t ends before the first lower value behind it.
    """
    split = np.flatnonzero(common)
    left, right = np.arange(-1, len(common) - 1), np.arange(1, len(common) + 1)
    common = np.append(common, 0)
    open_ = split
    while len(open_ := open_[common[left[open_]] > common[open_]]):
        left[open_] = left[left[open_]]
    open_ = split
    while len(open_ := open_[common[right[open_]] >= common[open_]]):
        right[open_] = right[right[open_]]
    return split, left[split], right[split]


def runs_of(words: np.ndarray, shortest: int = 24, exponent: int = 3, chunk: int = 1 << 20) -> np.ndarray:
    """Rows of (start, length, period), by start and period, of the runs in a sequence of word numbers.

    A run has at least ``shortest`` words and ``exponent`` (2 or more) periods, its period is the smallest one, and no
    neighbouring word continues it.
    """
    if len(words) < shortest:
        return np.empty((0, 3), np.int64)
    suffixes, levels = _equal_stretches(words)
    rank = levels[-1]
    common = np.zeros(len(words), np.int64)
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    common[near] = _shared(levels, suffixes[near - 1], suffixes[near])
    split, left, right = _intervals(common)
    # three whole periods begin three suffixes of one interval; most intervals hold two
    enough = (right - left >= min(exponent, 3)) | (common[left] == common[split])
    split, left, right = split[enough], left[enough], right[enough]
    smaller_left = split - left <= right - split
    start, size = np.where(smaller_left, left, split), np.where(smaller_left, split - left, right - split)
    other, other_end = np.where(smaller_left, split, left), np.where(smaller_left, right, split)
    total, found, at = np.cumsum(size), [], 0
    while at < len(split):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + chunk, "right")))
        node = np.repeat(np.arange(at, upto), size[at:upto])
        member = np.arange(len(node)) + np.repeat(start[at:upto] - np.cumsum(size[at:upto]) + size[at:upto], size[at:upto])
        suffix, depth = suffixes[member], common[split[node]]
        for partner, begin in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < len(words))
            place = rank[partner * inside]
            square = inside & (place >= other[node]) & (place < other_end[node])
            found.append(np.stack([begin[square], depth[square]]))
        at = upto
    begin, period = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    before = _shared_before(levels, begin, begin + period)
    runs = np.stack([begin - before, 2 * period + before, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(shortest, exponent * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a run is also found at multiples of its period
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], shortest: int, exponent: int) -> list[np.ndarray]:
    """The runs of each text. All are searched as one sequence, in which no word occurs in two texts."""
    numbers, base, at = [], 0, [0]
    for words in texts:
        number = dict(zip(seen := dict.fromkeys(words), range(base, base + len(seen))))
        numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        base += len(seen)
        at.append(at[-1] + len(words))
    runs = runs_of(np.concatenate(numbers), shortest, exponent) if numbers else np.empty((0, 3), np.int64)
    cuts = np.searchsorted(runs[:, 0], at)
    return [runs[a:b] - [first, 0, 0] for a, b, first in zip(cuts[:-1], cuts[1:], at)]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single blanks, without those that a run repeats after its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[n] for n in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 24, exponent: int = 3,
              block_words: int = 1 << 17) -> DataFrame:
    """The periodic runs of every text, and the text without their repeats.

    Words are what ASCII white space separates. A run is a stretch of ``shortest`` or more words that consists of
    ``exponent`` or more periods (2 at least; the last one may be cut), and that no neighbouring word continues. Returns
    one row per row of ``docs``: the key, ``runs`` (start and length in words, and the smallest period, by start and
    period) and ``collapsed``, the words joined by single blanks without those that any run holds behind its first
    period. A null text is read as an empty one; rows with equal or null keys are texts of their own; other columns are
    ignored. Texts are searched in blocks of about ``block_words`` words; memory is bounded by a block or the longest
    text, at some 200 bytes a word.
    """
    kind, shape = docs.schema[key].dataType.simpleString(), "runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held = [], 0, 0
            for number, data in enumerate(utf8(batch.column(1)), 1):
                texts.append(data.split())
                held += len(texts[-1])
                if held >= block_words or number == len(batch):
                    runs = _search(texts, shortest, exponent)
                    fields = np.concatenate(runs).reshape(-1, 3).T
                    ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(first, len(texts)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                            [pa.array(column) for column in fields], ["start", "length", "period"])),
                        pa.array(list(map(_without_repeats, texts, runs)), pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])
                    texts, first, held = [], number, 0

    return docs.select(key, text).mapInArrow(search, f"`{key}` {kind}, {shape}")
