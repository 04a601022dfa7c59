"""Removal of benchmark passages from training text, found with a suffix automaton over the items' words."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.arrow_text import in_parts, utf8
from examflow.session import new_work_dir

#: Lower-cases A-Z and turns every byte that is no ASCII letter, digit or part of a longer code point into a blank.
_WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


#: Marks a state that no word follows; word numbers are 0 and up, separators below 0.
NO_WORD = -1 << 62


def in_order(keys: Iterable) -> list:
    """Keys in ascending order, nulls last."""
    return sorted(keys, key=lambda x: (x is None, x))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS_ONLY).split()


class ItemAutomaton:
    """Suffix automaton of all items' word sequences, each followed by a separator that no text contains.

    A state stands for all word sequences that end at the same places of the items. Reading a text, the
    automaton keeps the longest sequence that ends at the current word and occurs in an item. Items shorter
    than ``window`` count when they occur whole.

    Most states are followed by one word alone. It lies in flat arrays, ``word`` and ``to``; only states with
    further words have a dictionary for them, in ``more``. That takes some 20 bytes for each word of the items.
    """

    def __init__(self, items: Iterable[tuple[object, bytes]], window: int):
        self.window, self.vocabulary = window, {}
        self.word, self.to, self.more = array("q", [NO_WORD]), array("i", [0]), {}
        self.link, self.length = array("i", [-1]), array("i", [0])
        keys, ends, self.shortest, last = [], array("q"), window, 0
        for number, (item, text) in enumerate(items):
            keys.append(item)
            found = words(text)
            for count, word in enumerate(found, 1):
                last = self._add(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                if count >= window or count == len(found):
                    ends.extend((last, min(count, window), number))
            if found:
                self.shortest = min(self.shortest, len(found))
                last = self._add(last, -1 - number)
        for at in range(0, len(ends), 3):
            while self.length[self.link[ends[at]]] >= ends[at + 1]:
                ends[at] = self.link[ends[at]]
        #: By state: the items with a window that ends there, and the window's length. Equal lists are kept once.
        self.windows: dict[int, tuple[tuple[int, tuple], ...]] = {}
        rows, kept = np.unique(np.frombuffer(ends, np.int64).reshape(-1, 3), axis=0), {}
        own = {}
        for (state, size), group in groupby(rows.tolist(), key=lambda row: (row[0], row[1])):
            window_items = (size, tuple(in_order({keys[number] for _, _, number in group})))
            own[state] = (*own.get(state, ()), kept.setdefault(window_items, window_items))
        for state in np.argsort(self.length, kind="stable")[1:].tolist():
            found = self.windows.get(self.link[state], ()) + own.get(state, ())
            if found:
                self.windows[state] = kept.setdefault(found, found)

    def _after(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, or 0."""
        if self.word[state] == word:
            return self.to[state]
        return self.more[state].get(word, 0) if state in self.more else 0

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (NO_WORD, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _state(self, length: int, link: int, word: int = NO_WORD, to: int = 0) -> int:
        for column, value in ((self.length, length), (self.link, link), (self.word, word), (self.to, to)):
            column.append(value)
        return len(self.length) - 1

    def _add(self, last: int, word: int) -> int:
        new = self._state(self.length[last] + 1, 0)
        while last != -1 and not self._after(last, word):
            self._lead(last, word, new)
            last = self.link[last]
        if last != -1:
            at = self._after(last, word)
            if self.length[at] != self.length[last] + 1:
                clone = self._state(self.length[last] + 1, self.link[at], self.word[at], self.to[at])
                if at in self.more:
                    self.more[clone] = dict(self.more[at])
                while last != -1 and self._after(last, word) == at:
                    self._lead(last, word, clone)
                    last = self.link[last]
                self.link[at] = clone
                at = clone
            self.link[new] = at
        return new

    def scan(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words (start, end) inside occurring windows, in order and apart, and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0])).astype(np.int8)))
        spans, items = [], set()
        after, link, length, windows = self._after, self.link, self.length, self.windows
        for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.shortest].tolist():
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                following = after(state, word)
                while state and not following:
                    state = link[state]
                    matched = length[state]
                    following = after(state, word)
                if following:
                    state = following
                    matched += 1
                    if state in windows and matched >= self.shortest:
                        covered = 0
                        for size, own in windows[state]:
                            if size <= matched:
                                # a longest match of at least a window consists of windows
                                covered = max(covered, size)
                                items.update(own)
                        if covered:
                            begin = at - covered
                            while spans and spans[-1][1] >= begin:
                                begin = min(begin, spans.pop()[0])
                            spans.append((begin, at))
        return spans, items


def _automata(items: DataFrame, key: str, text: str, window: int, max_chars: int) -> Iterator:
    """Broadcast automata that together hold all items, each of about ``max_chars`` characters at most."""
    spark, group, held = items.sparkSession, [], 0
    for item, body in items.where(F.col(text).isNotNull()).select(key, text).toLocalIterator():
        if group and held + len(body) > max_chars:
            yield spark.sparkContext.broadcast(ItemAutomaton(group, window))
            group, held = [], 0
        group.append((item, body.encode()))
        held += len(body)
    yield spark.sparkContext.broadcast(ItemAutomaton(group, window))


def find_overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = 10, max_chars: int = 8_000_000) -> DataFrame:
    """The words of every document that lie in a passage of a benchmark item.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. A passage is
    ``window`` consecutive words of an item, or all words of a shorter one. Returns one row per document:
    the key, ``n_words``, ``spans`` (start and end of each run of hit words, counted in words) and ``items``
    (keys of the items with a passage in it, in order; items without a key count as one). Null and empty texts
    have no words; items without words match nothing; other columns are ignored. Items of over ``max_chars``
    characters in all are searched in groups, one after the other, with the same result.
    """
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    found = f"n_words long, spans array<struct<start:long,end:long>>, items array<{kinds[1]}>"
    names, item_type = [key, text, "n_words", "spans", "items"], _arrow_type(items, item_key)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scanned(rows: DataFrame, automaton: Broadcast) -> DataFrame:
        """``rows`` (key, text and what was found so far) with what one group of items adds."""
        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [words(data) for data in utf8(batch.column(1))]
                hits = [automaton.value.scan(each) for each in texts]
                spans, keys = [each for each, _ in hits], [each for _, each in hits]
                if batch.num_columns > 2:
                    before = [[(x["start"], x["end"]) for x in each] for each in batch.column(3).to_pylist()]
                    spans, keys = list(map(joined, before, spans)), [each.union(old) for each, old in zip(keys, batch.column(4).to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array([len(each) for each in texts], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in each] for each in spans], span_type),
                    pa.array([in_order(each) for each in keys], pa.list_(item_type))], names)

        return rows.mapInArrow(scan, f"`{key}` {kinds[0]}, `{text}` string, {found}")

    rows, last = docs.select(key, text), None
    for number, automaton in enumerate(_automata(items, item_key, item_text, window, max_chars)):
        if last is not None:
            path = f"{new_work_dir(docs.sparkSession, 'passages')}/{number}"
            rows.write.parquet(path)
            rows = docs.sparkSession.read.parquet(path)
            last.unpersist()
        rows, last = scanned(rows, automaton), automaton
    return rows.drop(text)


def joined(*spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """All spans in order, those that touch or overlap as one."""
    done = []
    for start, end in sorted(chain(*spans)):
        if done and done[-1][1] >= start:
            start, last = done.pop()
            end = max(end, last)
        done.append((start, end))
    return done


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                    item_text: str = "text", window: int = 10, max_coverage: float = 0.5,
                    max_chars: int = 8_000_000) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that consist of them.

    A document of whose words more than ``max_coverage`` lie in passages (see ``find_overlaps``) is dropped.
    From others each passage is cut, up to the next word, until none is left: a cut can join words into a new
    one. All other rows, with null and empty texts, stay as they are. Returns the columns of ``docs``.
    Items of over ``max_chars`` characters in all are held in groups, which changes nothing in the result. All
    groups are in the memory of every task, at some 10 bytes a character.
    """
    automata, at = list(_automata(items, item_key, item_text, window, max_chars)), docs.columns.index(text)

    def passages(found: list[bytes]) -> list[tuple[int, int]]:
        return joined(*(automaton.value.scan(found)[0] for automaton in automata))

    def clean(data: bytes) -> bytes | None:
        found = words(data)
        spans = passages(found)
        if sum(b - a for a, b in spans) > max_coverage * len(found):
            return None
        while spans:
            bounds = [match.start() for match in _WORD.finditer(data)] + [len(data)]
            kept, last = [], 0
            for a, b in spans:
                kept.append(data[last:bounds[a]])
                last = bounds[b]
            data = b"".join(kept) + data[last:]
            spans = passages(words(data))
        return data

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [clean(data) for data in utf8(batch.column(at))]
            keep = pa.array([each is not None for each in texts])
            missing = batch.column(at).is_null().to_pylist()
            column = pa.array([None if none else each for none, each in zip(missing, texts)], pa.binary())
            yield batch.set_column(at, batch.schema.field(at), column.cast(batch.column(at).type)).filter(keep)

    return docs.mapInArrow(cut, docs.schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = find_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
