"""Packing of tokenized documents into training sequences of one length, balanced by attention cost."""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.arrow_text import utf8

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long"


#: Pre-tokenization that splits at white space and between letters and marks, after a normalizer that ignores case.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CASELESS = ["NFC", "Replace", "Lowercase"]

#: How the byte-level alphabet writes the bytes that have no printable character of their own.
_ALPHABET = {byte: chr(256 + at) for at, byte in enumerate([*range(33), *range(127, 161), 173])}


class TokenCache(dict):
    """Token ids (little-endian unsigned 32-bit) of text between blanks.

    Where a vocabulary ignores case, drops white space and joins nothing across it or between letters and
    marks, a text's ids are those of its blank-separated pieces in order, and a piece seen before costs one
    look-up. Words of Latin letters go to the merge rules directly, all else through the whole tokenizer.
    Bounded: when the cache is full, what was not used since it was last full is dropped; long pieces are
    not kept. Texts of other vocabularies are encoded whole.
    """

    def __init__(self, path: str, entries: int = 200_000, longest: int = 64):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.entries, self.longest = Tokenizer.from_file(path), entries, longest
        self.model, self.older = self.tokenizer.model, {}
        parts = json.loads(self.tokenizer.to_str())
        kinds = [each["type"] for each in (parts["normalizer"] or {}).get("normalizers", [])]
        first = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        self.by_word = kinds == _CASELESS and first.get("pattern") == {"Regex": _WORDS}

    def _ids(self, piece: bytes) -> bytes:
        word = piece.rstrip(b",.;:!?")
        if word and len(word) < len(piece):
            last = word.decode("utf-8", "replace")[-1]
            # lower case or composition may leave other letters with an accent of their own, which joins the marks
            if last < "\u0250" and last.lower().isalpha():
                return self[word] + self[piece[len(word):]]
        if piece.isalpha():  # ASCII letters
            lower = piece.lower()
            if lower != piece:
                return self[lower]
            return array("I", [token.id for token in self.model.tokenize(piece.decode())]).tobytes()
        text = piece.decode("utf-8", "replace")
        if text.isalpha() and max(text) < "\u0250" and (lower := text.lower()).isalpha():
            if lower != text:
                return self[lower.encode()]
            return array("I", [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(_ALPHABET))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self._ids(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return array("I", self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.split()))


class Piece(NamedTuple):
    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def pack(lengths: list[int], capacity: int, attention: float) -> tuple[list[Piece], list[int]]:
    """Pieces of the documents and the token count of each sequence.

    A piece of n tokens costs n + attention * n². Documents longer than a sequence fill whole sequences
    first. What is left goes, in descending length, to the lowest-cost sequence that has room for it; where
    none has, the sequence with the most room takes a part and the rest is placed again. Sequences together
    hold exactly the tokens there are: all are full, and the remainder is dealt to sequences whose lengths
    are powers of two, which are trained in batches of their own length and need no padding either.
    """
    pieces, sizes, tails = [], [], []
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            pieces.append(Piece(doc, start, capacity, len(sizes), 0))
            sizes.append(capacity)
            start += capacity
        if start < length:
            tails.append((start - length, doc, start))
    full, rest = divmod(-sum(tail[0] for tail in tails), capacity)
    first = len(sizes)
    sizes += [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    total = np.array(sizes[first:], dtype=np.int64)
    room, cost = total.copy(), np.zeros(len(total))
    heapq.heapify(tails)
    while tails:
        length, doc, start = heapq.heappop(tails)
        fits = np.flatnonzero(room >= -length)
        at = fits[np.argmin(cost[fits])] if len(fits) else int(np.argmax(room))
        taken = min(-length, int(room[at]))
        pieces.append(Piece(doc, start, taken, first + int(at), int(total[at] - room[at])))
        room[at] -= taken
        cost[at] += taken + attention * taken * taken
        if taken < -length:
            heapq.heappush(tails, (length + taken, doc, start + taken))
    return pieces, sizes


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                   end_id: int = 1, attention: float = 1 / 2048, block_tokens: int = 1 << 20) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens; one row per piece of a document.

    A document's ids are those of its text under ``tokenizer`` (a file every worker can read) followed by
    ``end_id``; a null or empty text is ``end_id`` alone. A row holds the key, ``start`` and ``length`` of the
    piece in its document, its ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and ``sequence_tokens``. Every id lies in exactly one piece. Rows with equal or
    null keys are documents of their own; other columns are ignored. ``capacity`` is a power of two.

    Each task packs what it reads in blocks of about ``block_tokens`` tokens, so nothing is shuffled, memory
    is bounded by a block and the longest document, and a lost task repeats only its own sequences.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    kind = docs.schema[key].dataType.simpleString()

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = TokenCache(tokenizer), np.array([end_id], "<u4").tobytes()
        sequence, keys, ids, held = TaskContext.get().partitionId() << 33, [], [], 0

        def packed() -> tuple[pa.RecordBatch, int]:
            pieces, sizes = pack([len(x) // 4 for x in ids], capacity, attention)
            doc, start, length, at, offset = np.array(pieces, dtype=np.int64).reshape(-1, 5).T
            return pa.RecordBatch.from_arrays([
                pa.array(keys, key_type).take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([ids[p.doc][4 * p.start:4 * (p.start + p.length)] for p in pieces], pa.binary()),
                pa.array(np.array([len(x) // 4 for x in ids])[doc]), pa.array(at + sequence), pa.array(offset),
                pa.array(np.array(sizes)[at])], names), len(sizes)

        names = [key, *(x.split()[0] for x in PIECES.split(", "))]
        for batch in parts:
            key_type = batch.column(0).type
            for name, data in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                keys.append(name)
                ids.append(cache.encode(data) + end)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    out, used = packed()
                    yield out
                    sequence += used
                    keys, ids, held = [], [], 0
        if ids:
            yield packed()[0]

    return docs.select(key, text).mapInArrow(batches, f"`{key}` {kind}, {PIECES}")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_tokens")
