"""Credentials in text: known forms, and random strings that a tokenizer's vocabulary cannot compress."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.arrow_text import in_parts, utf8

#: Kind, pattern, the group whose length counts, its least length, and strings of which a text must hold one.
FORMS = [
    ("assign", re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE), 2, 12, (b"passw", b"secret", b"token", b"api")),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 18, (b"akia",)),
    ("hex", re.compile(rb"[0-9a-f]{16,}"), 0, 16, (b"",)),
]
#: The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The least length of a random string.
LEAST = 20
#: An equals sign ends a string, as padding or behind a name.
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{20,}(={1,2}(?![A-Za-z0-9+/=_-]))?")
#: Digests (MD5, SHA-1, SHA-2) and UUIDs are random too, but no secrets.
_DIGEST = re.compile(rb"([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                     rb"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
#: Names and numbers: words, each with digits behind it at most, joined by separators or capitals.
_IDENTIFIER = re.compile(rb"[0-9/_+=-]+|[/_+-]*([A-Z]+|[A-Z]?[a-z]+)[0-9]*([/_+-]+(([A-Z]+|[A-Z]?[a-z]+)[0-9]*|[0-9]+))*[/_+-]*"
                         rb"|[A-Za-z]?[a-z]+([A-Z][a-z]{2,})+[0-9]*")
#: The same between separators, with the separators.
_INNER_DIGEST = re.compile(rb"(^|[/_+-]|(?<=[/_+-]))" + _DIGEST.pattern + rb"([/_+-]|(?==*$))")
_SEPARATOR = re.compile(rb"[/_+-]")
_UNBROKEN = re.compile(rb"[^ ]+")
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class Span(NamedTuple):
    start: int
    order: int
    end: int
    kind: str


class SecretScanner:
    """Finds the spans of secrets in UTF-8 text; positions are bytes."""

    def __init__(self, ranks: str, max_ratio: float):
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.max_ratio = max_ratio

    def surplus(self, found: bytes) -> float:
        """By how many characters the tokens of a string exceed those of language; random strings have 0 or more."""
        return self.max_ratio * len(self.encoding.encode_ordinary(found.decode())) - len(found)

    def random_parts(self, found: bytes) -> Iterator[tuple[int, int]]:
        """Random stretches of an unbroken string: all of it, or those between its words.

        Words beside a key dilute its ratio, and a key can hold separators itself. So stretches are runs of
        whole parts whose surpluses add up to the most.
        """
        if len(found) < LEAST or _DIGEST.fullmatch(found) or _IDENTIFIER.fullmatch(found):
            return
        if self.surplus(found) >= 0:
            yield 0, len(found)
            return
        for stretch in _UNBROKEN.finditer(_INNER_DIGEST.sub(lambda digest: b" " * len(digest[0]), found)):
            bounds = [stretch.start() - 1, *(x.start() for x in _SEPARATOR.finditer(found, *stretch.span())), stretch.end()]
            parts = [(a + 1, b) for a, b in pairwise(bounds)]
            surplus = [self.surplus(found[a:b]) for a, b in parts]
            at = 0
            while at < len(parts):
                total, most, last = 0.0, 0.0, None
                for number in range(at, len(parts)):
                    total += surplus[number]
                    if total < 0:
                        break
                    if total >= most:
                        most, last = total, number
                if last is None:
                    at += 1
                    continue
                start, end = parts[at][0], parts[last][1]
                if end - start >= LEAST and not _IDENTIFIER.fullmatch(found[start:end]):
                    yield start, end
                at = last + 1

    def scan(self, text: bytes) -> list[Span]:
        # every secret has at least its least length without a blank
        unbroken, lower = max(map(len, text.split()), default=0), text.lower()
        spans = [Span(match.start(), order, match.end(), kind)
                 for order, (kind, form, group, least, parts) in enumerate(FORMS)
                 if unbroken >= least and any(part in lower for part in parts)
                 for match in form.finditer(text) if len(match[group]) >= least]
        known, behind = sorted((span.start, span.end) for span in spans), 0
        for match in _CANDIDATE.finditer(text) if unbroken >= LEAST else ():
            while behind < len(known) and known[behind][1] <= match.start():
                behind += 1
            # what known forms leave of it, each without the separator beside them
            start, rest, number = match.start(), [], behind
            while number < len(known) and known[number][0] < match.end():
                a, b = known[number]
                number += 1
                if b > start:
                    rest.append((start, a - 1 if a > start and _SEPARATOR.match(text, a - 1) else a))
                    start = b + 1 if b < match.end() and _SEPARATOR.match(text, b) else b
            for a, b in [*rest, (start, match.end())]:
                spans += [Span(a + x, len(FORMS), a + y, "random") for x, y in self.random_parts(text[a:b])]
        return sorted(spans)


def in_code_points(text: bytes, spans: list[Span]) -> list[dict]:
    """The spans of a text with its code points as positions."""
    if not spans:
        return []
    begun = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [{"kind": span.kind, "start": int(begun[span.start]) - 1, "end": int(begun[span.end - 1])} for span in spans]


def find_secrets(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", max_ratio: float = 2.0) -> DataFrame:
    """Spans of likely secrets in every document.

    Known forms are assignments to names such as ``password`` or ``token`` (``assign``), access keys
    (``access``) and hexadecimal strings (``hex``). Beyond them, an unbroken string of 20 or more characters
    is ``random`` when the vocabulary in ``ranks`` (a file every worker can read) needs a token for every
    ``max_ratio`` characters or fewer: language takes four or more. Beside words, as in a path, the random part
    alone counts. Digests, UUIDs and identifiers made of words or numbers are left out. Returns one row per document with its key and ``spans`` (kind, start and
    end in code points), by start and kind; none for null and empty texts. Other columns are ignored.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(ranks, max_ratio)
        for batch in batches:
            found = [in_code_points(data, scanner.scan(data)) for data in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(_SPAN))], [key, "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, ranks: str, text: str = "text", mark: str = "[secret]", max_ratio: float = 2.0) -> DataFrame:
    """The same rows with every secret (see ``find_secrets``) replaced by ``mark``; overlapping ones by a single mark."""
    at = docs.columns.index(text)

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(ranks, max_ratio)
        for batch in in_parts(batches):
            texts = []
            for data in batch.column(at).cast(pa.binary()).to_pylist():
                kept, last = [], 0
                for span in scanner.scan(data) if data else []:
                    if span.start >= last:
                        kept += [data[last:span.start], mark.encode()]
                    last = max(last, span.end)
                texts.append(b"".join(kept) + data[last:] if kept else data)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(batch.column(at).type))

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts by known form, a digest of their positions, and all positions."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
