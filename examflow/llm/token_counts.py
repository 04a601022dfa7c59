"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from examflow.llm.arrow_text import utf8
from examflow.llm.secret_scans import SPLIT

RULES = ("first", "largest", "split")
#: Longer runs of white space than the split pattern's search can step back through.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class TokenSpans:
    """Encodes a text and gives the code points that each token covers."""

    def __init__(self, ranks: str):
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.unsplit = tiktoken.Encoding("blanks", pat_str=r"(?s:.+)", mergeable_ranks=known, special_tokens={})
        self.size = np.zeros(max(known.values()) + 1, np.int64)
        self.size[list(known.values())] = [len(token) for token in known]

    def ids(self, text: str) -> np.ndarray:
        """Token ids. The split pattern makes one piece of a run of blanks, but for the last one before a word."""
        found, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += [self.encoding.encode_to_numpy(text[at:run.start()]), self.unsplit.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*found, self.encoding.encode_to_numpy(text[at:])]).astype(np.int64)

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token. One that holds part of a code point covers all of it."""
        ends = np.cumsum(self.size[self.ids(text.decode())])
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(ends) else ends
        # code points begun up to and with each byte
        begun = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        return (begun[starts] - 1, begun[ends - 1]) if len(ends) else (ends, ends)


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; section i runs from ``bounds[i]`` to ``bounds[i + 1]`` and sections leave no gap."""
    sections = len(bounds) - 1
    first = np.searchsorted(bounds, starts, "right") - 1
    counts = np.zeros(sections)
    last = np.searchsorted(bounds, ends, "left") - 1
    whole = first == last
    counts += np.bincount(first if rule == "first" else first[whole], minlength=sections)
    if rule != "first":
        for a, b, start, end in zip(first[~whole], last[~whole], starts[~whole], ends[~whole]):
            shares = np.diff(np.clip(bounds[a:b + 2], start, end))
            if rule == "largest":
                counts[a + np.argmax(shares)] += 1
            else:
                counts[a:b + 1] += shares / (end - start)
    return counts


def count_tokens(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", break_at: str = r"\n\s*",
                 rule: str = "first") -> DataFrame:
    """Tokens of every section of every document.

    The text is encoded once as a whole with the vocabulary in ``ranks`` (a file every worker can read), as a
    model reads it; token spans are then joined to the sections, which end behind each match of ``break_at``.
    A token that crosses a section's end counts by ``rule``: for the section of its ``first`` character, for
    the one with the ``largest`` part of it (the earlier one in a tie), or for each by its part (``split``).
    The counts of a document add up to its tokens. Returns the key, ``section`` (from 0), ``start`` and ``end``
    (code points) and ``n_tokens``. A null or empty text is one empty section. Rows with equal keys are
    counted each on its own; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, breaks = TokenSpans(ranks), re.compile(break_at)
        for batch in batches:
            row, section, start, end, tokens = [], [], [], [], []
            for at, data in enumerate(utf8(batch.column(1))):
                body = data.decode()
                cuts = [m.end() for m in breaks.finditer(body) if 0 < m.end() < len(body)]
                bounds = np.array([0, *dict.fromkeys(cuts), len(body)])
                row.append(np.full(len(bounds) - 1, at))
                section.append(np.arange(len(bounds) - 1))
                start.append(bounds[:-1])
                end.append(bounds[1:])
                tokens.append(attribute(*spans.of(data), bounds, rule) if body else np.zeros(1))
            if row:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(row))),
                     *(pa.array(np.concatenate(x)) for x in (section, start, end, tokens))],
                    [key, "section", "start", "end", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, section long, start long, end long, n_tokens double")


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every paragraph of all documents."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return counted.withColumn("n_tokens", counted.n_tokens.cast("long"))
