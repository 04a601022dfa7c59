"""Periodic runs against a brute-force comparison of every word with the one a period ahead."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from examflow.llm.periodic_runs import find_runs, runs_of


def brute_force(words, shortest, exponent):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        same = [words[n] == words[n + period] for n in range(len(words) - period)] + [False]
        start = None
        for n, each in enumerate(same):
            if each and start is None:
                start = n
            elif not each and start is not None:
                length = n + period - start
                if length >= max(shortest, exponent * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted([start, length, period] for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 5), st.lists(st.integers(0, 2), max_size=12), st.sampled_from([(1, 2), (5, 3), (24, 3)]))
def test_runs_equal_brute_force(passage, times, rest, bounds):
    words = rest + passage * times + passage[:3] + rest
    assert sorted(runs_of(np.array(words, np.int64), *bounds).tolist()) == brute_force(words, *bounds)


def test_long_runs():
    assert runs_of(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    assert runs_of(np.arange(200_000) % 70_000).tolist() == []  # less than three periods
    assert runs_of(np.arange(200_000) % 66_000).tolist() == [[0, 200_000, 66_000]]


def test_odd_texts(spark):
    line = " ".join(f"w{n}" for n in range(10))
    texts = [None, "", " \n ", "a " * 23, "a\t" * 24, f"head {line}\n{line}\x0b{line} tail", f"{line} {line} {line}", "é x " * 30, "one two", "a " * 24]
    rows = spark.createDataFrame([(n % 9, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, runs int")
    for block in (1, 1 << 17):
        found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(rows, block_words=block).collect())
        assert found == sorted([
            (0, [], ""), (1, [], ""), (2, [], ""), (3, [], " ".join("a" * 23)), (4, [(0, 24, 1)], "a"),
            (5, [(1, 30, 10)], f"head {line} tail"), (6, [(0, 30, 10)], line), (7, [(0, 30, 1)], "é x"), (8, [], "one two"), (0, [(0, 24, 1)], "a")])
    assert find_runs(rows.where("false")).count() == 0
