"""Vector codes against a brute-force search for the nearest entries."""

import numpy as np
import pytest

from examflow.llm import vector_codes

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("size", [1, 2, 31, 32, 33, 200, 256])
@pytest.mark.parametrize("block", [1, 4, 32])
def test_search_finds_the_nearest_entry(size, block):
    draw = np.random.default_rng(size)
    entries, points = draw.integers(-3, 3, (size, 4)), draw.integers(-3, 3, (600, 4)).astype(float)  # full of ties and repeats
    nearest, distance = vector_codes.Codebook(entries, block).nearest(points)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def brute_force(rows, parts, entries, rounds):
    v = np.floor(np.array([e for _, e in sorted(rows)], float) * 1024).astype(int).reshape(len(rows), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = np.array([((v[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)])
        codes = distance.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in set(codes[p].tolist()):
                    of = v[codes[p] == e, p]
                    books[p, e] = of.sum(axis=0) // len(of)
    return books, {key: ("".join(f"{c:02x}" for c in codes[:, n]), int(distance[:, n].min(axis=1).sum())) for n, (key, _) in enumerate(sorted(rows))}


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_brute_force(spark, count):
    draw = np.random.default_rng(count)
    sound = [(n, draw.normal(size=8).astype(np.float32).tolist()) for n in range(count)]
    sound[3] = (3, sound[2][1])
    odd = [(-1, None), (-2, []), (-3, [None] * 8), (-4, [NAN] + [1.0] * 7), (-5, [INF] * 8)]
    rows = spark.createDataFrame([(k, e, "x", "y") for k, e in sound + odd], "vec_id long, embedding array<float>, code string, entry string").repartition(5)
    books = vector_codes.fit_codebooks(rows, entries=16, rounds=3)
    expected_books, expected = brute_force(sound, 4, 16, 3)
    assert (np.array(books) == expected_books).all()
    assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(rows, books).collect()} == expected


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    for rows in (none, none.where("false")):
        assert vector_codes.fit_codebooks(rows) == []
        assert vector_codes.encode_vectors(rows, []).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>"))


def test_registered_query_sums_errors_by_label(spark, tmp_path):
    rows = [(n, [float(n % 7)] * 8, None if n % 3 == 0 else n % 3) for n in range(400)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert len(found) == 400 and len({r.codebooks_sha256 for r in found}) == 1
    for label in (None, 1, 2):
        of = [r for r in found if rows[r.vec_id][2] == label]
        assert {r.label_error for r in of} == {sum(r.error for r in of)}
