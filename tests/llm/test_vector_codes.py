"""Vector codes against a plain version that holds all vectors at once."""

import numpy as np
import pytest

from fieldlens.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of ``vectors`` in the order of their ids."""
    whole = np.floor(np.array(vectors, float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes = distance.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = whole[codes[:, p] == e, p]
                    if len(own):
                        books[p, e] = [sum(c) // len(own) for c in own.T.tolist()]
    return codes.tolist(), distance.min(2).sum(1).tolist(), books


@pytest.mark.parametrize("rounds", [0, 1, 2, 4])
def test_codes_equal_a_plain_version(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "CELL", 20)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 8)).round(3)
    vectors[200:450] = vectors[3]
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    order = rng.permutation(len(rows))
    frame = spark.createDataFrame([rows[i] for i in order], "id long, v array<double>, code_of string")
    coded, books = vector_codes.compress_vectors(frame, "id", "v", 4, 16, rounds)
    codes, errors, expected = plain(vectors, 4, 16, rounds)
    got = sorted(coded.collect())
    assert [(r.id, r.code, r.error, r.code_of) for r in got] == [
        (i, c, e, "x") for i, (c, e) in enumerate(zip(codes, errors, strict=True))]
    assert (books == expected).all()


def test_only_parts_that_change_entry_move(spark):
    def blocks(it):
        return [(k, len(m)) for k, m in it]

    rng = np.random.default_rng(6)
    n, books = 400, rng.integers(-99, 99, (1, 5, 2))
    m = vector_codes.Members(np.arange(n), np.zeros(n, np.int16), np.zeros(n, np.int16),
                             rng.integers(-99, 99, (n, 2), np.int32)).assign(books)[0]
    first = spark.sparkContext.parallelize(list(m.dealt(5, 1, 3)), 2).partitionBy(3, int)
    moved, _ = vector_codes._migrated(first, books + rng.integers(-30, 30, books.shape), 1, 3)
    assert moved.getNumPartitions() == 3
    after = moved.glom().collect()
    assert all(k == p for p, part in enumerate(after) for k, _ in part)
    assert sum(len(b) for part in after for _, b in part) == n
    assert {e % 3 for e in after[1][0][1].entry} <= {1}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0], None), (1, [0.5, 1.0], 2), (None, [3.0, -0.001], 2), (2, None, 1), (3, [nan, 1.0], 1),
            (4, [inf, 1.0], 1), (5, [None, 1.0], 1)]
    frame = spark.createDataFrame(rows, "id long, v array<float>, row int")
    coded, books = vector_codes.compress_vectors(frame, "id", "v", 2, 64)
    assert sorted(map(str, coded.collect())) == sorted([
        "Row(id=1, row=None, code=[0, 0], error=0)", "Row(id=1, row=2, code=[0, 0], error=0)",
        "Row(id=None, row=2, code=[2, 2], error=0)"])
    assert books[:, 2].tolist() == [[768], [-1]]
    assert vector_codes.compress_vectors(frame.where("id = 2"), "id", "v")[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(frame, "id", "v", 16)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "id int, v array<float>"),
                                      "id", "v", 1)
