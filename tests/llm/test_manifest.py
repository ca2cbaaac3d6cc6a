"""Merkle proofs against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldlens.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root, and for each digest those beside it on the way up."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(a, min(a + 3, len(digests))) for a in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf].append(("".join(digests[j] for j in run if j < i),
                                         "".join(digests[j] for j in run if j > i)))
        digests = [digest(*[digests[i] for i in run]) for run in runs]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
    return digests[0], proofs


def expected(rows):
    """``rows`` of (source, id, leaf), in the order of the tree."""
    names = sorted({s for s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
              for s in names]
    trees = [tree([r[2] for r in group]) for group in groups]
    root, tops = tree([t[0] for t in trees])
    return sorted((str(r), sub, root, tuple(proof + top)) for group, (sub, proofs), top in zip(
        groups, trees, tops, strict=True) for r, proof in zip(group, proofs, strict=True))


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 4, 9, 10, 27, 28], [700, 1, 5, 243, 244, 81] + [2] * 9])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(4)
    rows = [(s or None, rng.choice([None, *range(-5, 10 ** 6)]) if rng.random() < 0.05 else i, "x")
            for s, n in enumerate(sizes) for i in range(n)]
    rows = [(None if s is None else f"é{s}", i, digest(str(i), str(s))) for s, i, _ in rows]
    rng.shuffle(rows)
    made = manifest.merkle_proofs(spark.createDataFrame(rows, "source string, tree long, leaf string"),
                                  "source", ["tree", "leaf"])
    got = made.withColumn("up", manifest.fold_proof(F.col("leaf"), F.col("proof"))).withColumn(
        "all", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted((str(tuple(r)[:3]), r.subroot, r.root, tuple((p.left.hex(), p.right.hex()) for p in r.proof))
                  for r in got) == expected(rows)
    assert {r.up for r in got} == {got[0].root}
    assert all(r["all"] == digest(*[x.hex() for p in r.proof for x in (p.left, p.right)]) for r in got)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a")] * 5 + [(None, None)] * 2, "id long, source string").withColumn(
        "leaf", manifest.row_digest(F.col("id"), F.col("source")))
    got = manifest.merkle_proofs(docs, "source", ["id"]).withColumn(
        "up", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 7 and {r.up for r in got} == {r.root for r in got}
    assert manifest.merkle_proofs(docs.limit(0), "source", ["id"]).count() == 0


def test_digest_tells_nulls_lengths_and_neighbours_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (None, ""), (None, None)], "n int, t string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("n"), F.col("t"))).collect()]
    assert got == [digest("1:12:é"), digest("-0:"), digest("--")]
