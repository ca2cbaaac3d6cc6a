"""Toxicity scores from weak supervision.

1. Terms (words and word beginnings) that mark toxic documents are mined from a bounded
   sample of labelled rows and dealt to many lexicon voters; further voters look for
   shouting and repeated marks.
2. A generative label model explains the votes by one hidden class.  It estimates how
   often each voter fires in either class, and which voters repeat each other: every
   voter may depend on one other besides the class (a Chow-Liu tree), so correlated
   voters don't count twice.
3. A linear classifier over the terms is trained on the model's posterior labels and
   scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import FOLDED, Spans, Texts, mix, slices, words
from fieldlens.session import scratch_path

#: Labelled rows that the model is fitted on, at most.
SAMPLE = 12_000
#: Bytes of a word's beginning that are terms of their own, so that inflected and
#: compounded forms of a word share one.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
MAX_TERMS = 20_000
LEXICONS = 12


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term occurrence."""
    spans = Spans(texts, FOLDED)
    found = words(texts, FOLDED, spans)
    keys, rows = [mix(found.hashes)], [found.rows]
    for size in BEGINNINGS:
        at = np.flatnonzero(found.ends - found.starts >= size)
        starts = found.starts[at]
        keys.append(mix(spans.hashes(starts, starts + size) + np.uint64(size)))
        rows.append(found.rows[at])
    return np.concatenate(keys), np.concatenate(rows)


def patterns(texts: Texts) -> np.ndarray:
    """Votes of the pattern voters: mostly capitals, and many exclamation marks."""
    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

    upper = count((texts.data >= 65) & (texts.data <= 90))
    lower = count((texts.data >= 97) & (texts.data <= 122))
    return np.stack([upper > lower, count(texts.data == 33) * 20 > upper + lower], axis=1)


def _mine_terms(sample: DataFrame) -> np.ndarray:
    """Hashes of terms found in toxic documents far more often than chance allows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column(0), 4 << 20):
                keys, rows = terms(texts)
                order = np.lexsort((rows, keys))
                keys, rows = keys[order], rows[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                keys, rows = keys[new], rows[new]
                if not len(keys):
                    continue
                starts = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[starts].view(np.int64)),
                    pa.array(np.add.reduceat(toxic[first + rows].astype(np.int64), starts)),
                    pa.array(np.diff(starts, append=len(keys)))], names=["term", "toxic", "n"])

    counts = sample.select("_text", "_toxic").mapInArrow(
        run, "term long, toxic long, n long").groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    base = min(max(sample.agg(F.avg("_toxic")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    many = max(counts.count(), 2)
    share = F.least(F.col("toxic") / F.col("n"), F.lit(1 - 1e-9))
    # Chernoff bound on the chance of such a share; about one term in all passes by luck.
    surprise = F.col("n") * (share * F.log(share / base)
                             + (1 - share) * F.log((1 - share) / (1 - base)))
    best = counts.where((share > 0.9) & (surprise > float(np.log(many)))).orderBy(
        surprise.desc(), "term").limit(MAX_TERMS)
    return np.sort(np.array([r.term for r in best.collect()], np.int64).view(np.uint64))


def _hits(known: np.ndarray, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and term index of every distinct known term."""
    keys, rows = terms(texts)
    if not len(known):
        return rows[:0], rows[:0]
    maybe = np.zeros(1 << 20, bool)
    maybe[(known >> np.uint64(44)).view(np.int64)] = True
    at = np.flatnonzero(maybe[(keys >> np.uint64(44)).view(np.int64)])
    place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
    same = known[place] == keys[at]
    pairs = np.unique(rows[at[same]] * len(known) + place[same])
    return pairs // len(known), pairs % len(known)


class LabelModel:
    """One hidden class behind binary votes; each voter may also depend on one other.

    The given labels are a source too, right in ``trust`` of all cases.  They tie the
    hidden class to toxicity; without them it may settle on another contrast, such as
    the language.
    """

    trust = 0.95

    def fit(self, votes: np.ndarray, labels: np.ndarray, steps: int = 60) -> np.ndarray:
        """Posterior probability of the class for each row."""
        said = np.where(labels, 1, -1) * np.log(self.trust / (1 - self.trust))
        posterior = 1 / (1 + np.exp(-said))
        for step in range(steps):
            if step % 20 == 0:
                self.parents = self._tree(votes, posterior)
            self._estimate(votes, posterior)
            posterior = self.posterior(votes, said)
        return posterior

    def _estimate(self, votes: np.ndarray, posterior: np.ndarray) -> None:
        weights = np.stack([1 - posterior, posterior])
        self.prior = (weights.sum(axis=1) + 1) / (len(votes) + 2)
        #: Rate at which each voter fires, by class and by its parent's vote.
        self.rates = np.empty((votes.shape[1], 2, 2))
        for j, parent in enumerate(self.parents):
            given = votes[:, parent] if parent >= 0 else np.zeros(len(votes), bool)
            for value in (0, 1):
                own = weights[:, given == value]
                self.rates[j, :, value] = ((own[:, votes[given == value, j]].sum(axis=1) + 0.1)
                                           / (own.sum(axis=1) + 0.2))

    def posterior(self, votes: np.ndarray, said: np.ndarray | float = 0.0) -> np.ndarray:
        """Class probabilities, given the log-odds ``said`` by other sources."""
        logs = np.tile(np.log(self.prior), (len(votes), 1))
        for j, parent in enumerate(self.parents):
            given = votes[:, parent].astype(int) if parent >= 0 else np.zeros(len(votes), int)
            rate = self.rates[j][:, given].T
            logs += np.log(np.where(votes[:, j:j + 1], rate, 1 - rate))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1] - said, -500, 500)))

    @staticmethod
    def _tree(votes: np.ndarray, posterior: np.ndarray) -> list[int]:
        """Parent of each voter in the tree of greatest mutual information given the class."""
        m = votes.shape[1]
        gain = np.zeros((m, m))
        on = votes.astype(float)
        for weight in (posterior, 1 - posterior):
            total = weight.sum() + 1e-9
            rate = on.T @ weight / total
            both = (on * weight[:, None]).T @ on / total
            for a, b, joint in ((1, 1, both), (1, 0, rate[:, None] - both), (0, 1, rate - both),
                                (0, 0, 1 - rate[:, None] - rate + both)):
                left, right = (rate if a else 1 - rate), (rate if b else 1 - rate)
                joint = np.maximum(joint, 1e-12)
                gain += total * joint * np.log(joint / np.maximum(np.outer(left, right), 1e-12))
        parents, inside = [-1] * m, [0]
        while len(inside) < m:
            rest = [j for j in range(m) if j not in inside]
            a, b = divmod(int(gain[np.ix_(inside, rest)].argmax()), len(rest))
            parents[rest[b]] = inside[a]
            inside.append(rest[b])
        return parents


def _fit_linear(rows: np.ndarray, cols: np.ndarray, labels: np.ndarray, width: int,
                steps: int = 500, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic weights of binary features and the bias, by Adam on all rows at once."""
    n = max(len(labels), 1)
    share = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    x = np.zeros(width + 1)
    x[-1] = np.log(share / (1 - share))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-(np.bincount(rows, x[cols], minlength=n) + x[-1]))) - labels
        slope = np.append(np.bincount(cols, miss[rows], minlength=width), miss.sum()) / n
        slope[:-1] += 1e-5 * x[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:-1], float(x[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted term hashes, their weights and the bias.

    Fits on at most ``SAMPLE`` of the rows of ``labels`` that are 0 or 1, in the order
    of a hash of their ids.
    """
    spark = docs.sparkSession
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).orderBy(
            F.xxhash64("_id"), "_toxic").limit(SAMPLE)
    path = scratch_path(spark, "labelled-texts")
    # At most SAMPLE ids are broadcast.
    docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_text", "_toxic").repartition(
            16).write.parquet(path)
    sample = spark.read.parquet(path)
    known = _mine_terms(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(0), 4 << 20):
                rows, cols = _hits(known, texts)
                edges = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(cols.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * 2),
                                             pa.array(patterns(texts).ravel()))],
                    names=["toxic", "terms", "patterns"])

    found = sample.select("_text", "_toxic").mapInArrow(
        run, "toxic int, terms array<int>, patterns array<boolean>").collect()
    rows = np.repeat(np.arange(len(found)), [len(r.terms) for r in found])
    cols = np.array([t for r in found for t in r.terms], np.int64)
    votes = np.zeros((len(found), LEXICONS + 2), bool)
    votes[rows, cols % LEXICONS] = True
    if found:
        votes[:, LEXICONS:] = [r.patterns for r in found]
    posterior = LabelModel().fit(votes, np.array([r.toxic for r in found], bool))
    weights, bias = _fit_linear(rows, cols, posterior, len(known))
    return known, weights, bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, score)``: the probability that each whole text is toxic.

    Null and empty texts have no terms and get the score of a text without any known
    term.  One row per input row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias = held.value
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                rows, cols = _hits(known, texts)
                total = np.bincount(rows, weights[cols], minlength=len(texts)) + bias
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)),
                    pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=[id_col, "score"])

    return rows.mapInArrow(run, f"{id_col} {id_type}, score double")
