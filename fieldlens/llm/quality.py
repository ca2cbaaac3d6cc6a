"""Quality rules whose cutoffs carry a bound on how many good documents they reject.

Fixed heuristics reject unknown shares of good text.  Here each rule's cutoff is
chosen on labelled documents: for every stratum, cutoffs are tested from the most
lenient to the strictest with an exact binomial test of "this cutoff rejects more
than ``risk`` of the good documents", and testing stops at the first cutoff that
cannot be excluded.  Testing in a fixed order needs no correction over cutoffs;
the error level is divided by the number of rules and strata (Bonferroni), so all
bounds hold together with probability ``1 - error``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import WHITE, Spans, mix, per_row, repeated, shingles, slices, words
from fieldlens.session import scratch_path

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ROWS = np.uint64(0x9E3779B97F4A7C15)

_byte = np.arange(256)
#: Adds 1 for a character in a word, and 2 ** 32 for a symbol.
_WEIGHTS = ((~WHITE & ((_byte & 0xC0) != 0x80)).astype(np.int64)
            + (np.isin(_byte, list(b"#*$%&|<>")).astype(np.int64) << 32))


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    parts: dict[str, list] = {name: [] for name in _COUNTS}
    for _, texts in slices(column):
        n, spans = len(texts), Spans(texts)
        found = words(texts, spans=spans)
        sums = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum(_WEIGHTS[texts.data], out=sums[1:])
        totals = sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

        keys, first = shingles(found, 3)
        twice, _ = repeated(mix(keys + found.rows[first].astype(np.uint64) * _ROWS))
        covered = np.zeros(len(found.rows), bool)
        for j in range(3):
            covered[first[twice] + j] = True

        breaks = np.flatnonzero(texts.data == 10)
        starts = np.concatenate([texts.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, texts.offsets[1:]])
        starts.sort()
        ends.sort()
        filled = (sums[ends] - sums[starts]) != 0
        starts, ends = starts[filled], ends[filled]
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        _, again = repeated(mix(spans.hashes(starts, ends) + rows.astype(np.uint64) * _ROWS))

        parts["n_words"].append(per_row(found.rows, n))
        parts["word_chars"].append(totals & 0xFFFFFFFF)
        parts["n_symbols"].append(totals >> 32)
        parts["n_dup_lines"].append(per_row(rows[again], n))
        parts["n_repeat_words"].append(per_row(found.rows[covered], n))
    return {name: np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)
            for name, x in parts.items()}


def _measures(text: Column) -> Column:
    """The counts of ``text`` as a struct.  Only the texts go to Python, the rest of each row stays in Spark."""
    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def run(column: pa.Array) -> pa.Array:
        counts = _measure(column)
        return pa.StructArray.from_arrays([pa.array(counts[name]) for name in _COUNTS], names=list(_COUNTS))

    # Filters on the counts would otherwise move below this column and measure every text again.
    return run.asNondeterministic()(text)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Word, symbol, repeated-line and repeated-phrase counts of every text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts the words inside
    three-word windows found at least twice in the text.  A null or empty text counts
    zero throughout.  One row per input row: the id, the counts, and ``keep`` columns.
    """
    measured = docs.select(F.col(id_col), *[F.col(c) for c in keep], _measures(F.col(text_col)).alias("_measures"))
    return measured.select(id_col, *keep, "_measures.*")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated phrases."""
    return ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


#: What each rule measures; a document is rejected above the rule's cutoff.
RULES = {
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "duplicate_lines": lambda: F.col("n_dup_lines") * 10 / F.greatest("n_words", F.lit(1)),
    "repeated_phrases": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "characters_per_word": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)) / 20,
}
#: Cutoffs of every rule, strictest first; the values of a rule lie mostly between 0 and 1.
CUTOFFS = tuple(round(0.02 * 1.2 ** i, 4) for i in range(26))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(good: list[int], bad: list[int], n_good: int, risk: float,
                  level: float) -> float | None:
    """The cutoff that rejects the most bad documents for the fewest good ones, among
    those shown to reject at most ``risk`` of the good; None if there is none.

    ``good`` and ``bad`` count the rejected documents at each of ``CUTOFFS``.  Of
    equally good cutoffs the most lenient is taken.
    """
    best, gain = None, 0.0
    for i in reversed(range(len(CUTOFFS))):
        # More than this many rejections can't pass; it also bounds the exact sum.
        if good[i] > risk * n_good or binomial_tail(good[i], n_good, risk) > level:
            break
        now = bad[i] - 4.0 * good[i]
        if now > gain:
            best, gain = CUTOFFS[i], now
    return best


def _cutoffs_below(value: Column) -> Column:
    return F.size(F.filter(F.array(*[F.lit(c) for c in CUTOFFS]), lambda c: value > c))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str,
                      id_col: str = "doc_id", label_col: str = "quality",
                      risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for every rule (null: the rule rejects nothing).

    ``labels`` marks good documents 1 and bad ones 0; other rows are ignored, and so
    are documents that fail the base rules, as the cutoffs only judge the rest.
    A stratum with too few good documents to prove a cutoff gets none.  ``risk`` bounds what
    each rule rejects, so all rules together reject at most their number times as much.
    """
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_good")).where(
        F.col("_good").isin(0, 1)).dropDuplicates(["_id"])
    rows = measured.where(~base_failed()).join(marks, F.col(id_col) == F.col("_id"))
    passed = F.array(*[_cutoffs_below(value()) for value in RULES.values()])
    # One row per stratum, rule, cutoff and label: small whatever the corpus.
    counts = (rows.select(F.col(stratum).alias("stratum"), "_good",
                          F.posexplode(passed).alias("rule", "cutoff"))
              .groupBy("stratum", "rule", "cutoff", "_good").count())
    tables: dict[str | None, np.ndarray] = {}
    for row in counts.toLocalIterator():
        table = tables.setdefault(row.stratum, np.zeros((len(RULES), len(CUTOFFS) + 1, 2), int))
        table[row.rule, row.cutoff, row["_good"]] += row["count"]

    level = error / (len(RULES) * max(len(tables), 1))
    own = []
    for name, table in tables.items():
        # Rejected at cutoff i: every document that exceeds cutoff i, so all later entries.
        above = table[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
        own.append((name, *[choose_cutoff(rule[:, 1].tolist(), rule[:, 0].tolist(),
                                          int(table[0, :, 1].sum()), risk, level)
                            for rule in above]))
    schema = "_stratum string, " + ", ".join(f"{name} double" for name in RULES)
    return measured.sparkSession.createDataFrame(own, schema)


def _judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``, by the base rules and the cutoffs of its stratum ``_s``."""
    cutoffs = cutoffs.select("_stratum", *[F.col(name).alias(f"_cut_{name}") for name in RULES])
    passed = ~base_failed()
    for name, value in RULES.items():
        passed &= F.coalesce(value() <= F.col(f"_cut_{name}"), F.lit(True))
    return measured.join(cutoffs, F.col("_s").eqNullSafe(F.col("_stratum")), "left").withColumn("kept", passed)


def _measured(docs: DataFrame, id_col: str, text_col: str, stratum: str) -> DataFrame:
    """``measure_texts`` written to the shared folder, with the stratum as ``_s``."""
    path = scratch_path(docs.sparkSession, "text-measures")
    named = docs.select(F.col(id_col), F.col(text_col), F.col(stratum).cast("string").alias("_s"))
    measure_texts(named, id_col, text_col, keep=("_s",)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", stratum: str = "lang", risk: float = 0.02,
                     error: float = 0.05) -> DataFrame:
    """Counts and verdict of every document: id, ``measure_texts`` counts, ``base_failed``,
    ``kept``.

    A document is kept unless it fails the base rules or exceeds a certified cutoff of
    its stratum.  A null stratum is a stratum of its own; one without labelled
    documents has no cutoffs, so only the base rules apply there.  Null and empty
    texts have no words and fail.  Repeated rows are judged alike.
    """
    measured = _measured(docs, id_col, text_col, stratum)
    cutoffs = certified_cutoffs(measured, labels, "_s", id_col, risk=risk, error=error)
    return _judged(measured, cutoffs).select(id_col, *_COUNTS, base_failed().alias("base_failed"), "kept")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns.

    Texts are measured once for the cutoffs and again to apply them, so that no text is
    shuffled.  Rows with null or repeated ids are judged by their own text.
    """
    cutoffs = certified_cutoffs(_measured(docs, id_col, text_col, stratum), labels, "_s", id_col, risk=risk, error=error)
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_t"),
                       F.col(stratum).cast("string").alias("_s"))
    return _judged(measure_texts(rows, "_row", "_t", keep=("_s",)), cutoffs).where("kept").select("_row.*")
