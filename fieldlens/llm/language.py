"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import Texts, slices

ORDERS = (1, 2, 3)
#: Cells per n-gram order; the model has one row of log-probabilities for each.
CELLS = 1 << 15


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, or a blank for what is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_cells(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cell of every n-gram, and the offsets of each row in them.

    Runs of anything but letters count as one blank, so marks and digits say nothing
    about a language.  An n-gram that would cross into the next row falls in a last,
    unused cell.
    """
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    folded = _letters()[codes]
    blank = folded == 32
    keep = np.ones(len(folded), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[chars[:-1][chars[:-1] < len(keep)]] = True  # a row does not depend on the one before
    edges = np.concatenate([[0], np.cumsum(keep)])[chars]
    folded = folded[keep]
    cells = np.full((len(folded), len(ORDERS)), len(ORDERS) * CELLS, np.int32)
    ends = np.repeat(edges[1:], np.diff(edges))
    at = np.arange(len(folded))
    for i, order in enumerate(ORDERS):
        n = max(len(folded) - order + 1, 0)
        h = np.zeros(n, np.uint32)
        for j in range(order):
            h = (h + folded[j:n + j] + np.uint32(j)) * np.uint32(2654435761)
            h ^= h >> np.uint32(15)
        found = (h >> np.uint32(17)).astype(np.int32) + i * CELLS
        cells[:n, i] = np.where(at[:n] + order <= ends[:n], found, len(ORDERS) * CELLS)
    return cells, edges


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list, np.ndarray]:
    """Languages in order and their log-probabilities: a row per cell, then the priors.

    Counts the n-grams of all rows with a language.  The table that reaches the driver
    has one number for each language and cell, whatever the corpus.
    """
    width = len(ORDERS) * CELLS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, texts in slices(batch.column(0)):
                cells, edges = ngram_cells(texts)
                own = np.array(names[first:first + len(texts)])
                for name in set(own.tolist()):
                    rows = own == name
                    total = counts.setdefault(name, np.zeros(width + 2, np.int64))
                    mask = np.repeat(rows, np.diff(edges))
                    total[:width + 1] += np.bincount(cells[mask].ravel(), minlength=width + 1)
                    total[width + 1] += rows.sum()
        for name, total in counts.items():
            total[width] = 0
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                pa.array(total[at])], names=["lang", "cell", "n"])

    rows = docs.select(text_col, F.col(lang_col).cast("string").alias("_lang")).where("_lang IS NOT NULL")
    table = rows.mapInArrow(run, "lang string, cell int, n long").groupBy("lang", "cell").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.zeros((width + 2, len(langs)))
    place = table["lang"].map({name: i for i, name in enumerate(langs)}).to_numpy(int)
    counts[table["cell"].to_numpy(int), place] = table["n"]
    logs = np.zeros((width + 2, len(langs)), np.float32)
    for i in range(len(ORDERS)):
        part = counts[i * CELLS:(i + 1) * CELLS] + 0.1
        logs[i * CELLS:(i + 1) * CELLS] = np.log(part / part.sum(axis=0))
    if langs:
        logs[-1] = np.log(counts[-1] / counts[-1].sum())
    return langs, logs


def predict_languages(docs: DataFrame, model: tuple[list, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Rows ``(id, lang_pred, score)``: the likeliest language of each whole text.

    The score is its posterior probability.  A null text or one without letters, or any
    text if the model learned no language, is ``und`` with score 0.  One row per input
    row; equal likelihoods go to the first language in order.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs = held.value
        names = np.array([*langs, "und"], object)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                n = len(texts)
                best, score = np.full(n, len(langs)), np.zeros(n)
                cells, edges = ngram_cells(texts)
                # A sparse count matrix in row order times the log-probabilities.
                some = np.flatnonzero(np.diff(edges) > 0)
                if len(langs) and len(some):
                    total = sum(logs[cells[:, i]] for i in range(len(ORDERS)))
                    joint = np.add.reduceat(total, edges[some], axis=0, dtype=np.float64) + logs[-1]
                    spread = np.exp(joint - joint.max(axis=1, keepdims=True))
                    best[some] = joint.argmax(axis=1)
                    score[some] = spread.max(axis=1) / spread.sum(axis=1)
                    blank = _blank_rows(texts, cells, edges)
                    best[blank], score[blank] = len(langs), 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(names[best], pa.string()),
                    pa.array(score)], names=[id_col, "lang_pred", "score"])

    return rows.mapInArrow(run, f"{id_col} {id_type}, lang_pred string, score double")


def _blank_rows(texts: Texts, cells: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Rows that are a single blank once folded: texts without a letter."""
    single = np.flatnonzero(np.diff(edges) == 1)
    whole = [texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode() for i in single]
    return single[[not any(c.isalpha() for c in text) for text in whole]]


def fold(id_col: str, parts: int) -> Column:
    """A stable part number from 0 for every row, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))
