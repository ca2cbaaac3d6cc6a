"""Subword encoding against the sentencepiece library, on made-up texts."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from fieldlens.llm import pieces

ALPHABETS = ["ab", "abc ", "aeiou rstn", "  e", "a\n\t ", "日本語のテ ", "▁ a", "xyz0123456789", "ing er on th",
             "é́ü ñ😀\x00", "<0x0A>", " ", "-=_*#", "()[]{};: \n", "abcdefghijklmnopqrstuvwxyz"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return pieces.PieceModel(pieces.read_model(path))


def test_ids_and_texts_equal_the_library(model, library):
    rng = random.Random(1)
    texts = ["", " ", "a", "  a", "▁", "<s></s><unk>", "x" * 50_000, " " * 50_000 + "a",
             "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000))]
    texts += ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 60))) for _ in range(20_000)]
    texts += [" " * n + end for n in range(50) for end in ("", "a", "日", "1", " ", "\n")]
    want = library.encode(texts)
    got = model.encode(pa.array(texts))
    assert got.to_pylist() == want
    assert model.decode(got).to_pylist() == library.decode(want)


def test_any_ids_decode_as_in_the_library(model, library):
    rng = random.Random(2)
    usable = [0, *range(3, library.get_piece_size())]
    ids = [[rng.choice(usable[:258] if rng.random() < 0.5 else usable) for _ in range(rng.randint(0, 12))]
           for _ in range(20_000)]
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in ids]
    assert model.decode(pa.array([None, [1, 2]], pa.list_(pa.int32()))).to_pylist() == ["", ""]


def test_round_trip_in_spark(spark, path, library, monkeypatch):
    monkeypatch.setattr(pieces, "_SLICE_BYTES", 1000)
    rows = [(1, None, "n"), (2, "", "n"), (3, "one two", None), (3, "one two", None), (4, "word " * 3000, "n"),
            (None, "日本 é\n", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a b` string")
    data = pieces.read_model(path)
    encoded = pieces.encode_pieces(docs, data)
    got = pieces.decode_pieces(encoded, data).collect()
    assert [tuple(r)[:3] for r in got] == rows
    assert [r.piece_ids for r in got] == [library.encode(t or "") for _, t, _ in rows]
    assert [r.decoded for r in got] == [t or "" for _, t, _ in rows]
    assert pieces.encode_pieces(docs.limit(0), data).count() == 0
    with pytest.raises(ValueError, match="exists"):
        pieces.encode_pieces(encoded, data)
