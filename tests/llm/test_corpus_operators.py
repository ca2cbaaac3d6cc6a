"""Corpus operators against brute force, round trips and held-out labels, on made-up texts."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldlens.llm import (arrays, chat, components, decontamination, language, licenses, mixing,
                           near_duplicates, packing, pseudonyms, quality, toxicity)

WORD = r"[^\x20\x09-\x0D]+"
#: Columns whose names the operators use inside; they must not get in the way.
CLASHES = "_id string, _text string, node int, rep int, block int, n long, size int, _s string"


def prose(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, "s"), "x", "y", 1, 2, 3, 4, 5, "z")
            for i, t in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {CLASHES}")


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, very long, repeated and wide-character texts."""
    rng = random.Random(3)
    body = prose(rng, 300)
    return [(1, None), (2, ""), (3, " \n\t "), (4, body), (4, body), (5, body), (6, body + " end"),
            (7, prose(rng, 60_000)), (8, "x" * 200_000), (9, "日本語 テキスト　です é  !\r\n\n é"), (10, "one two"),
            (11, "one two"), (12, "\x00 ## $ || <b>")]


@pytest.fixture(scope="module")
def odd(spark, odd_texts):
    return documents(spark, odd_texts, {4: None})


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0, "a"), (4, 1, 0, "a"), (5, 0, 1, "b"), (77, 1, 1, "c"),
                                  (6, None, None, "d")],
                                 "doc_id long, quality int, toxic int, text string")


def test_spans_and_words_equal_plain_python(odd_texts):
    texts = [t for _, t in odd_texts]
    found = []
    for first, part in arrays.slices(pa.array(texts), 1000):
        w = arrays.words(part)
        raw = part.data.tobytes()
        found += [(first + r, raw[a:b].decode()) for r, a, b in zip(w.rows, w.starts, w.ends, strict=True)]
    assert found == [(i, w) for i, t in enumerate(texts) for w in re.findall(WORD, t or "")]


def test_text_operators_hold_little_besides_the_texts():
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(f"w{i}" for i in rng.integers(0, 5000, 500)) for _ in range(2000)])
    items = decontamination.Benchmark(pa.table({"id": [1], "text": [" ".join(f"x{i}" for i in range(40))]}))
    for work in (lambda: quality._measure(texts),
                 lambda: [len(near_duplicates.document_shingles(part)) for _, part in arrays.slices(texts)],
                 lambda: [items.matches(part, 0.8) for _, part in arrays.slices(texts)]):
        tracemalloc.start()
        work()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 25e6


def expected_counts(text):
    words = re.findall(WORD, text or "")
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts(spark, odd, odd_texts, labels, empty):
    texts = odd_texts + [(20, "a b c\na b c\n\n a b c\na b c a b c"), (21, "x\r\nx\nx\n")]
    rows = quality.measure_texts(documents(spark, texts)).collect()
    assert sorted(tuple(r) for r in rows) == sorted((i, *expected_counts(t)) for i, t in texts)
    verdicts = quality.quality_verdicts(odd, labels).collect()
    assert len(verdicts) == odd.count()
    assert {r.doc_id for r in verdicts if r.kept} == {4, 5, 6, 7}
    assert quality.quality_verdicts(empty, labels.limit(0)).count() == 0


def test_quality_cutoffs_keep_their_promise(spark):
    rng = random.Random(1)
    texts, marks = [], []
    for i in range(1200):
        bad = i % 4 == 0
        words = prose(rng, 80).split()
        texts.append((i, " ".join(w + "#" * bad for w in words)))
        marks.append((i, int(not bad)))
    docs = documents(spark, texts)
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(
        docs, spark.createDataFrame(marks, "doc_id long, quality int")).collect()}
    assert all(verdicts[i] == bool(good) for i, good in marks)


@pytest.mark.parametrize("k,n,p,value", [(0, 10, 0.5, 0.5 ** 10), (10, 10, 0.3, 1.0), (1, 2, 0.5, 0.75)])
def test_binomial_tail(k, n, p, value):
    assert quality.binomial_tail(k, n, p) == pytest.approx(value)


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(50)] + [(200, 200), (None, 1)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **{100 + i: 100 for i in range(50)}, 200: 200}


def test_components_of_stars_take_one_pass(spark):
    spark.sparkContext.setJobGroup("stars", "links that are stars around their least nodes")
    got = components.connected_components(
        spark.createDataFrame([(i, i - i % 10) for i in range(100)], "x long, y long")).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("stars")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((r.node, r.component) for r in got) == [(i, i - i % 10) for i in range(100)]
    assert len(jobs) <= 8


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for base in range(25):
        words = prose(rng, 150).split()
        texts.append(words)
        for _ in range(base % 5):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(copy)
    docs = documents(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    sets = [Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in texts]
    counts = Counter(s for x in sets for s in x)
    weights = near_duplicates.document_weights(docs.select(F.col("text").alias("_text")))
    assert weights.min() >= 1 and weights.max() <= 2

    def similarity(a, b):
        def rare(s):
            return 1 + np.log(counts[s] / len(texts)) / np.log(1 / len(texts))

        return (sum(n * rare(s) for s, n in (a & b).items()) / sum(n * rare(s) for s, n in (a | b).items()))

    owner = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if owner[i] != owner[j] and similarity(sets[i], sets[j]) >= 0.8:
                    owner[i] = owner[j] = min(owner[i], owner[j])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == owner


def test_large_groups_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(6)
    base = prose(rng, 200).split()
    texts = [" ".join(base[:i] + [f"w{i}"] + base[i + 1:]) for i in range(60)]
    got = near_duplicates.near_duplicate_classes(documents(spark, list(enumerate(texts)))).collect()
    assert {r.class_id for r in got} == {0}


def test_a_long_chain_of_revisions_is_one_class(spark):
    # Made-up revisions: each drops words at the start and adds some at the end.
    n = near_duplicates.BLOCK + 200
    words = prose(random.Random(8), 200 + 4 * n).split()
    texts = [(i, " ".join(words[4 * i:4 * i + 200])) for i in range(n)]
    got = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.class_id for r in got} == {0} and len(got) == n


@pytest.mark.parametrize("most", [4096, 16])
def test_all_pairs_of_a_band_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "SAMPLE_BLOCK", most)
    rng = np.random.default_rng(4)
    rows = []
    for i in range(40):
        one = rng.integers(0, 1 << 16, 36, np.uint16)
        two = np.where(np.arange(36) < 7, one + 1, one).astype(np.uint16)
        rows += [(2 * i, [7], one.tobytes()), (2 * i + 1, [7], two.tobytes())]
    cells = near_duplicates._candidate_cells(spark.createDataFrame(
        rows, "rep long, bands array<long>, samples binary")).collect()
    together = defaultdict(set)
    for r in cells:
        together[r.cell].add(r.node)
    assert {frozenset(x) for x in together.values()} == {frozenset((2 * i, 2 * i + 1)) for i in range(40)}


def test_near_duplicates_of_odd_rows(odd, empty):
    got = sorted(tuple(r) for r in near_duplicates.near_duplicate_classes(odd).collect())
    classes = {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9, 10: 10, 11: 10, 12: 12}
    assert got == sorted([*classes.items(), (4, 4)])
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_hamming_index_finds_all_within_the_radius():
    rng = np.random.default_rng(1)
    stored = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    queries = stored.copy()
    for i in range(len(queries)):
        for bit in rng.choice(64, i % 20, replace=False):
            queries[i] ^= np.uint64(1) << np.uint64(bit)
    a, b = decontamination.HammingIndex(stored).near(queries)
    near = np.bitwise_count(queries[:, None] ^ stored[None]) <= decontamination.RADIUS
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True))


def test_decontamination(spark, odd, empty):
    rng = random.Random(2)
    items = [(i, prose(rng, 10 + 3 * i, "klmnop")) for i in range(12)] + [(50, None), (51, ""), (52, "too few")]
    texts = []
    for i in range(60):
        text = prose(rng, 400)
        if i % 3 == 0:
            item = items[i // 5][1].split()
            if i % 2 and i > 20:
                item[-1] = "changed"
            text = text[:500] + " " + " ".join(item).upper() + ", " + text[500:]
        texts.append((i, text))
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents(spark, texts), bench).collect()}
    assert got == {(i, i // 5) for i in range(0, 60, 3)}
    assert decontamination.contaminated(empty, bench).count() == 0
    assert decontamination.contaminated(odd, bench).count() == 0
    assert decontamination.contaminated(odd, bench.limit(0)).count() == 0


def test_documents_shorter_than_an_item_match_as_a_whole():
    # Made-up items and documents that miss some of an item's words.
    rng = random.Random(12)
    item, other = prose(rng, 100).split(), prose(rng, 100)
    held = decontamination.Benchmark(pa.table({"id": ["a", "b"], "text": [" ".join(item), other]}))
    texts = [" ".join(t) for t in (item[:95], item[5:], item[:50] + item[51:], item[:60])]
    [(_, found)] = arrays.slices(pa.array(texts))
    got = {(row, item): value for row, item, value in held.matches(found, 0.8)}
    assert set(got) == {(0, 0), (1, 0), (2, 0)}
    assert got[0, 0] == pytest.approx(91 / 96)


def test_best_fit_decreasing_takes_the_tightest_row():
    rng = np.random.default_rng(4)
    for width in (1, 7, 64, 100):
        lengths = rng.integers(1, width + 1, 200)
        rows = packing.best_fit_decreasing(lengths, width)
        assert sorted(p for row in rows for p in row) == list(range(200))
        room: list[int] = []
        for piece in np.argsort(-lengths, kind="stable"):
            fits = [r for r in range(len(room)) if room[r] >= lengths[piece]]
            best = min(fits, key=room.__getitem__) if fits else len(room)
            room = room if fits else [*room, width]
            room[best] -= int(lengths[piece])
        assert sorted(width - lengths[row].sum() for row in rows) == sorted(room)


def test_packing_holds_few_rows_besides_the_ids():
    ids, edges = np.arange(2_000_000, dtype=np.int32), np.arange(0, 2_000_001, 500)
    docs = pa.array(np.arange(len(edges) - 1))
    tracemalloc.start()
    n = sum(len(batch["doc_ids"].flatten()) for batch in packing.pack_window(ids, edges, docs, 512, 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(docs) and peak < 4 * ids.nbytes


def test_packed_tokens_restore_every_text(odd, odd_texts, empty):
    rows = packing.pack_tokens(odd.where("doc_id <> 4"), width=512).collect()
    direct = packing.Tokenizer(packing.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))._encode
    parts = defaultdict(dict)
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, np.int32), np.frombuffer(r.position_ids, np.int32)
        assert len(ids) == len(positions) == 512
        for doc, part, a, b in zip(r.doc_ids, r.parts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            parts[doc][part] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
        assert (ids[r.cu_seqlens[-1]:] == 50256).all()
    texts = {i: t for i, t in odd_texts if t and i != 4}
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in parts.items()} == {
        i: direct(t) + [50256] for i, t in texts.items()}
    assert packing.pack_tokens(empty).count() == 0


def test_tokenizer_cuts_only_where_the_pattern_does():
    tokenizer = packing.Tokenizer(packing.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a", "Bc", " ", "  ", "\n", "\t", " ", "　", "'s", "7", "é", "!"], k=12))
             for _ in range(3000)]
    for first, part in arrays.slices(pa.array(texts), 5000):
        ids, edges = tokenizer.encode(part)
        for i in range(len(part)):
            assert ids[edges[i]:edges[i + 1]].tolist() == tokenizer._encode(texts[first + i]), repr(texts[first + i])


def test_shares_stay_below_their_limit():
    got = mixing.share_out({"a": 10, "b": 100, None: 100}, {"a": 3, "b": 1, None: 2}, 300, 2)
    assert got == pytest.approx({"a": 20, "b": 280 / 3, None: 560 / 3})


def test_route_repeats_only_when_it_must():
    both, a, b = frozenset("ab"), frozenset("a"), frozenset("b")
    got = mixing.route({both: 10, a: 10, b: 2}, {"a": 10, "b": 12}, 2)
    assert got == {both: 10, a: 10, b: 2}
    got = mixing.route({both: 10, a: 10}, {"a": 5, "b": 15}, 2)
    assert got == {both: 15, a: 5} or got[both] + got[a] == 20 and got[both] == 15
    assert mixing.route({a: 3}, {"a": 100}, 2) == {a: 6}


def test_mix_meets_quotas(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([["a"], ["b"], [None], ["a", "b"], None]), rng.choice([0, 5, 50, None, 500]))
            for i in range(500)]
    sized = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    size = {i: s or 0 for i, _, s in rows}
    quotas = {"a": 9000, "b": 9000, None: 1.5 * sum(size[i] for i, s, _ in rows if s == [None])}
    got = {r.doc_id: r.taken for r in mixing.mix_sources(sized, quotas).collect()}
    assert got == {r.doc_id: r.taken for r in mixing.mix_sources(sized.repartition(7), quotas).collect()}
    assert len(got) == 500 and all(0 <= n <= 2 * size[i] for i, n in got.items())
    assert sum(got.values()) == sum(map(round, quotas.values()))
    assert sum(got[i] for i, s, _ in rows if s == [None]) == round(quotas[None])
    assert all(got[i] == 0 for i, s, _ in rows if s is None)
    assert mixing.mix_sources(sized.limit(0), quotas).count() == 0


def test_languages(spark, odd, empty):
    rng = random.Random(7)
    alphabets = {"x": "abcde", "y": "cdefg", "z": "efghié"}
    texts, langs = [], {}
    for i in range(300):
        langs[i] = "xyz"[i % 3]
        texts.append((i, prose(rng, 40, alphabets[langs[i]]).upper() if i % 2 else prose(rng, 40, alphabets[langs[i]])))
    docs = documents(spark, texts, langs)
    model = language.train(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert sum(got[i].lang_pred == langs[i] for i in range(200, 300)) >= 98
    rows = language.predict_languages(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3}  | {
        r.doc_id for r in rows if r.doc_id == 12 and r.lang_pred == "und"}
    nothing = language.train(empty)
    assert {r.lang_pred for r in language.predict_languages(odd, nothing).collect()} == {"und"}
    assert language.predict_languages(empty, model).count() == 0


def test_toxicity_on_held_out_rows(spark, odd, empty, labels):
    rng = random.Random(12)
    texts, marks = [], []
    for i in range(800):
        words = prose(rng, 60).split()
        if i % 5 == 0:  # made-up insults, one of them inflected
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zoxy", "zoxy", "quulk" + rng.choice("abcdef")])
        texts.append((i, " ".join(words)))
        marks.append((i, int(i % 5 == 0)))
    docs, known = documents(spark, texts), spark.createDataFrame(marks, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        docs, toxicity.train(docs, known.where("doc_id < 500"))).collect()}
    right = sum((scores[i] >= 0.7) == bool(y) for i, y in marks[500:])
    assert right >= 294
    rows = toxicity.score_toxicity(odd, toxicity.train(odd, labels)).collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(empty, toxicity.train(empty, labels.limit(0))).count() == 0


def all_repairs(roles, state=chat.START):
    """Cost of the cheapest repair by trying everything."""
    if not roles:
        return chat.INSERT * len(chat.CLOSING[state])
    return min((chat._STEPS[roles[0]][state, label] + all_repairs(roles[1:], label)
                for label in (1, 2, 3)), default=np.inf)


def test_chat_repair_is_the_cheapest():
    rng = random.Random(10)
    for _ in range(200):
        roles = rng.choices([None, 1, 2, 3], k=rng.randint(0, 6))
        cost, labels = chat.repair(roles)
        assert cost == all_repairs(roles)
        text = chat.render(labels, ["t"] * len(roles))
        assert re.fullmatch(r"(<S>)?((<U>)(<A>))*", re.sub(
            r"<\|im_start\|>(\w)\w+\n[^<]*<\|im_end\|>\n", lambda m: f"<{m[1].upper()}>", text))


def test_long_chats_equal_short_ones(spark, monkeypatch):
    rng = random.Random(11)  # made-up transcripts with missing, doubled and unknown roles
    rows = [(c, t, rng.choice(["system", "user", "assistant", " User", "bot", None]), f"text {t}")
            for c in range(8) for t in range(c * 5)] + [(None, None, None, None), (3, None, "user", None)]
    turns = spark.createDataFrame(rows + rows[:20], "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r.text for r in chat.repair_chats(turns).where("part >= 0").collect()}
    assert whole.keys() >= set(range(1, 8)) - {3}
    monkeypatch.setattr(chat, "BLOCK", 4)
    parts = defaultdict(dict)
    for r in chat.repair_chats(turns).collect():
        parts[r.conv_id][r.part] = r.text
    for conv in set(range(1, 8)) - {3}:
        text = "".join(parts[conv][k] for k in sorted(parts[conv]))
        assert len(parts[conv]) == -(-conv * 5 // 4)
        assert re.findall(r"text \d+", text) == re.findall(r"text \d+", whole[conv])
        assert text.endswith("<|im_end|>\n") and text.count("<|im_start|>") == text.count("<|im_end|>")
    assert chat.repair_chats(turns.limit(0)).count() == 0


def test_licences_are_found_and_inherited(spark):
    mit, gpl = licenses.TEMPLATES[0][1], licenses.TEMPLATES[4][1]
    files = [("a/LICENSE", mit), ("a/x.py", "code"), ("a/b/y.py", None), ("a/b/z.py", "# " + gpl + "\ncode"),
             ("a/b/c/COPYING", "Preamble.\n" + gpl), ("a/b/c/w.py", ""), ("other/v.py", "a license is a text"),
             ("a/x.py", "code"), (None, mit), ("top.py", "x")]
    table = spark.createDataFrame([(*f, 1, "q") for f in files], "path string, text string, license int, folder string")
    got = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(table).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("MIT", "a/LICENSE"),
                   "a/b/z.py": ("GPL-3.0", "a/b/z.py"), "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
                   "a/b/c/w.py": ("GPL-3.0", "a/b/c/COPYING"), "other/v.py": (None, None), "top.py": (None, None)}
    assert licenses.scan_licenses(table.limit(0)).count() == 0


#: Openings of licence files and headers as projects wrap and comment them.
NOTICES = {
    "MIT": "MIT License\n\nCopyright (c) 2020 Ann Example\n\nPermission is hereby granted, free of charge, to any person "
           "obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the "
           "Software without restriction, including without limitation the rights\nto use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the "
           "Software is\nfurnished to do so, subject to the following conditions:\n",
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n"
                  "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, "
                  "REPRODUCTION, AND DISTRIBUTION\n",
    "GPL-3.0": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
               "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, "
               "or\n# (at your option) any later version.\n#\n# It comes without any warranty.\n",
    "BSD-3-Clause": "/*\n * Copyright (c) 2011, Ann Example. All rights reserved.\n *\n * Redistribution and use in source "
                    "and binary forms, with or without\n * modification, are permitted provided that the following "
                    "conditions are met:\n *\n * 3. Neither the name of the copyright holder nor the names of its\n * "
                    "contributors may be used to endorse or promote products derived from\n * this software without "
                    "specific prior written permission.\n */",
    "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
               "MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
           "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    "LicenseRef-All-Rights-Reserved": "Copyright 2020 Ann Example.\nAll rights reserved.\n",
}


def test_standard_notices_are_found(spark):
    files = list(NOTICES.items()) + [(f"tag/{name}", f"// SPDX-License-Identifier: {name}\nint x;")
                                     for name in ("MIT", "GPL-2.0", "Apache-2.0", "BSD-2-Clause")]
    files += [("plain", "With your permission, a licence to fish is redistributed to the public.\n" * 3)]
    got = {r.path: r.license for r in licenses.match_notices(
        spark.createDataFrame(files, "path string, text string"), licenses.templates(spark)).collect()}
    assert got == {name: name.removeprefix("tag/") for name, _ in files if name != "plain"}
    assert all(re.search(licenses.ANCHOR, text) for _, text in licenses.TEMPLATES)


def test_similarity_equals_a_plain_cosine(spark):
    known = [(r.license, r.text) for r in licenses.templates(spark).collect()]

    def terms(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])

    held = Counter(t for _, text in known for t in terms(text))

    def vector(text):
        v = {t: n * (np.log((len(known) + 1) / (held[t] + 1)) + 1) for t, n in terms(text).items()}
        norm = np.sqrt(sum(x * x for x in v.values()))
        return {t: x / norm for t, x in v.items()}

    rng = random.Random(9)
    texts = []
    for i in range(60):
        words = rng.choice(known)[1].split()
        for _ in range(rng.randint(0, len(words) // 3)):
            words[rng.randrange(len(words))] = rng.choice(["the", "fish", "version", "2", "license"])
        texts.append((str(i), " ".join(words)))
    got = {r.path: (r.license, round(r.similarity, 6)) for r in licenses.match_notices(
        spark.createDataFrame(texts, "path string, text string"), licenses.templates(spark)).collect()}
    for path, text in texts:
        own, scores = vector(text), defaultdict(float)
        for name, other in known:
            scores[name] = max(scores[name], sum(x * vector(other).get(t, 0) for t, x in own.items()))
        close = {n: s for n, s in scores.items() if s >= 0.6} if re.search(licenses.ANCHOR, text) else {}
        want = min(close, key=lambda n: (n in licenses.WEAK, -round(close[n], 9), n), default=None)
        assert got.get(path) == (want and (want, round(close[want], 6))), text


def test_permutations_are_one_to_one_and_reversible():
    permute = pseudonyms.Permutation("key")
    for size in (1, 2, 10, 366, 1000):
        moved = [permute(i, size, "t") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert [permute(i, size, "t", True) for i in moved] == list(range(size))
    assert [permute(i, 1000, "t") for i in range(9)] != [permute(i, 1000, "u") for i in range(9)]


#: Made-up personal data, one value of each kind.
PERSONAL = {"email": "Ann.Lee7@mail.example.com", "secret": "9f" * 20, "ip": "10.200.3.44",
            "date": "1987-02-28", "phone": "+1 (017) 555-7713", "ssn": "123-45-6789",
            "number": "4539 5787 6362 1486"}


@pytest.mark.parametrize("kind", PERSONAL)
def test_pseudonyms_keep_their_format(kind):
    permute, value = pseudonyms.Permutation("key"), PERSONAL[kind]
    match = pseudonyms.PATTERN.search(f"see {value}, or")
    assert (match.lastgroup, match[0]) == (kind, value)
    moved = pseudonyms.pseudonym(kind, value, permute)
    assert moved != value
    again = pseudonyms.PATTERN.search(f"see {moved}, or")
    assert (again.lastgroup, again[0]) == (kind, moved)
    if kind != "number":
        assert pseudonyms.pseudonym(kind, moved, permute, back=True) == value
    else:
        digits = moved.replace(" ", "")
        assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]


@pytest.mark.parametrize("date,order", [("03/25/1990", "month"), ("12/31/2001", "month"),
                                        ("25/03/1990", "day"), ("03/04/1990", "day")])
def test_dates_with_slashes_go_both_ways(date, order):
    for key in map(str, range(20)):
        permute = pseudonyms.Permutation(key)
        moved = pseudonyms.pseudonym("date", date, permute)
        first, second, _ = map(int, moved.split("/"))
        assert moved != date and (first <= 12 < second if order == "month" else second <= 12)
        assert pseudonyms.pseudonym("date", moved, permute, back=True) == date


@pytest.mark.parametrize("text", ["call +49 ٠٣٠ ١٢٣ ٤٥٦٧ now", "１２３-４５-６７８９", "४१११ ११११ ११११ ११११ 1", "on ٢٠٢١-٠٣-٠٤"])
def test_digits_of_other_scripts_are_replaced_in_kind(text):
    # The numbers are made up for the test.
    permute = pseudonyms.Permutation("key")
    moved = pseudonyms.PATTERN.sub(lambda m: pseudonyms.pseudonym(m.lastgroup, m[0], permute), text)
    assert moved != text and len(moved) == len(text)
    assert [c.isdigit() for c in moved] == [c.isdigit() for c in text]


def test_ngrams_do_not_depend_on_the_row_before():
    alone = language.ngram_cells(next(arrays.slices(pa.array([" hello there"])))[1])
    after, edges = language.ngram_cells(next(arrays.slices(pa.array(["", "End.", " hello there", ""])))[1])
    assert after[edges[2]:edges[3]].tolist() == alone[0].tolist()


def test_pseudonymize(spark, odd, odd_texts, empty):
    values = " ".join(PERSONAL.values())
    docs = documents(spark, [(1, f"a {values} b"), (2, values), (3, "31.02.1999 or 999.1.1.1")])
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert got[1].n_replaced == got[2].n_replaced == 7 and got[1].text == f"a {got[2].text} b"
    assert got[3].n_replaced == 0 and got[3].text == "31.02.1999 or 999.1.1.1"
    rows = pseudonyms.pseudonymize(odd, "key").collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i, t or "") for i, t in odd_texts)
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(13)
    item = prose(rng, 20, "klmnop")
    texts = [(i, prose(rng, 120)) for i in range(40)]
    texts += [(40, texts[0][1]), (41, texts[1][1] + " more"), (42, prose(rng, 100) + " " + item), (43, None), (44, "x")]
    folder = str(tmp_path)
    documents(spark, texts, sources={i: None if i % 2 else "s" for i in range(45)}).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(43))
    assert kept[1] == kept[0] - {40, 41}
    assert kept[2] == kept[1] - {42}
    assert kept[3] == kept[2]
    packed = corpus_pipeline.run(spark, folder)
    assert {d for r in packed.collect() for d in r.doc_ids} == kept[3]


def test_pipeline_stages_on_odd_rows(spark, odd, empty, tmp_path):
    import corpus_pipeline

    folder, rng = str(tmp_path), random.Random(14)
    spark.createDataFrame([(1, prose(rng, 20, "klmnop"))], "item_id int, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    spark.createDataFrame([(None, 1), (4, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    nameless = documents(spark, [(None, prose(rng, 80)), (None, prose(rng, 90)), (4, prose(rng, 70))])
    rows = odd.union(nameless)
    # Left over: texts of 50 words or more; one text of each class, and both texts of id 4; all rows.
    left = {"quality rules": 8, "near duplicates": 12, "benchmark decontamination": 16}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, rows, folder)
        assert out.columns == rows.columns
        if name in left:
            assert out.count() == left[name], name
        else:
            assert out.where("doc_id IS NULL").count() > 0
            assert out.where("doc_id < 4 AND doc_id IS NOT NULL").count() == 0
        assert stage(spark, empty, folder).count() == 0


def test_mix_counts_rows_without_an_id_or_with_the_same_one(spark):
    rows = [(None, ["a"], 7)] * 50 + [(1, ["a"], 10)] * 3 + [(None, ["a"], n) for n in range(100)]
    sized = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    got = mixing.mix_sources(sized, {"a": 6000}).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert 6000 - 51 <= sum(r.taken for r in got) <= 6000


def test_small_strata_have_no_cutoff(spark):
    rng = random.Random(15)
    texts = [(i, " ".join(w + "#" * (i % 4 == 0) for w in prose(rng, 80).split())) for i in range(1200)]
    docs = documents(spark, texts, {i: "rare" if i < 40 else "en" for i in range(1200)})
    marks = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1200)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, marks).collect()}
    assert kept == {i for i in range(1200) if i < 40 or i % 4}


def test_passages_cut_at_their_end_are_found():
    # Made-up items; documents hold as few of their first words as the threshold allows.
    rng = random.Random(16)
    items, texts = [], []
    for _ in range(200):
        item = prose(rng, rng.randint(20, 99)).split()
        n, cut = len(item) - 4, 0
        while (n - cut - 1) / (n + cut + 1) >= 0.8:
            cut += 1
        items.append(" ".join(item))
        texts.append(" ".join([prose(rng, 60), *item[:len(item) - cut], prose(rng, 60)]))
    held = decontamination.Benchmark(pa.table({"id": range(200), "text": items}))
    got = {(first + row, item) for first, found in arrays.slices(pa.array(texts))
           for row, item, _ in held.matches(found, 0.8)}
    assert got == {(i, i) for i in range(200)}
