"""Deduplication, decontamination, scoring and tokens of texts, against brute force on small rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.contamination import Passages, contaminated_passages, without_passages
from sluice.llm.frames import Scratch, connected_components
from sluice.llm.languages import document_languages, fit, languages
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.quality import document_quality, quality_scores
from sluice.llm.repeated_text import _earlier_passages, _earlier_single_passages, remove_repeats, segments
from sluice.llm.suffixes import suffix_order
from sluice.llm.tokens import Transducer, encode_and_decode

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, kept int, id string, component_id int"


def words(seed: int, n: int) -> list[str]:
    return [f"w{random.Random(f'{seed}-{i}').randrange(900)}" for i in range(n)]


def edited(text: list[str], *places: int) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(text)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, a chain of them, repeats, and odd rows."""
    a, b = words(1, 200), words(2, 300)
    chain = [edited(b, *range(0, 5 * k, 5)) for k in range(5)]
    rows = [(10, a), (11, a), (12, edited(a, 50)), (13, a[:100] + words(3, 100)), *((20 + k, c) for k, c in enumerate(chain))]
    rows = [(i, " ".join(t)) for i, t in rows]
    odd = ["", None, " \n\t", "one", "one two", "ONE TWO", "é" * 120, "é" * 119 + "x", "x" * 5000, "word " * 20_000]
    return rows + [(40 + k, t) for k, t in enumerate(odd)] + [(10, " ".join(a)), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*t, 1, "x", 2) for t in texts], SCHEMA).repartition(3)


def test_components_of_chains_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_chains_and_copies_in_clusters_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.near_duplicates.TILE_ROWS", 4)
    words = [f"w{i}" for i in range(400)]
    # Neighbours of the chain are alike, its ends are not; the others are near or exact copies of document 100.
    rows = [(i, " ".join(words[3 * i : 3 * i + 100])) for i in range(40)]
    rows += [(100 + i, " ".join(["x", *words[200:390], f"y{i // 2}"])) for i in range(30)]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()}
    assert got == {i: 0 if i < 100 else 100 for i, _ in rows}


def test_near_duplicates_read_the_corpus_twice_even_with_large_clusters(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.near_duplicates.TILE_ROWS", 4)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[3 * i : 3 * i + 100])) for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs.mapInArrow(counted, docs.schema), words=3, percent=85).collect()} == {0}
    assert read.value == 2 * len(rows)


@pytest.mark.parametrize("tile_rows", [512, 2])
def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch, tile_rows):
    monkeypatch.setattr("sluice.llm.near_duplicates.TILE_ROWS", tile_rows)

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in texts if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates(docs, words=3, percent=85).collect()
    assert len(got) == len(texts)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("size", [1, 2, 4, 50])
def test_suffix_order(size):
    for n in range(60):
        s = np.random.default_rng(n).integers(1, size + 1, n)
        assert suffix_order(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


@pytest.mark.parametrize("length", [16, 50, 160])
def test_segments_of_texts_of_every_length(length):
    data = random.Random(length).randbytes(length) * 2 + b"a" * 3 * length
    for n in range(len(data) + 1):
        for parts in ([data[:n]], [data[: n // 3], None, data[n // 3 : n]]):
            text, start, count, mark, value = segments(parts, length)
            covered = sorted((t, s + k) for t, s, c in zip(text.tolist(), start.tolist(), count.tolist()) for k in range(c))
            assert covered == [(i, k) for i, p in enumerate(parts) for k in range(len(p or b"") - length + 1)]
            assert count.max(initial=0) <= length
            # Equal bytes give equal fingerprints and hashes, different ones different hashes.
            found = {parts[t][s : s + c - 1 + length]: (m, v) for t, s, c, m, v in zip(text, start, count, mark, value)}
            assert len({v for _, v in found.values()}) == len(found)
            assert all(found[parts[t][s : s + c - 1 + length]] == (m, v) for t, s, c, m, v in zip(text, start, count, mark, value))


@pytest.mark.parametrize("sizes", [[0], [1], [49], [50], [51], [40, 40], [99, 20], [50, 50]])
def test_repeats_in_tables_of_short_texts(spark, sizes):
    rows = [(i, ("abcdefghij" * 10)[:n]) for i, n in enumerate(sizes)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=50)
    want = {i: b"" if i and n == 50 == sizes[0] else t.encode() for (i, t), n in zip(rows, sizes)}
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == want


@pytest.mark.parametrize("crowded", [4096, 0])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr("sluice.llm.repeated_text.CROWDED", crowded)
    first: dict[bytes, int] = {}
    known = sorted({(i, (t or "").encode()) for i, t in texts if i is not None})
    for i, t in known:
        for k in range(len(t) - 49):
            first.setdefault(t[k : k + 50], i)
    want = {}
    for i, t in known:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        want[i] = bytes(np.frombuffer(t, np.uint8)[~gone])
    got = remove_repeats(docs, length=50, carry=("kept",)).collect()
    assert len(got) == len(texts) and {r.carried.kept for r in got} == {1}
    for r in got:
        assert bytes(r.kept) == (want[r.doc_id] if r.doc_id is not None else b"no id")
        assert r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)


@pytest.mark.parametrize("crowded", [4096, 5])
@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_repeats_do_not_depend_on_batches(spark, monkeypatch, batch_rows, crowded):
    monkeypatch.setattr("sluice.llm.repeated_text.CROWDED", crowded)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        line, pick = " ".join(words(5, 20)), random.Random(6)
        # A passage that all texts have between different words, and copies.
        rows = [(i, f"{pick.random()} {line} {pick.random()}") for i in range(25)]
        rows += [(30 + i, rows[i][1]) for i in range(5)]
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), length=50).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    kept = {r.doc_id: bytes(r.kept).decode() for r in got}
    assert kept[0] == rows[0][1] and all(kept[i] == "" for i in range(30, 35))
    for i in range(1, 25):
        # Neighbouring characters may agree by chance.
        assert line not in kept[i] and len(kept[i]) <= len(rows[i][1]) - len(line)


def test_a_fingerprint_with_many_long_segments(spark, tmp_dir):
    random_bytes = random.Random(5).randbytes
    rows = [(1, i, 3, random_bytes(599)) for i in range(3600)]
    rows.append((1, 3600, 20, rows[7][3][:595]))
    crowd = spark.createDataFrame(rows, "mark long, id long, start long, data binary")
    for got in (_earlier_single_passages(crowd, Scratch(spark, "test"), 590), _earlier_passages(crowd.where("id IN (7, 8, 3600)"), 590)):
        got = got.collect()
        assert sorted(r.start + k for r in got for k in range(r.n)) == list(range(20, 26)) and {r.id for r in got} == {3600}


def test_benchmark_passages_with_few_edits_are_found(spark, docs):
    item = "The quick accordion player, Élodie, crossed nine bridges before the market opened at dawn."
    near = item.upper().replace("NINE", "NIN").replace(",", " ")
    rows = [(1, f"start {item} end"), (2, "x" * 999 + " " + near), (3, item[:45]), (4, None), (5, ""), (6, "nothing here")]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "xyz")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contaminated_passages(found, items).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7].edits == 0 and got[2, 7].edits == 1
    assert rows[0][1].encode()[got[1, 7].start : got[1, 7].end].decode() == item[:-1]
    assert sorted(r.doc_id for r in without_passages(found, items).collect()) == [3, 4, 5, 6]
    assert without_passages(docs, items.limit(0)).count() == docs.count()


def fewest_edits(passage: str, text: str) -> int:
    """Edits between the passage and the most similar part of the text, by the whole alignment table."""
    row = [0] * (len(text) + 1)
    for k, c in enumerate(passage, 1):
        new = [k]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_leaks_equal_whole_alignment():
    pick = random.Random(8)
    letters = lambda n, kinds: "".join(pick.choices(kinds, k=n))
    passages = [letters(60, "abcdefgh"), letters(110, "abcdefgh"), "a" * 70, "ab" * 40, "a" * 30 + "b" * 30]
    texts = []
    for p in passages:
        for changes in (0, 1, 3, 5, 8, 12):
            t = list(p)
            for _ in range(changes):
                at = pick.randrange(len(t))
                t[at : at + 1] = pick.choice(["", "z", t[at] + "y"])
            texts.append(letters(pick.randrange(90), "abcdefgh") + "".join(t) + letters(pick.randrange(90), "abcdefgh"))
    texts += ["", "a" * 69, "a" * 500, "b" * 100]
    index = Passages([(k, p.encode()) for k, p in enumerate(passages)])
    got = {(t, k): n for t, k, _, _, n in index.search([t.encode() for t in texts])}
    want = {(i, k): n for i, t in enumerate(texts) for k, p in enumerate(passages) if (n := fewest_edits(p, t)) <= index.budget[k]}
    assert got == want and len(want) > 15


def test_long_runs_of_one_letter_take_seconds():
    index = Passages([(1, b"A" * 200), (2, b"A" * 100 + b"b" + b"A" * 99 + b"ccccccccccccc")])
    began = time.process_time()
    assert {(k, n) for _, k, _, _, n in index.search([b"A" * 1_000_000])} == {(1, 0), (2, 14)}
    assert time.process_time() - began < 30


def test_passages_in_other_type_and_capitals_are_found(spark):
    quoted = '"Well", she said - "it\'s the \'old\' mill", and "that\'s" all: "no more", "no less".'
    curly = "“Well”, she\u00a0said — “it’s the ‘old’ mill”, and “that’s” all: “no more”, “no\u2003less”."
    russian, greek = "Старая мельница стояла у реки, и никто не помнил её хозяина.", "Ο παλιός μύλος δίπλα στον ποταμό είναι κλειστός"
    items = [(1, quoted), (2, russian), (3, greek)]
    rows = [(1, f"é… {curly} end"), (2, f"«{russian.upper()}» 漢字"), (3, f"x {greek.swapcase()}"), (4, "“”—… 漢字 🙂")]
    found = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = contaminated_passages(found, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]
    spans = {r.doc_id: rows[r.doc_id - 1][1].encode()[r.start : r.end].decode() for r in got}
    assert spans == {1: curly[1:-2], 2: russian.upper()[:-1], 3: greek.swapcase()}


def test_quality_of_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{d}/labels.parquet")
    scores = quality_scores(spark.read.parquet(f"{d}/documents.parquet"), labels.where("doc_id % 3 != 0"))
    tested = scores.join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = tested.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, none).collect()} == {0.5}


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    got = languages(docs.where("doc_id % 4 = 0"), fit(docs.where("doc_id % 4 != 0"))).join(docs, "doc_id")
    assert got.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_language_of_mixed_and_odd_texts(spark):
    rows = [(1, "aba abba baab " * 30, "xx"), (2, "oto otto toot " * 30, "yy"), (3, "no language", None)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, "abba baab"), (2, "12 %%"), (3, None), (4, ""), (5, "aba abba baab " * 20 + "oto otto toot " * 10), (5, "otto\x00toot")]
    got = languages(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), model).collect()
    assert [r.lang_pred for r in got] == ["xx", "und", "und", "und", "xx", "yy"]
    assert got[4].mixture["yy"] == pytest.approx(1 / 3, abs=0.05)


@pytest.fixture(scope="module")
def coder():
    with open(VOCABULARY, encoding="utf-8") as file:
        return Transducer(file.read())


def test_tokens_equal_the_tokenizers_library(coder):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(VOCABULARY)
    parts = ["a", "'s", "'", "'ll", " ", "  ", "\n", "\t", "é", "漢字", "1", "²", "!!", "==", "re", "the", "🙂", "<|endoftext|>", "\x00", "\x1c", " "]
    pick = random.Random(4)
    texts = ["".join(pick.choices(parts, k=pick.randrange(15))) for _ in range(2000)]
    for text in [*texts, "", "a" * 4000, " " * 3000, "aaab" * 1000, "".join(pick.choices("abcdeinth", k=5000))]:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text


def test_tokens_round_trip_in_spark(docs, texts):
    got = encode_and_decode(docs, VOCABULARY).collect()
    assert sorted(r.decoded for r in got) == sorted(t or "" for _, t in texts)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit(none.withColumn("lang", F.lit("en")))
    for found in (
        near_duplicates(none), remove_repeats(none), contaminated_passages(none, items), quality_scores(none, labels),
        languages(none, model), encode_and_decode(none, VOCABULARY),
    ):
        assert found.count() == 0


def test_held_out_documents_follow_their_id(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for query, parts, rest in ((document_quality, 3, 1), (document_languages, 4, 2)):
        rows = query(spark, folder).select("doc_id", "held_out").collect()
        assert rows and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest) for r in rows)
