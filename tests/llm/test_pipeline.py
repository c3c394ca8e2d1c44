"""The corpus pipeline: what each stage removes, and a run over a table with planted documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline as P
from sluice.llm.repeated_text import remove_repeats
from sluice.llm.tokens import Transducer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    """The small test tables with made-up documents: a copy, a near copy, a leak and a passage of two documents."""
    folder = tmp_path_factory.mktemp("corpus")
    tables = {name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    good = tables["documents"].join(tables["labels"].where("quality = 1"), "doc_id").where("n_chars BETWEEN 1500 AND 4000").orderBy("doc_id")
    texts = [r.text for r in good.select("text").limit(12).collect()]
    # Shuffled words keep the language and the quality, and repeat nothing.
    new = [" ".join(random.Random(i).sample(t.split(), len(t.split()))) for i, t in enumerate(texts)]
    item = tables["benchmark"].where("length(text) > 60").first().text
    passage = " ".join(new[9].split()[:60])
    planted = {
        10**6: new[0], 10**6 + 1: new[0], 10**6 + 2: new[0] + " end", 10**6 + 3: f"{new[1]} {item} {new[2]}",
        10**6 + 4: f"{new[3]} {passage} {new[4]}", 10**6 + 5: f"{new[5]} � {passage} � {new[6]}",
    }
    tables["documents"].select(COLUMNS.replace(" long", "").replace(" string", "").split(", ")).unionByName(documents(spark, planted.items())).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].write.parquet(f"{folder}/{name}.parquet")
    return str(folder), planted, passage


def test_run_catches_planted_documents_and_keeps_the_rest(spark, corpus):
    folder, planted, passage = corpus
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        coder = Transducer(file.read())
    got = {r.doc_id: r for r in P.run(spark, folder).where(f"doc_id >= {10**6}").collect()}
    assert set(got) == {10**6, 10**6 + 4, 10**6 + 5} and all(r.exact and r.n_tokens == len(r.ids) // 4 for r in got.values())
    text = {i: coder.decode(bytes(r.ids)) for i, r in got.items()}
    assert text[10**6] == planted[10**6] and text[10**6 + 4] == planted[10**6 + 4]
    # The repeated passage is cut; the document's own replacement characters stay.
    assert passage not in text[10**6 + 5] and text[10**6 + 5].count("�") == 2
    assert len(planted[10**6 + 5]) - len(text[10**6 + 5]) >= len(passage)


def test_stages_accept_odd_and_empty_tables(spark, corpus):
    folder = corpus[0]
    odd = documents(spark, [(1, None), (2, ""), (3, " "), (4, "one"), (4, "one"), (None, "no id"), (5, "x" * 100_000)])
    for name, stage in P.STAGES:
        assert stage(spark, odd.limit(0), folder).count() == 0
        if name != "quality classifier":
            assert stage(spark, odd, folder).count() <= 7
    assert P.keep_unleaked(spark, odd, folder).count() == 7


def test_cuts_keep_characters_whole(spark):
    rows = [(1, "é" * 60 + "漢字" * 40), (2, "a" + "é" * 60 + "x漢字" + "字漢" * 30), (3, "🙂" * 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    plain = {r.doc_id: r for r in remove_repeats(frame, length=51).collect()}
    for r in remove_repeats(frame, length=51, whole_characters=True).collect():
        data = dict(rows)[r.doc_id].encode()
        assert bytes(r.kept).decode().encode() == bytes(r.kept)
        cut = np.zeros(len(data), bool)
        for s in plain[r.doc_id].spans:
            cut[s.start : s.end] = True
        at, want = 0, b""
        for c in data.decode():
            n = len(c.encode())
            want += b"" if cut[at : at + n].any() else c.encode()
            at += n
        assert bytes(r.kept) == want
    assert plain[2].spans
