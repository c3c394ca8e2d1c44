"""From raw documents to training tokens: five stages over one corpus.

Each stage takes the documents that the one before it kept and returns those that go on; the last
returns tokens.  Every result is written to the shared work folder before the next stage reads it,
so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.contamination import without_passages
from sluice.llm.frames import stored, table
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.quality import fit_to_texts, scored
from sluice.llm.repeated_text import remove_repeats
from sluice.llm.tokens import encode_and_decode

#: Bytes from which a repeated passage is removed; fifty words have more.
REPEATED_BYTES = 160
#: Working column, named so that no column of the documents is likely to clash.
SCORE = "quality score of the text"


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to the ``labels`` table, finds poor."""
    model = fit_to_texts(docs, table(spark, data_dir, "labels"))
    return scored(docs, model, SCORE).where(F.col(SCORE) >= 0.5).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of exact and near copies."""
    copies = near_duplicates(docs, words=5, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has; documents left without text go.

    A character that a cut would split goes with the passage.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    found = remove_repeats(docs, length=REPEATED_BYTES, carry=others, whole_characters=True)
    found = found.withColumn("text", F.col("kept").cast("string")).where((F.size("spans") == 0) | (F.trim("text") != ""))
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select([changed.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_passages(docs, table(spark, data_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, exact): packed token ids, and whether they decode to the text."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_text=True)
    exact = F.coalesce("text", F.lit(b"")) == F.col("decoded").cast("binary")
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", keep_unleaked),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
