"""Turn a table of raw documents into packed training sequences.

``run(spark, folder)`` sends ``documents`` through all ``STAGES`` in order.  Each
stage takes what the one before it kept, and its result is written before the
next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import decontaminate, language, neardups, packing, personal
from ticklens.llm.batches import read, staged


#: The language stage asks for half the score that all but one in a thousand labelled documents reach.
USUAL, SHARE = 0.001, 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table's labels name.

    Null texts and texts without letters go, and so do those that the network is
    much less sure of than of labelled texts that it hasn't seen.
    """
    unseen = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    network = language.train(docs.where(~unseen))
    labelled = language.identify_languages(docs.where(unseen & F.col("lang").isNotNull()).select("lang", "text"), network)
    right = labelled.where("lang_pred = lang")
    least = SHARE * (right.agg(F.percentile_approx("score", USUAL, 10_000)).first()[0] or 0.0)
    found = language.identify_languages(docs, network)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of copies and near copies; one row, if several have that id."""
    groups = staged(neardups.group_near_copies(docs), "groups")
    surplus = staged(groups.where("doc_id > class_id").select("doc_id").distinct(), "surplus")
    again = groups.where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    again = staged(again.select("doc_id"), "repeated")
    kept = docs.join(surplus, "doc_id", "left_anti")
    once = kept.join(again, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_passages(docs, read(spark, folder, "benchmark"))
    return found.where(F.size("passages") == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their text replaced and their length counted anew."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return personal.mask_personal_data(docs).withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents in sequences of 4,096, as pieces of documents with their places."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in a data folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
