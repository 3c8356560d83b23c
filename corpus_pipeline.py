"""Prepares a corpus for training, stage by stage.

Each stage takes what the one before it kept and returns the columns of
documents; the last adds token ids.  Stages are written to the shared folder, so
each can be inspected, and a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm import byte_bpe, decontamination, near_duplicates, sanitise, toxicity
from wattflow.llm.ordering import written
from wattflow.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    classifier = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs, classifier, "toxicity of the text")
    return scored.where(F.col("`toxicity of the text`") < toxicity.REJECTED).drop("toxicity of the text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced in their texts."""
    return sanitise.sanitised(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids and the bytes these decode to."""
    return byte_bpe.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal data", remove_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
