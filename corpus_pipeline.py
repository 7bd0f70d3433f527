"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before kept, with the columns of
``documents``, and its decisions hold from there on: rejected documents and
near duplicates go, personal data is replaced, and the mix decides how often
each text counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.llm import mixing, packing, personal_data, quality, simhash
from ehrspark.llm.queries import VOCABULARY
from ehrspark.llm.storage import read_table, stored
from ehrspark.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return quality.keep_good(docs, policy="v1")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=3, radius=2, in_files=True)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    kind = docs.schema["n_chars"].dataType
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(kind))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that the mix of sources takes, one row for each pass over a document."""
    return mixing.mixed_texts(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences, one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality rules", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
