"""Prepare the documents of a corpus for training a language model.

Toxic documents go, one document of each group of near copies stays, documents
that quote a benchmark go, personal data is masked, and what remains is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import byte_pairs, contamination, personal_data, shingle_join, toxicity
from tidepool.llm.common import as_one_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the model fitted on all labels rejects."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.fit(known, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.score(docs, "_toxicity").where(f"_toxicity < {toxicity.REJECT}").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that quote a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.with_leaks(docs.withColumnRenamed("leaks", "_leaks"), benchmark)
    return found.where("size(leaks) = 0").drop("leaks").withColumnRenamed("_leaks", "leaks").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return personal_data.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents."""
    ranks = byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return byte_pairs.token_ids(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it.

    Null and empty texts and repeated rows pass as they are, but for exact and
    near copies, of which one row stays.  An empty table gives an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = as_one_table(name.replace(" ", "-"))(apply)(spark, docs, sf_dir)
    return docs
