"""From stored documents to training tokens.

Each stage is a function of (spark, docs, base_dir) and works on all that the stage
before it kept; ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so a failure costs one stage.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rainmill.llm.byte_bpe import VOCABULARY, ByteBpe, encode_texts, read_ranks
from rainmill.llm.components import stored_once
from rainmill.llm.decontamination import decontaminate
from rainmill.llm.ngram_join import keep_one_per_group
from rainmill.llm.personal_data import mask_documents
from rainmill.llm.quality import filter_documents
from rainmill.llm.rows import stored


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return filter_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover too much of."""
    return decontaminate(docs, stored(spark, base_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask personal data."""
    return mask_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids per document, by the vocabulary in the folder TOKENIZER_DIR."""
    bpe = ByteBpe(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return encode_texts(docs, bpe, keep=["lang", "source"]).withColumn(
        "n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", anonymous_documents),
    ("byte-level tokens", tokenized_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = stored(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored_once(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
