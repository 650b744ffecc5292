"""Helpers for reading the tables in a corpus directory and training models on its labels.

The directory contains `documents.parquet` and, where needed, `labels.parquet` (`doc_id`, `quality`, `toxic`) and
`embeddings.parquet`. One fifth of the documents are held out, and their labels are never used for training.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tillhouse.llm.compression import CompressionModel, fit_compression_model
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.tokens import ByteLevelTokenizer
from tillhouse.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    estimate_toxic_prior,
)
from tillhouse.sources.filesystem import escape_glob

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


def held_out() -> Column:
    """Check whether `doc_id` is in the holdout set. Null ids are held out because no label can refer to them."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased as `label`, for the labelled documents outside the holdout set."""
    return (
        table(spark, corpus_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def train_quality_model(docs: DataFrame, corpus_dir: str) -> CompressionModel:
    return fit_compression_model(
        docs, read_training_labels(docs.sparkSession, corpus_dir, "quality")
    )


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train with documents labelled toxic as known positives. Other labels are only used to estimate the class prior."""
    labels = read_training_labels(docs.sparkSession, corpus_dir, "toxic")
    return fit_toxicity_model(
        docs.filter(~held_out()),
        labels.filter("label = 1"),
        estimate_toxic_prior(docs, labels),
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve `filename` in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and split the documents, then assign each piece a position in the packed training sequences."""
    tokenizer = ByteLevelTokenizer(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return pack_pieces(
        tokenize_and_split(docs, tokenizer.encode, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID),
        SEQUENCE_TOKENS,
    )
