"""Readers for the tables in a corpus directory, and settings shared by the corpus reports and pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.packing import pack_documents

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from any file system that Spark can access."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False for a null ``doc_id``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(HELD_OUT_FOLD)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))


def build_training_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences using the standard tokenizer in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(
        docs_df,
        tokenizer_path.read_text(encoding="utf-8"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
