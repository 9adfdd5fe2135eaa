"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is the corpus
directory, which also contains the labels and the benchmark. Every stage except the last preserves its input columns.
Null and empty texts pass every filter and are packed as empty documents, rows with the same id are deduplicated in
the second stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.corpus import (
    TOXICITY_THRESHOLD,
    read_table,
    read_training_labels,
    build_training_sequences,
)
from wattshed.llm.decontamination import drop_contaminated
from wattshed.llm.near_duplicates import drop_near_duplicates
from wattshed.llm.pii import fit_span_model, redact_personal_data
from wattshed.llm.toxicity import drop_toxic, fit_toxicity_model
from wattshed.session import build_session
from wattshed.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier flags as toxic."""
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, read_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_personal_data(docs, fit_span_model(docs))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4,096-token sequences, returning one row per chunk with its token ids and their CRC32."""
    return build_training_sequences(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
