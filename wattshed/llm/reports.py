"""Reports that run each operator on a full corpus table and select the columns needed for auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.corpus import (
    CLASSIFIER_FOLDS,
    LANGUAGE_MODEL_FOLDS,
    TOXICITY_THRESHOLD,
    held_out,
    read_table,
    table_path,
    read_training_labels,
    build_training_sequences,
)
from wattshed.llm.decontamination import find_contamination
from wattshed.llm.language import fit_dictionaries, identify_languages
from wattshed.llm.language_model import fit_language_model, score_documents
from wattshed.llm.licenses import scan_licenses
from wattshed.llm.near_duplicates import find_near_duplicate_groups
from wattshed.llm.pii import find_personal_data, fit_span_model
from wattshed.llm.pii_labelers import BASE_KINDS
from wattshed.llm.sharding import shard_table
from wattshed.llm.top_k import quantize_vectors, top_inner_products
from wattshed.llm.toxicity import fit_toxicity_model, score_toxicity


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter held out of training. ``rejected`` flags low-margin results."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(docs.filter(~held_out(CLASSIFIER_FOLDS)))
    return identify_languages(docs, dictionaries).select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("accepted_lang") != F.col("best_lang")).alias("rejected"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Return the top-k other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vectors(F.col("embedding"), scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and neural log10 probabilities, with a seventh held out of training for both."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = build_training_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions or quotes. The score is 1 for a mention, else max containment or 0."""

    def join_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    max_containment = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        join_labels(F.col("mentions.label")).alias("base_labels"),
        join_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.when(F.size("mentions") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def shard_assignments(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle. Shards are balanced by row count, not bytes."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shard_table(spark, table_path(data_dir, "documents"), shards).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base spans, plus all its spans as ``kind:start:end``."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(docs, fit_span_model(docs)).withColumn(
        "base", F.filter("spans", lambda span: span.base)
    )
    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles, similarity >= 0.8) and whether it is kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the overlaps as ``item_id:start:end`` word offsets."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    spans = F.transform(
        "overlaps",
        lambda overlap: F.concat_ws(":", overlap.item_id, overlap.start, overlap.end),
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        "n_words",
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.coalesce(F.array_max("overlaps.matched"), F.lit(0)).alias("longest_match"),
        F.array_join(spans, ",").alias("overlaps"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and rejection flag, training without the held-out quarter's labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
