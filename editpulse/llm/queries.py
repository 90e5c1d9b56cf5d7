"""Predefined corpus queries, each applying one operator to a full table in a data directory.

Queries return compact digests of the operator output so that runs can be compared row by row.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from editpulse.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_model,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
)
from editpulse.llm.documents import text_or_empty

VOCABULARY = "word_bpe_49k.json"
SHARDS = 16

# One fold is held out from each model's training data for unbiased evaluation.
QUALITY_FOLDS = 5
LANGUAGE_FOLDS = 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `pages` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the first of `num_folds` folds, assigned by the CRC-32 of the id string."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(0).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules.

    Base rule spans cover the full match, so an assignment's span starts at its key name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    base_rules = [replace(rule, covers_lead_in=True) for rule in secret_scan.BASE_RULES]
    base_kinds = [rule.kind for rule in base_rules]
    rules = [*base_rules, *secret_scan.FORMAT_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return secret_scan.scan_secrets(docs, ledger_path, rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2048-token sequences, and its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, bpe.get_vocabulary_path(VOCABULARY))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        docs, bpe.get_vocabulary_path(VOCABULARY), with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards with balanced row counts and source mixtures.

    `law` names the balancing strategy. Adding a shard redistributes rows across all shards, so
    `grown_shard` is always null.
    """
    text = text_or_empty("text")
    summaries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(summaries, SHARDS).drop("source")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id as the one to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return exact_dedup.mark_exact_duplicates(docs, keep="largest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return near_dedup.mark_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component at cosine similarity >= 0.95."""
    return embedding_dedup.mark_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", is_held_out(QUALITY_FOLDS), "score", "predicted")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained without the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_FOLDS)
    model = language_model.fit_language_model(docs, learn_from=~held_out)
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
