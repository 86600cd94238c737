"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit, when

from dryspell.llm import (
    embeddings,
    language,
    line_chunks,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from dryspell.llm.tokens import Encoder

NUM_SHARDS = 8

# Training mix settings. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "encyclopedias": ("src10", "src11", "src12"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "books": 0.25, "news": 0.2, "encyclopedias": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.01
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2
MIXING_SEED = 42


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances to the language reference, and whether it is kept."""
    return quality.evaluate_quality(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` fold (one of five)."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained without the `held_out` fold (one of three)."""
    docs = read_table(spark, data_dir)
    predictions_df = language.predict_language(docs, learn_language_profiles(docs))
    return predictions_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "lang_pred", "score"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the training mix weights, with one row per document per epoch."""
    return build_training_mix(read_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces_df = packing.split_into_pieces(read_table(spark, data_dir), Encoder(spark))
    return packing.place_pieces(
        pieces_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics for each document, with a digest of the remaining bytes."""
    return substrings.drop_repeated_substrings(
        read_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shards are balanced by row count.

    `grown_shard` is null because, with bounded loads, a key alone does not determine its shard after one is added.
    """
    bytes_sql = "CAST(coalesce(text, '') AS BINARY)"
    entries_df = read_table(spark, data_dir).selectExpr(
        "doc_id",
        f"length({bytes_sql}) + 1L AS size",
        f"crc32({bytes_sql}) AS text_crc32",
    )
    return sharding.assign_shards(entries_df, NUM_SHARDS).selectExpr(
        *entries_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "home_shard",
    )


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing chunks of lines that appear in an earlier document."""
    return deduplicate_lines(read_table(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the smallest id in its group."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def learn_language_profiles(docs: DataFrame) -> language.Profiles:
    return language.learn_profiles(docs.where(~_in_fold(1, of=3)))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    return line_chunks.drop_repeated_chunks(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Build the training mix. Budgets include one extra token per document to match how packing counts tokens."""
    domains = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        mixing.MixtureLevel(coalesce(*domains, lit("web")), DOMAIN_WEIGHTS),
        mixing.MixtureLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.MixtureLevel(col("source")),
    ]
    mixture = mixing.Mixture(
        levels, share=BUDGET_SHARE, max_epochs=MAX_EPOCHS, seed=MIXING_SEED
    )
    return mixing.mix_documents(
        docs, mixture, Encoder(docs.sparkSession).count(col("text")) + 1
    )


def _in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(CAST(string(doc_id) AS BINARY)) % {of} <=> {fold}")
