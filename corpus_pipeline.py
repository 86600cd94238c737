"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns. Empty input passes through all stages and produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dryspell.llm import language, packing, queries, simhash
from dryspell.llm.tokens import Encoder
from dryspell.sources.folders import new_folder, staging_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language. Drop texts that are null, have no letters or match no profile."""
    return language.filter_by_language_score(
        docs, queries.learn_language_profiles(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and drop documents that become empty as a result."""
    deduplicated_df = queries.deduplicate_lines(docs)
    return _drop_extra_columns(
        docs, deduplicated_df.where("n_removed_chunks = 0 OR text != ''")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source weights. A document selected in two epochs is returned twice."""
    return _drop_extra_columns(docs, queries.build_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences. Each chunk has its token `ids` and their checksum."""
    return packing.pack_documents(docs, Encoder(spark)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir)
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        with staging_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_dir}/{name}", compression="zstd"
            )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _drop_extra_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.drop(
        *(name for name in result_df.columns if name not in docs.columns)
    )
