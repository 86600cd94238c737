"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from dryspell.llm import vantage
from dryspell.llm.rows import (
    document_key,
    materialize,
    unwrap_row,
    with_component,
    wrap_row,
)
from dryspell.operators.keyed import join_summary, top_per_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Long texts are hashed in chunks of about this size, split at word boundaries.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a bigint. Each bit is a majority vote over the shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and shingles are weighted by frequency. A text shorter
    than a shingle is treated as one shingle. Tied bits are 0, as is the fingerprint of a null or wordless text.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Each distinct fingerprint is
    searched only once, and all texts without words form one group. Duplicate rows are preserved. Null ids are
    ignored when labelling a group, so `component_id` is null only if every id in the group is null.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_summary(members_df, component_ids_df, ["component"]).selectExpr(
        "key.doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id, nulls last."""
    members_df = _assign_components(docs, shingle_words, max_distance)
    canonical_keys_df = members_df.groupBy("component").agg(
        expr("min_by(key, struct(key.doc_id IS NULL, key)) AS key")
    )
    # Cast to the exact type of the staged keys so that the join reuses the deduplication shuffle.
    key = document_key().cast(canonical_keys_df.schema["key"].dataType)
    deduplicated_df = top_per_key(wrap_row(docs, key=key), ["key"], ["key"], 1)
    return unwrap_row(deduplicated_df.join(canonical_keys_df, "key", "left_semi"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    node = fingerprint(col("text"), shingle_words)
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), node.alias("node"))
    )
    return with_component(
        fingerprints_df,
        vantage.find_spanning_edges(
            fingerprints_df.selectExpr("node AS fingerprint"), max_distance
        ),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    votes = np.zeros(64, np.int64)
    has_full_shingle = False
    words = []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            votes += _count_bit_votes(words, shingle_words)
            has_full_shingle = True
            words = words[len(words) - shingle_words + 1 :]
    if words and not has_full_shingle:
        votes = _count_bit_votes(words, len(words))
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the number of ones minus the number of zeros at each bit position of the shingle hashes."""
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
        axis=0, dtype=np.int32
    ) - len(hashes)
