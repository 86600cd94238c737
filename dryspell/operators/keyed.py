"""Per-key operations that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dryspell.sources.folders import stage


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank: str = "_rank",
) -> DataFrame:
    """Return the top `count` rows per key by the SQL expressions `order_by`, with row numbers in column `rank`.

    Spark also applies the limit before the shuffle (a partial window group limit), so each task shuffles
    at most `count` rows per key, regardless of skew.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").where(
        f"{rank} <= {count}"
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the `count` rows per key with the highest `order_by` values."""
    return top_per_key(df, key, [f"{column} DESC" for column in order_by], count).drop(
        "_rank"
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary that was aggregated by the join key.

    Spark broadcasts the summary if it is small at runtime. Otherwise it applies skew join optimization, which
    requires both sides to come directly from a shuffle, so the summary must be rebalanced first.
    """
    return df.join(summary_df.hint("rebalance"), list(key), how)


def with_merge_outcome(
    merged_df: DataFrame,
    existing_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Label each merged row as `kept`, `inserted` or `updated`. Keys must be unique in all three inputs."""
    changed_keys = changes_df.select(*key)
    key_occurrences = changed_keys.union(
        existing_df.select(*key).join(changed_keys, list(key), "left_semi")
    )
    outcomes = stage(
        key_occurrences.groupBy(*key).agg(
            expr("IF(count(*) > 1, 'updated', 'inserted') AS outcome")
        )
    )
    return merged_df.join(outcomes, list(key), "left").fillna("kept", "outcome")
