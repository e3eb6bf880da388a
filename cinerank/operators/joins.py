"""Key joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# At most this many keys are treated as hot, which bounds what is broadcast.
DEFAULT_MAX_HOT_KEYS = 1000


def hot_keys(big: DataFrame, key: str, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS, min_rows: int = 10_000) -> list:
    """Keys holding at least 1/max_hot_keys of ``big`` (and ``min_rows`` rows).

    One grouped count over the key column, combined map-side.  By
    construction no more than ``max_hot_keys`` keys can qualify, so the list
    that comes back to the driver is bounded whatever the data.
    """
    seen = Observation()
    counts = big.where(F.col(key).isNotNull()).groupBy(key).count().observe(seen, F.sum("count").alias("total"))
    largest = counts.orderBy(F.col("count").desc()).limit(max_hot_keys).collect()
    limit = max(min_rows, -(-(seen.get["total"] or 0) // max_hot_keys)) if largest else 0
    return [r[key] for r in largest if r["count"] >= limit]


def skew_split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_rows: int = 10_000,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, splitting off hot keys.

    Rows of hot keys join a broadcast of only the hot keys' rows of
    ``small`` (at most ``max_hot_keys`` keys), so no task receives a hot key
    whole; the remaining rows take the normal keyed join, which may use
    ``small``'s bucketing and then shuffles only ``big``.
    """
    hot = hot_keys(big, key, max_hot_keys, min_rows)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_rows = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_rows = big.where(~is_hot | F.col(key).isNull()).join(small, key, how)
    return hot_rows.unionByName(cold_rows)
