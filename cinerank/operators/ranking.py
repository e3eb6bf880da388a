"""Per-group top-N over tables that are already scored (ratings, candidates).

Both operators filter a window rank against a literal N, which Spark plans
as a ``WindowGroupLimit``: every map task first keeps only its own top N per
group, so even a group holding a third of all rows ships at most N rows per
task across the shuffle.  Ties can make the kept rows of one group
unbounded; such hot groups are ranked from score counts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.joins import hot_keys


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Exactly min(n, group size) rows per group, in ``order``; rank 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_with_ties_per_group(
    df: DataFrame, group: list[str], score: str, n: int, rank_col: str = "rank", **skew
) -> DataFrame:
    """Every row scoring at least the group's n-th best row; may exceed n.

    ``rank`` is 1 + the number of rows in the group with a strictly higher
    ``score``, counting repeated rows.  A window rank keeps ties, so a group
    whose rows all tie would be sorted whole in one task.  Groups holding a
    large share of the rows (see :func:`cinerank.operators.joins.hot_keys`)
    are therefore ranked without sorting: their (group, score) counts are
    aggregated map-side, ranks follow from cumulative counts over at most n
    score values per group, and their rows pick up those ranks from a
    broadcast, never shuffled.  The other groups take the window rank.
    """
    if len(group) == 1:
        hot = hot_keys(df, group[0], **skew)
    else:
        hot = []
    if not hot:
        return _window_ties(df, group, score, n, rank_col)
    is_hot = F.col(group[0]).isin(hot)
    cold = _window_ties(df.where(~is_hot | F.col(group[0]).isNull()), group, score, n, rank_col)
    hot_rows = df.where(is_hot)
    ranks = _score_ranks(hot_rows, group, score, n, rank_col)
    return cold.unionByName(hot_rows.join(F.broadcast(ranks), [*group, score]))


def _window_ties(df: DataFrame, group: list[str], score: str, n: int, rank_col: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def _score_ranks(df: DataFrame, group: list[str], score: str, n: int, rank_col: str) -> DataFrame:
    """``group, score, rank`` for each group's score values ranked at most n."""
    hist = df.groupBy(*group, score).agg(F.count(F.lit(1)).alias("_count"))
    best = top_n_per_group(hist, group, [F.col(score).desc()], n, "_value_rank")
    higher = F.sum("_count").over(
        Window.partitionBy(*group).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    return best.select(*group, score, (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias(rank_col)).where(
        F.col(rank_col) <= n
    )


def worst_first_position(rank: Column, kept: Column) -> Column:
    """Position in a worst-first listing: ``kept - rank + 1``."""
    return (kept - rank + 1).cast("int")
