"""Top-N items by dot product for a table of query vectors.

Known-user recommendations, all-user lists, similar items and anonymous
visitors are all the same problem: for each query vector ``q`` (a user's
factors, an item's factors, a visitor's taste profile) score every item
``j`` as ``q . v_j`` and keep the N best, higher score first, equal scores
to the lower item id.

Plan
----
The query side (users, requests) grows with the data; the item side is the
model's catalogue.  Two physical strategies compute exactly the same rows:

* **broadcast** (default when the item matrix is below
  ``max_broadcast_bytes``): the item matrix is sent once to every executor
  and the query side streams through ``mapInArrow``.  The big side is never
  shuffled; each task scores an Arrow batch against the whole catalogue
  with NumPy and keeps N per query.
* **in blocks** (any catalogue size): items are sorted by the length of their
  vectors and cut into blocks of a bounded size.  One block after the other, the
  longest vectors first, is broadcast and improves every query's list.  No item scores more
  than the length of its vector times the query's, so a query is done as soon as
  the later blocks cannot reach its N-th best score.  Neither side is copied per group or shuffled by query.

Scores are computed in double precision with one matrix product per block.
They equal the left-to-right sum of :func:`cinerank.functions.vectors.dot`
up to rounding, and exactly whenever the products are representable, as
with factors stored at a fixed binary precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.settings import new_run_dir

# Item matrices up to this size are broadcast (64 MiB of doubles is about
# 800,000 items at rank 10); larger catalogues are cut into blocks of that size.
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
# Score-matrix cells computed at once inside a task (32 MiB of doubles).
_CHUNK_CELLS = 4 << 20
# Queries and items scored at once where few items are wanted; the scores then stay in a core's cache.
_FEW_QUERIES, _FEW_ITEMS = 256, 2048
# Result rows that a task hands over at once.
_OUTPUT_CELLS = 1 << 20
# Rows asking for at most this many items are ranked together; no more than there are column groups.
_SMALL_N = 256
# Column groups whose maxima bound the k-th best score of a row (small k).
_BOUND_GROUPS = 256
# A query's list while it is improved block by block.
_FOUND = "array<struct<item: long, score: double, rank: int>>"
# Rounding may lift a score above the product of the two lengths by this part.
_SLACK = 1e-9


@dataclass(frozen=True)
class ItemMatrix:
    """Items sorted by id with their vectors as a dense float64 matrix."""

    ids: np.ndarray  # int64, ascending
    vectors: np.ndarray  # float64, items x rank

    @cached_property
    def by_length(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the items, the longest vector first, with vectors and lengths in parts of the longest, in single precision."""
        most = np.abs(self.vectors).max(initial=0.0) or 1.0
        lengths = np.linalg.norm(self.vectors / most, axis=1)
        order = np.argsort(-lengths, kind="stable")
        longest = lengths.max(initial=0.0) or 1.0
        return order, (self.vectors[order] / most / longest).astype(np.float32), lengths[order] / longest


def vectors_of(arr: pa.Array, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose list holds exactly ``rank`` values, and their matrix."""
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    lengths = pc.list_value_length(arr).fill_null(-1).to_numpy(zero_copy_only=False)
    ok = lengths == rank
    rows = np.nonzero(ok)[0]
    if len(rows) == 0:
        return rows, np.zeros((0, rank))
    picked = arr.take(pa.array(rows))
    flat = pc.list_flatten(picked).to_numpy(zero_copy_only=False).astype(np.float64)
    return rows, flat.reshape(len(rows), rank)


def vector_length(vector: str):
    """The length of a vector column, in double precision."""
    return F.sqrt(F.aggregate(F.col(vector), F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def score_block(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """``queries @ items.T`` in double precision (one BLAS call per block)."""
    return queries @ items.T


def select_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column indices and scores of the k best per row, best first.

    Columns must be in ascending item id order: among equal scores the lower
    column wins, both at the cut-off and in the final order.  Cost is linear
    in the matrix size (one partition pass), not a full sort; rows with ties
    at the cut-off take one extra pass.
    """
    m, p = scores.shape
    k = min(k, p)
    if k <= 0 or m == 0:
        return np.zeros((m, 0), dtype=np.int64), np.zeros((m, 0))
    if k == p:
        cols = np.argsort(-scores, axis=1, kind="stable")
        return cols, np.take_along_axis(scores, cols, axis=1)
    if k <= _SMALL_N and p >= 4 * _BOUND_GROUPS:
        return _select_by_bound(scores, k)
    threshold = np.partition(scores, p - k, axis=1)[:, p - k][:, None]
    keep = scores >= threshold
    crowded = np.nonzero(keep.sum(axis=1) > k)[0]
    if len(crowded):
        sub, t = scores[crowded], threshold[crowded]
        above = sub > t
        tied = sub == t
        need = k - above.sum(axis=1, keepdims=True)
        keep[crowded] = above | (tied & (np.cumsum(tied, axis=1) <= need))
    cols = np.nonzero(keep)[1].reshape(m, k)
    top = np.take_along_axis(scores, cols, axis=1)
    order = np.argsort(-top, axis=1, kind="stable")
    return np.take_along_axis(cols, order, axis=1), np.take_along_axis(top, order, axis=1)


def _select_by_bound(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`select_top` for small k, via a lower bound on the k-th best score.

    The k-th largest of the maxima of ``_BOUND_GROUPS`` column groups is at
    most the row's k-th best score (those k maxima are k distinct cells), so
    every cell of the true top k, ties included, scores at least that much.
    Only those few candidates are then ordered exactly.  Three cheap passes
    over the block instead of a full selection per row.
    """
    m, p = scores.shape
    starts = np.linspace(0, p, _BOUND_GROUPS, endpoint=False).astype(np.int64)
    group_max = np.maximum.reduceat(scores, starts, axis=1)
    bound = np.partition(group_max, _BOUND_GROUPS - k, axis=1)[:, _BOUND_GROUPS - k]
    r, c = np.nonzero(scores >= bound[:, None])
    v = scores[r, c]
    order = np.lexsort((c, -v, r))
    r, c, v = r[order], c[order], v[order]
    within = np.arange(len(r)) - np.searchsorted(r, np.arange(m))[r]
    keep = within < k
    return c[keep].reshape(m, k), v[keep].reshape(m, k)


def _rank_with_ties(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray):
    """Sort kept cells by row, score descending, column; rank = 1 + strictly higher."""
    order = np.lexsort((cols, -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    idx = np.arange(len(rows))
    new_row = np.ones(len(rows), dtype=bool)
    new_row[1:] = rows[1:] != rows[:-1]
    new_score = new_row.copy()
    new_score[1:] |= scores[1:] != scores[:-1]
    row_start = np.maximum.accumulate(np.where(new_row, idx, 0))
    group_start = np.maximum.accumulate(np.where(new_score, idx, 0))
    return rows, cols, scores, group_start - row_start + 1


def _top_for_rows(
    qvec: np.ndarray,
    n: np.ndarray,
    matrix: ItemMatrix,
    self_ids: np.ndarray | None,
    with_ties: bool = False,
) -> tuple[np.ndarray, ...]:
    """Top-n of every query row against one item matrix.

    Returns (row index, item id, score, rank, kept) arrays, rows in input
    order and ranks ascending; ``kept`` is the number of rows kept for that
    query.  ``self_ids`` masks each row's own item, which is then never
    returned.  With ``with_ties`` every item scoring at least the n-th best
    is kept and ``rank`` is 1 + the number of strictly higher scores.
    """
    p = len(matrix.ids)
    parts, rest = [], np.arange(len(qvec))
    if p >= 4 * _BOUND_GROUPS and np.isfinite(matrix.by_length[2]).all():
        few = (n <= _SMALL_N) & np.isfinite(qvec).all(axis=1)
        rest, few = [np.nonzero(~few)[0]], np.nonzero(few)[0]
        for start in range(0, len(few), _FEW_QUERIES):
            rows = few[start : start + _FEW_QUERIES]
            found = _few_for_rows(qvec, n, matrix, self_ids, with_ties, rows)
            parts, rest = (parts, [*rest, rows]) if found is None else ([*parts, found], rest)
        rest = np.concatenate(rest)
    chunk = max(1, _CHUNK_CELLS // max(p, 1))
    for start in range(0, len(rest), chunk):
        at = rest[start : start + chunk]
        scores = score_block(qvec[at], matrix.vectors)
        limit = np.minimum(n[at], p)
        if self_ids is not None:
            pos = np.searchsorted(matrix.ids, self_ids[at])
            pos_ok = pos < p
            hit = np.zeros(len(at), dtype=bool)
            hit[pos_ok] = matrix.ids[pos[pos_ok]] == self_ids[at][pos_ok]
            scores[np.nonzero(hit)[0], pos[hit]] = -np.inf
            limit = np.where(hit, np.minimum(n[at], p - 1), limit)
        # Rows asking for few items do not pay for rows asking for many.
        for group in (np.nonzero(limit <= _SMALL_N)[0], np.nonzero(limit > _SMALL_N)[0]):
            if len(group):
                parts.append(_top_of_group(scores[group], limit[group], at[group], matrix, with_ties))
    if not parts:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0), empty, empty
    out = tuple(np.concatenate([part[i] for part in parts]) for i in range(5))
    order = np.lexsort((out[3], out[0]))
    return tuple(a[order] for a in out)


def _likely_best(queries: np.ndarray, k: int, matrix: ItemMatrix) -> tuple[np.ndarray, np.ndarray] | None:
    """(row, column) of all items that can be among the k best of a query, ties included; None if they are too many.

    Scores in single precision, less what rounding may add, rule most items out.  No item scores more
    than the length of its vector times the query's, so a query is done when the
    items that are left are too short.
    """
    order, items, lengths = matrix.by_length
    scaled = queries / np.maximum(np.abs(queries).max(axis=1, keepdims=True), np.finfo(float).tiny)
    reach = np.linalg.norm(scaled, axis=1)
    error = (queries.shape[1] + 8) * 2.0**-23 * reach
    scaled, floor = scaled.astype(np.float32), np.full(len(queries), -np.inf)
    row, column, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    for start in range(0, len(order), _FEW_ITEMS):
        waiting = np.nonzero(reach * lengths[start] + error >= floor)[0]
        if not len(waiting):
            break
        scores = scaled[waiting] @ items[start : start + _FEW_ITEMS].T
        if not start:
            floor = np.partition(scores, -k, axis=1)[:, -k] - 2 * error
        # Rounded down, so that no item is lost by the comparison in single precision.
        r, c = np.divmod(np.flatnonzero(scores >= np.nextafter(floor[waiting].astype(np.float32), np.float32(-np.inf))[:, None]), scores.shape[1])
        if not len(r):
            continue
        row, column, score = np.r_[row, waiting[r]], np.r_[column, start + c], np.r_[score, scores[r, c]]
        by_score = np.lexsort((-score, row))
        row, column, score = row[by_score], column[by_score], score[by_score]
        kth = np.searchsorted(row, np.arange(len(queries))) + k - 1
        floor = np.maximum(floor, score[kth] - 2 * error)
        keep = score >= floor[row]
        row, column, score = row[keep], column[keep], score[keep]
        if len(row) > _OUTPUT_CELLS:
            return None
    return row, order[column]


def _few_for_rows(qvec, n, matrix: ItemMatrix, self_ids, with_ties: bool, rows: np.ndarray):
    """(row, item id, score, rank, kept) for rows asking for few items of a large catalogue; None if too many items tie."""
    likely = _likely_best(qvec[rows], max(1, int(n[rows].max())) + (self_ids is not None), matrix)
    if likely is None:
        return None
    r, c = rows[likely[0]], likely[1]
    if self_ids is not None:
        other = matrix.ids[c] != self_ids[r]
        r, c = r[other], c[other]
    r, c, scores, rank = _rank_with_ties(r, c, np.einsum("ij,ij->i", qvec[r], matrix.vectors[c]))
    if not with_ties:
        rank = np.arange(len(r)) - np.searchsorted(r, r) + 1
    keep = rank <= n[r]
    r, c, scores, rank = r[keep], c[keep], scores[keep], rank[keep]
    return r, matrix.ids[c], scores, rank, np.bincount(r, minlength=len(qvec))[r]


def _top_of_group(scores, limit, rows, matrix: ItemMatrix, with_ties: bool):
    """(row, item id, score, rank, kept) for one group of rows of a block."""
    cols, top = select_top(scores, int(limit.max()))
    if with_ties:
        live = limit > 0
        threshold = np.full(len(rows), np.inf)
        threshold[live] = top[np.nonzero(live)[0], limit[live] - 1]
        r, c = np.nonzero(scores >= threshold[:, None])
        r, c, sc, rk = _rank_with_ties(r, c, scores[r, c])
        kept = np.bincount(r, minlength=len(rows))[r]
        return rows[r], matrix.ids[c], sc, rk, kept
    take = np.arange(cols.shape[1])[None, :] < limit[:, None]
    r, c = np.nonzero(take)
    return rows[r], matrix.ids[cols[r, c]], top[r, c], c + 1, limit[r]


def _all_for_rows(qvec: np.ndarray, matrix: ItemMatrix):
    """Every (row, item, score) of the query rows against one item matrix.

    Every cell becomes an output row, so blocks are kept to about a million
    cells to bound the size of each Arrow batch handed back to Spark.
    """
    p = len(matrix.ids)
    chunk = max(1, _OUTPUT_CELLS // max(p, 1))
    for start in range(0, len(qvec), chunk):
        stop = min(start + chunk, len(qvec))
        scores = score_block(qvec[start:stop], matrix.vectors)
        rows = np.repeat(np.arange(start, stop), p)
        yield rows, np.tile(matrix.ids, stop - start), scores.reshape(-1)


@dataclass(frozen=True)
class TopNSpec:
    """What to compute; see :func:`top_n_by_dot`."""

    keys: tuple[str, ...]
    vector: str
    n: int | str
    rank: int
    exclude: str | None = None
    item_col: str = "item_id"
    score_col: str = "score"
    rank_col: str | None = "rank"
    kept_col: str | None = None
    nested: str | None = None
    with_ties: bool = False
    all_pairs: bool = False
    entries: str | None = None


def _output_schema(queries: DataFrame, spec: TopNSpec) -> T.StructType:
    fields = [queries.schema[k] for k in spec.keys]
    item = T.StructField(spec.item_col, T.LongType(), False)
    score = T.StructField(spec.score_col, T.DoubleType(), False)
    if spec.nested:
        element = T.StructType([item, score])
        return T.StructType(fields + [T.StructField(spec.nested, T.ArrayType(element, False), False)])
    extra = [item, score]
    if spec.rank_col and not spec.all_pairs:
        extra.append(T.StructField(spec.rank_col, T.IntegerType(), False))
    if spec.kept_col and not spec.all_pairs:
        extra.append(T.StructField(spec.kept_col, T.IntegerType(), False))
    return T.StructType(fields + extra)


def _batch_result(
    batch: pa.RecordBatch, spec: TopNSpec, schema: T.StructType, rows, ids, scores, ranks=None, kept=None
):
    def keys_at(index: np.ndarray) -> list[pa.Array]:
        idx = pa.array(index, type=pa.int64())
        return [batch.column(batch.schema.get_field_index(k)).take(idx) for k in spec.keys]

    if spec.nested:
        counts = np.bincount(rows, minlength=batch.num_rows)
        present = np.nonzero(counts)[0]
        offsets = np.concatenate([[0], np.cumsum(counts[present])]).astype(np.int32)
        elements = pa.StructArray.from_arrays(
            [pa.array(ids, type=pa.int64()), pa.array(scores, type=pa.float64())],
            names=[spec.item_col, spec.score_col],
        )
        arrays = keys_at(present) + [pa.ListArray.from_arrays(pa.array(offsets), elements)]
    else:
        arrays = keys_at(rows) + [pa.array(ids, type=pa.int64()), pa.array(scores, type=pa.float64())]
        if spec.rank_col and not spec.all_pairs:
            arrays.append(pa.array(ranks, type=pa.int32()))
        if spec.kept_col and not spec.all_pairs:
            arrays.append(pa.array(kept, type=pa.int32()))
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
        [pa.field(f.name, a.type, f.nullable) for f, a in zip(schema.fields, arrays)]
    ))


def _profiles_of(arr: pa.Array, mat: ItemMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Taste profiles from per-row ``(pos, item_id, rating)`` lists.

    For an item listed twice in a row the entry with the largest position
    wins; items missing from ``mat`` are ignored.  Returns the rows with at
    least one known item and their profiles ``sum_i rating_i * v_i``.
    """
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    k = mat.vectors.shape[1]
    values = pc.list_flatten(arr)
    if len(values) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros((0, k))
    row = pc.list_parent_indices(arr).to_numpy(zero_copy_only=False).astype(np.int64)
    pos = values.field("pos").to_numpy(zero_copy_only=False).astype(np.int64)
    item = values.field("item_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False).astype(np.int64)
    rating = values.field("rating").to_numpy(zero_copy_only=False).astype(np.float64)
    order = np.lexsort((pos, item, row))
    row, item, rating = row[order], item[order], rating[order]
    last = np.ones(len(row), dtype=bool)
    last[:-1] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    at = np.searchsorted(mat.ids, item)
    known = last & (at < len(mat.ids))
    known[known] = mat.ids[at[known]] == item[known]
    row, at, rating = row[known], at[known], rating[known]
    if len(row) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros((0, k))
    starts = np.nonzero(np.r_[True, row[1:] != row[:-1]])[0]
    profiles = np.add.reduceat(rating[:, None] * mat.vectors[at], starts, axis=0)
    return row[starts], profiles


def _query_arrays(batch: pa.RecordBatch, spec: TopNSpec, mat: ItemMatrix | None = None):
    if spec.entries:
        rows, qvec = _profiles_of(batch.column(batch.schema.get_field_index(spec.entries)), mat)
    else:
        rows, qvec = vectors_of(batch.column(batch.schema.get_field_index(spec.vector)), spec.rank)
    take = pa.array(rows, type=pa.int64())
    if isinstance(spec.n, int):
        n = np.full(len(rows), spec.n, dtype=np.int64)
    else:
        ncol = batch.column(batch.schema.get_field_index(spec.n)).take(take)
        n = ncol.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    self_ids = None
    if spec.exclude:
        ex = batch.column(batch.schema.get_field_index(spec.exclude)).take(take)
        self_ids = ex.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False).astype(np.int64)
    return rows, qvec, n, self_ids


def _slices(batch: pa.RecordBatch, n: int | str, items: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose results stay within a bounded number of rows, or one query each."""
    if isinstance(n, int):
        wanted = np.full(len(batch), min(n, items))
    else:
        wanted = np.clip(batch.column(batch.schema.get_field_index(n)).fill_null(0).to_numpy(zero_copy_only=False), 0, items)
    cuts = np.flatnonzero(np.diff(np.cumsum(wanted, dtype=np.int64) // _OUTPUT_CELLS)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
        if stop > start:
            yield batch.slice(start, stop - start)


def _score_batch(batch: pa.RecordBatch, mat: ItemMatrix, spec: TopNSpec, schema: T.StructType):
    """Result batches of one query batch against one item matrix."""
    rows, qvec, n, self_ids = _query_arrays(batch, spec, mat)
    if spec.all_pairs:
        for r, ids, sc in _all_for_rows(qvec, mat):
            yield _batch_result(batch, spec, schema, rows[r], ids, sc)
        return
    r, ids, sc, rk, kept = _top_for_rows(qvec, n, mat, self_ids, spec.with_ties)
    yield _batch_result(batch, spec, schema, rows[r], ids, sc, rk, kept)


def _collect_items(items: DataFrame, item_col: str, vector: str, rank: int) -> ItemMatrix:
    table = items.select(F.col(item_col).cast("bigint").alias("i"), F.col(vector).alias("v")).toArrow()
    ids = table.column("i").to_numpy().astype(np.int64)
    rows, mat = vectors_of(table.column("v"), rank)
    return _matrix(ids[rows], mat)


def _matrix(ids: np.ndarray, mat: np.ndarray) -> ItemMatrix:
    order = np.argsort(ids, kind="stable")
    return ItemMatrix(ids[order], mat[order])


@dataclass(frozen=True)
class PreparedItems:
    """A catalogue checked and broadcast once, for reuse across many queries.

    Streaming jobs score every micro-batch against the same catalogue; with
    a prepared catalogue each batch skips the statistics job, the collect and
    the broadcast.
    """

    n_items: int
    rank: int
    matrix: object  # a Broadcast of ItemMatrix


def prepare_items(
    items: DataFrame, item_col: str = "item_id", item_vector: str = "features",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> PreparedItems | None:
    """Check the catalogue size and broadcast it; None when it is too large."""
    n_items, k = _catalogue_stats(items, item_vector)
    if n_items * k * 8 > max_broadcast_bytes:
        return None
    matrix = items.sparkSession.sparkContext.broadcast(_collect_items(items, item_col, item_vector, k))
    return PreparedItems(n_items, k, matrix)


def _catalogue_stats(items: DataFrame, vector: str) -> tuple[int, int]:
    row = items.agg(F.count(F.lit(1)).alias("c"), F.max(F.size(vector)).alias("k")).first()
    return int(row["c"]), int(row["k"] or 0)


def top_n_by_dot(
    queries: DataFrame,
    items: DataFrame,
    *,
    keys: tuple[str, ...] | list[str],
    vector: str = "features",
    n: int | str = 6,
    item_col: str = "item_id",
    item_vector: str = "features",
    exclude: str | None = None,
    out_item: str = "item_id",
    score_col: str = "score",
    rank_col: str | None = "rank",
    kept_col: str | None = None,
    nested: str | None = None,
    with_ties: bool = False,
    rank: int | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    items_per_block: int | None = None,
    prepared: PreparedItems | None = None,
    dealt_out: bool = False,
) -> DataFrame:
    """The ``n`` best items per query row by dot product.

    ``queries`` holds the key columns ``keys`` (passed through), a vector
    column ``vector`` and either a constant ``n`` or the name of an INT
    column with each row's n (rows with n < 1 or a NULL vector give nothing;
    n above the catalogue size gives every item).  ``items`` holds
    ``item_col`` and ``item_vector``.  ``exclude`` names a query column whose
    item is left out of that row's list (similar items).

    Output: the keys, then ``out_item``, ``score``, ``rank`` (1 = best) and,
    with ``kept_col``, the number of rows kept for the query; one row per kept
    item.  With ``nested``, one row per query with an
    ``ARRAY<STRUCT<out_item, score>>`` best first.  Ties go to the lower id;
    with ``with_ties`` every item scoring at least the n-th best is kept and
    rank counts strictly higher scores.  Queries in few partitions are dealt out first;
    say ``dealt_out=True`` when they come out of a join or an aggregate, whose partitions
    Spark chooses as it runs.
    """
    keys = tuple(keys)
    clash = set(keys) & {out_item, score_col, rank_col, kept_col, nested}
    if clash:
        raise ValueError(f"key columns {sorted(clash)} collide with output column names; rename them")
    n_items, k = (prepared.n_items, prepared.rank) if prepared else _catalogue_stats(items, item_vector)
    spec = TopNSpec(
        keys, vector, n, rank or k, exclude, out_item, score_col, rank_col, kept_col, nested, with_ties
    )
    schema = _output_schema(queries, spec)
    if isinstance(n, str):
        queries = queries.where(F.col(n) >= 1)
    elif n < 1:
        return queries.sparkSession.createDataFrame([], schema)
    extra = ([n] if isinstance(n, str) else []) + ([exclude] if exclude else [])
    queries = queries.select(*dict.fromkeys([*keys, vector, *extra]))
    queries = queries if dealt_out else spread(queries)
    if prepared or n_items * spec.rank * 8 <= max_broadcast_bytes:
        return _broadcast_plan(queries, items, spec, schema, item_col, item_vector, prepared)
    blocks = catalogue_blocks(items, item_col, item_vector, max_broadcast_bytes, items_per_block)
    return _block_by_block(queries, blocks, spec, n_items)


def top_n_for_entries(
    queries: DataFrame,
    items: DataFrame,
    *,
    keys: tuple[str, ...] | list[str],
    entries: str = "entries",
    n: int | str = 6,
    item_col: str = "item_id",
    item_vector: str = "features",
    kept_col: str | None = None,
    nested: str | None = None,
    with_ties: bool = False,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    prepared: PreparedItems | None = None,
    **_blocked_sizes,
) -> DataFrame | None:
    """Top n items for rows that carry rated items instead of a vector.

    ``entries`` is an ``ARRAY<STRUCT<pos, item_id, rating>>`` column.  Each
    task builds the rows' taste profiles from the broadcast item matrix
    (last rating of a repeated item wins, unknown items ignored) and scores
    them at once, so the request log is never shuffled.  Rows without a known
    item give nothing.  Returns None when the catalogue is too large to
    broadcast; callers then build profiles with a grouped aggregate and use
    :func:`top_n_by_dot` (``_blocked_sizes`` are that plan's settings).
    """
    keys = tuple(keys)
    n_items, k = (prepared.n_items, prepared.rank) if prepared else _catalogue_stats(items, item_vector)
    if not prepared and n_items * k * 8 > max_broadcast_bytes:
        return None
    spec = TopNSpec(
        keys, entries, n, k, None, "item_id", "score", "rank", kept_col, nested, with_ties, entries=entries
    )
    schema = _output_schema(queries, spec)
    if isinstance(n, str):
        queries = queries.where(F.col(n) >= 1)
    extra = [n] if isinstance(n, str) else []
    queries = queries.select(*dict.fromkeys([*keys, entries, *extra]))
    return _broadcast_plan(spread(queries), items, spec, schema, item_col, item_vector, prepared)


def profiles_from_entries(
    queries: DataFrame,
    items: DataFrame,
    *,
    keys: tuple[str, ...] | list[str],
    entries: str = "entries",
    item_col: str = "item_id",
    item_vector: str = "features",
    out: str = "profile",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    prepared: PreparedItems | None = None,
    **_blocked_sizes,
) -> DataFrame | None:
    """Each row's taste profile ``sum_i rating_i * v_i`` built inside the task.

    Uses the broadcast item matrix, like :func:`top_n_for_entries`, so the
    rows are never shuffled.  Rows without a known item give nothing.
    Returns None when the catalogue is too large to broadcast.
    """
    keys = tuple(keys)
    n_items, k = (prepared.n_items, prepared.rank) if prepared else _catalogue_stats(items, item_vector)
    if not prepared and n_items * k * 8 > max_broadcast_bytes:
        return None
    matrix = prepared.matrix if prepared else queries.sparkSession.sparkContext.broadcast(
        _collect_items(items, item_col, item_vector, k)
    )
    schema = T.StructType(
        [queries.schema[c] for c in keys] + [T.StructField(out, T.ArrayType(T.DoubleType(), False), False)]
    )

    def run(batches):
        mat = matrix.value
        for batch in batches:
            rows, profiles = _profiles_of(batch.column(batch.schema.get_field_index(entries)), mat)
            take = pa.array(rows, type=pa.int64())
            arrays = [batch.column(batch.schema.get_field_index(c)).take(take) for c in keys]
            offsets = pa.array(np.arange(0, (len(rows) + 1) * k, k, dtype=np.int32))
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(profiles.reshape(-1), type=pa.float64())))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
                [pa.field(f.name, a.type, f.nullable) for f, a in zip(schema.fields, arrays)]
            ))

    return queries.select(*dict.fromkeys([*keys, entries])).mapInArrow(run, schema)


def all_pair_scores(
    queries: DataFrame,
    items: DataFrame,
    *,
    keys: tuple[str, ...] | list[str],
    vector: str = "features",
    item_col: str = "item_id",
    item_vector: str = "features",
    out_item: str = "other_item_id",
    score_col: str = "score",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    items_per_block: int | None = None,
) -> DataFrame:
    """Every (query, item) dot product: the output is quadratic by definition.

    Restrict the query side where possible.  Rows are scored block by block
    inside tasks; no joined all-pairs table is built before scoring.
    """
    keys = tuple(keys)
    n_items, k = _catalogue_stats(items, item_vector)
    spec = TopNSpec(keys, vector, 0, k, item_col=out_item, score_col=score_col, rank_col=None, all_pairs=True)
    schema = _output_schema(queries, spec)
    queries = spread(queries.select(*dict.fromkeys([*keys, vector])))
    if n_items * k * 8 <= max_broadcast_bytes:
        return _broadcast_plan(queries, items, spec, schema, item_col, item_vector)
    found = None
    for block in catalogue_blocks(items, item_col, item_vector, max_broadcast_bytes, items_per_block):
        part = queries.mapInArrow(_score_all(block.matrix, spec, schema), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _score_all(matrix, spec: TopNSpec, schema: T.StructType) -> Callable:
    """Task that scores its queries against a broadcast item matrix."""

    def run(batches):
        mat = matrix.value
        for batch in batches:
            for part in [batch] if spec.all_pairs else _slices(batch, spec.n, len(mat.ids)):
                yield from _score_batch(part, mat, spec, schema)

    return run


def _broadcast_plan(queries, items, spec, schema, item_col, item_vector, prepared=None):
    """Score the query side in place against the whole catalogue."""
    matrix = prepared.matrix if prepared else queries.sparkSession.sparkContext.broadcast(
        _collect_items(items, item_col, item_vector, spec.rank)
    )
    return queries.mapInArrow(_score_all(matrix, spec, schema), schema)


def spread(queries: DataFrame) -> DataFrame:
    """Give the query side at least one partition per core.

    Each query row costs a pass over the whole catalogue, so a small query
    table stored in one file must not be scored by a single task.  Large
    inputs already have enough partitions and are left untouched (no shuffle).
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    return queries.repartition(cores) if queries.rdd.getNumPartitions() < cores else queries


# ---------------------------------------------------------------- large catalogues


@dataclass(frozen=True)
class ItemBlock:
    """A part of a catalogue, broadcast, and the length of the longest vector after it (None after the last)."""

    matrix: object  # a Broadcast of ItemMatrix
    reach: float | None


def catalogue_blocks(
    items: DataFrame, item_col: str, item_vector: str, max_bytes: int, items_per_block: int | None = None, extra_bytes: int = 0
) -> Iterator[ItemBlock]:
    """Cut a catalogue into blocks of about ``max_bytes``, the longest vectors first.

    Only one block at a time passes through the driver.  ``extra_bytes`` is what a task holds for each item beside its
    vector.  A catalogue that fits is one block and is not sorted.
    """
    spark = items.sparkSession
    count, rank = _catalogue_stats(items, item_vector)
    blocks = math.ceil(count / (items_per_block or max(1, max_bytes // (8 * rank + extra_bytes + 8))))
    if blocks == 1:
        yield ItemBlock(spark.sparkContext.broadcast(_collect_items(items, item_col, item_vector, rank)), None)
    if blocks <= 1:
        return
    path = new_run_dir(spark, "catalogue_blocks")
    rows = items.select(F.col(item_col).cast("long").alias("i"), F.col(item_vector).alias("v")).where(F.size("v") == rank)
    # Sorted by id as well, so that equal lengths do not share a block whatever their number.
    rows = rows.withColumn("length", vector_length("v")).repartitionByRange(blocks, F.desc("length"), "i")
    rows.withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path)
    stored = spark.read.parquet(path)
    longest = stored.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()  # a row per block
    for row, later in zip(longest, [*longest[1:], None]):
        part = _collect_items(stored.where(F.col("block") == row["block"]), "i", "v", rank)
        yield ItemBlock(spark.sparkContext.broadcast(part), later and later["length"])


def _block_by_block(queries: DataFrame, blocks: Iterator[ItemBlock], spec: TopNSpec, n_items: int) -> DataFrame:
    """Improve every query's list with one block after the other until no later item can enter it.

    The lists so far are stored after each block, so a lost executor costs no
    more than its share of one block.
    """
    spark = queries.sparkSession
    open_queries = queries.withColumn("_found", F.array().cast(_FOUND))
    state = T.StructType([*open_queries.schema.fields, T.StructField("_open", T.BooleanType())])
    done = spark.createDataFrame([], state)
    for block in blocks:
        path = new_run_dir(spark, "top_lists")
        open_queries.mapInArrow(_improve(block, spec, n_items), state).write.parquet(path)
        improved = spark.read.schema(state).parquet(path)
        done = done.unionByName(improved.where("NOT _open"))
        open_queries = improved.where("_open").drop("_open")
        if block.reach is None or open_queries.isEmpty():
            break
    keys, found = [F.col(k) for k in spec.keys], F.col("_found")
    if spec.nested:
        entries = F.transform(found, lambda e: F.struct(e["item"].alias(spec.item_col), e["score"].alias(spec.score_col)))
        return done.where(F.size(found) > 0).select(*keys, entries.alias(spec.nested))
    rows = done.select(*keys, F.size(found).alias("_kept"), F.explode(found).alias("_e"))
    columns = [F.col("_e.item").alias(spec.item_col), F.col("_e.score").alias(spec.score_col)]
    if spec.rank_col:
        columns.append(F.col("_e.rank").alias(spec.rank_col))
    if spec.kept_col:
        columns.append(F.col("_kept").alias(spec.kept_col))
    return rows.select(*keys, *columns)


def _improve(block: ItemBlock, spec: TopNSpec, n_items: int) -> Callable:
    """Task that merges each query's best items of a block into its list and says whether later blocks matter."""

    def run(batches):
        mat = block.matrix.value
        for whole in batches:
            for batch in _slices(whole, spec.n, n_items):
                rows, vectors, n, self_ids = _query_arrays(batch, spec)
                if not len(rows):
                    continue
                batch = batch.take(pa.array(rows))
                held = batch.column(batch.schema.get_field_index("_found"))
                old, own = pc.list_flatten(held), pc.list_parent_indices(held).to_numpy()
                new = _top_for_rows(vectors, n, mat, self_ids, spec.with_ties)
                row = np.r_[own, new[0]].astype(np.int64)
                item, score = (np.r_[old.field(f).to_numpy(), new[k]] for k, f in ((1, "item"), (2, "score")))
                row, item, score, rank = _rank_with_ties(row, item, score)
                if not spec.with_ties:
                    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                keep = rank <= n[row]
                row, item, score, rank = row[keep], item[keep], score[keep], rank[keep]
                kept = np.bincount(row, minlength=len(n))
                ends = np.cumsum(kept)
                waiting = np.zeros(len(n), bool)
                if block.reach is not None:
                    full = kept >= n
                    # With ties every item from the n-th on scores the same, so the last one holds the limit.
                    limit = np.where(full, score[np.maximum(ends - 1, 0)] if len(score) else 0.0, -np.inf)
                    waiting = np.linalg.norm(vectors, axis=1) * block.reach * (1 + _SLACK) >= limit
                entries = pa.StructArray.from_arrays([pa.array(item), pa.array(score), pa.array(rank.astype(np.int32))], names=["item", "score", "rank"])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), entries)
                at = batch.schema.get_field_index("_found")
                columns = [*batch.columns[:at], lists, *batch.columns[at + 1 :], pa.array(waiting)]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_open"])

    return run
