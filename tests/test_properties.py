"""Property tests against brute-force versions written in plain Python."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.functions.parsing import parse_finite_double, parse_int32
from cinerank.operators.scoring import ItemMatrix, _profiles_of, _top_for_rows, select_top


def brute_top(row: np.ndarray, k: int) -> list[tuple[int, float]]:
    ranked = sorted(range(len(row)), key=lambda j: (-row[j], j))
    return [(j, row[j]) for j in ranked[:k]]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 6),
    st.integers(1, 40),
    st.integers(0, 45),
    st.integers(0, 2**31 - 1),
)
def test_select_top_matches_sorting(m, p, k, seed):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-3, 4, size=(m, p)).astype(float)  # few values, many ties
    cols, top = select_top(scores, k)
    for i in range(m):
        assert list(zip(cols[i].tolist(), top[i].tolist())) == brute_top(scores[i], min(k, p))


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 4), st.integers(1024, 3000), st.integers(0, 70), st.integers(0, 2**31 - 1), st.integers(1, 6))
def test_select_top_on_wide_blocks_matches_sorting(m, p, k, seed, spread):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-spread, spread + 1, size=(m, p)).astype(float)  # heavy ties
    cols, top = select_top(scores, k)
    for i in range(m):
        assert list(zip(cols[i].tolist(), top[i].tolist())) == brute_top(scores[i], min(k, p))


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 5), st.integers(2, 30), st.integers(0, 2**31 - 1), st.booleans())
def test_ties_keep_everything_at_the_cut(m, p, seed, exclude):
    rng = np.random.default_rng(seed)
    ids = np.sort(rng.choice(1000, size=p, replace=False)).astype(np.int64)
    mat = ItemMatrix(ids, rng.integers(-2, 3, size=(p, 2)).astype(float))
    q = rng.integers(-2, 3, size=(m, 2)).astype(float)
    n = rng.integers(0, p + 3, size=m)
    self_ids = rng.choice(ids, size=m) if exclude else None
    rows, items, scores, ranks, kept = _top_for_rows(q, n, mat, self_ids, with_ties=True)
    for i in range(m):
        full = q[i] @ mat.vectors.T
        others = [(int(ids[j]), full[j]) for j in range(p) if self_ids is None or ids[j] != self_ids[i]]
        nn = min(int(n[i]), len(others))
        expected = set()
        if nn > 0:
            cut = sorted((s for _, s in others), reverse=True)[nn - 1]
            expected = {(it, s, 1 + sum(1 for _, t in others if t > s)) for it, s in others if s >= cut}
        got = {(int(a), b, int(c)) for r, a, b, c in zip(rows, items, scores, ranks) if r == i}
        assert got == expected


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 10)), max_size=8), min_size=1, max_size=6))
def test_profiles_use_the_last_rating_and_skip_unknown(requests):
    import pyarrow as pa

    ids = np.array([1, 3, 4, 8, 9], dtype=np.int64)
    vectors = np.arange(10, dtype=float).reshape(5, 2)
    mat = ItemMatrix(ids, vectors)
    arr = pa.array(
        [[{"pos": p + 1, "item_id": it, "rating": float(r)} for p, (it, r) in enumerate(req)] for req in requests],
        type=pa.list_(pa.struct([("pos", pa.int32()), ("item_id", pa.int64()), ("rating", pa.float64())])),
    )
    rows, profiles = _profiles_of(arr, mat)
    expected = {}
    for i, req in enumerate(requests):
        last = {}
        for it, r in req:
            last[it] = r
        known = {it: r for it, r in last.items() if it in set(ids.tolist())}
        if known:
            expected[i] = sum(r * vectors[list(ids).index(it)] for it, r in known.items())
    assert sorted(rows.tolist()) == sorted(expected)
    for r, prof in zip(rows, profiles):
        assert np.array_equal(prof, expected[r])


def python_int32(text):
    t = re.sub(r"^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$", "", text)
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def python_double(text):
    t = re.sub(r"^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$", "", text)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, flags=re.ASCII):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


FIELD = st.one_of(
    st.text(alphabet=" \t+-.eE0123456789١２x", max_size=12),
    st.integers(-(2**33), 2**33).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(FIELD, min_size=50, max_size=200))
def test_parsers_match_python(spark, fields):
    df = spark.createDataFrame([(f,) for f in fields], "s string")
    got = df.select("s", parse_int32(F.col("s")).alias("i"), parse_finite_double(F.col("s")).alias("d")).collect()
    for row in got:
        assert row.i == python_int32(row.s), row.s
        assert row.d == python_double(row.s), row.s
