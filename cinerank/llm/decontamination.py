"""Finding test passages in a training corpus through a positional inverted index.

The index is cut by document: each segment holds the postings (term to word
positions) of some whole documents, so building and searching it never
shuffles the corpus, and a term found in every document is spread over all
segments.  A search takes the test items in blocks of bounded size and, within
each segment, intersects the position lists of a phrase from its rarest term on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.stored import stored
from cinerank.llm.text import folded_words

WINDOW_WORDS = 13
# Words per index segment and per block of test items; both bound a task's memory.
SEGMENT_WORDS = 1_000_000
BLOCK_WORDS = 500_000
# Documents per segment: a document's place in it has 20 bits.
SEGMENT_DOCS = 1_000_000
# Segments that are written and read at once.  Parquet looks at the size of a row group only after a hundred rows,
# which would be some hundred million words.
SEGMENTS_PER_GROUP = 4
# A document is contaminated when test passages cover at least a twentieth of its words.
CONTAMINATED_PART = 20

SEGMENT = "segment long, doc_ids array<long>, lengths array<int>, terms array<binary>, counts array<int>, gaps array<int>"
MATCH = "row long, item_id long, start int, stop int"


def _segment(number: int, doc_ids: list, codes: list[np.ndarray], terms: list[bytes], schema: pa.Schema) -> pa.RecordBatch:
    text = np.concatenate(codes)
    order = np.argsort(text, kind="stable").astype(np.int32)
    counts = np.bincount(text, minlength=len(terms)).astype(np.int32)
    gaps = np.diff(order, prepend=np.int32(0))
    first = np.cumsum(counts) - counts
    gaps[first] = order[first]
    row = [number, doc_ids, np.array([len(c) for c in codes], np.int32), terms, counts, gaps]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
        ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int32())), ("gaps", pa.list_(pa.int32())),
    ])
    number, doc_ids, codes, total = TaskContext.get().partitionId() << 32, [], [], 0
    terms: defaultdict[bytes, int] = defaultdict()
    terms.default_factory = terms.__len__
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            found = folded_words(text.as_py())
            doc_ids.append(doc_id.as_py())
            codes.append(np.fromiter(map(terms.__getitem__, found), np.int32, len(found)))
            total += len(found)
            if total >= SEGMENT_WORDS or len(doc_ids) >= SEGMENT_DOCS:
                yield _segment(number, doc_ids, codes, list(terms), schema)
                number, doc_ids, codes, total = number + 1, [], [], 0
                terms.clear()
    if doc_ids:
        yield _segment(number, doc_ids, codes, list(terms), schema)


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of every word of ``docs`` (``doc_id``, ``text``) and return the stored index.

    One row is one segment: its documents with their word counts, its terms
    with their counts, and per term the gaps between its ascending positions.
    It can serve any number of later searches.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(_build, SEGMENT), "phrase_index", **{"parquet.block.row.count.limit": SEGMENTS_PER_GROUP})


def indexed_documents(index: DataFrame) -> DataFrame:
    """The documents of an index: ``row`` (unique), ``doc_id``, ``n_words``."""
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("i", "d"))
    return docs.select(
        _row(F.col("segment"), F.col("i")).alias("row"), F.col("d.doc_ids").alias("doc_id"),
        F.col("d.lengths").cast("long").alias("n_words"),
    )


def _row(segment, i):
    """One number for a document of a segment: task, segment of the task, place in the segment."""
    return F.shiftleft(F.shiftright(segment, 32), 40) + F.shiftleft(segment.bitwiseAND(0xFFFFFFFF), 20) + i


class _Phrases:
    """A block of test phrases: distinct windows as rows of term numbers, with the items that hold each."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        terms: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = defaultdict(set)
        for item_id, text in items:
            codes = [terms.setdefault(w, len(terms)) for w in text]
            for i in range(max(1, len(codes) - window + 1)):
                found[tuple(codes[i : i + window])].add(item_id)
        self.terms = pa.array(list(terms), pa.binary())
        self.lengths = np.array([len(w) for w in found], np.int32)
        self.windows = np.array([w + (len(terms),) * (window - len(w)) for w in found], np.int32)
        self.items = list(found.values())


def _near(positions: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Which wanted positions have one of ``positions`` at most ``slop`` words away."""
    at = np.searchsorted(positions, wanted - slop)
    return (at < len(positions)) & (positions[np.minimum(at, len(positions) - 1)] <= wanted + slop)


def _search_segment(row: dict, phrases: _Phrases, slop: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, item_id, start, stop) for each maximal run of covered words of a document and item."""
    counts, gaps = row["counts"].values.to_numpy(), row["gaps"].values.to_numpy()
    ends, lengths = np.cumsum(counts, dtype=np.int64), row["lengths"].values.to_numpy()
    doc_ends = np.cumsum(lengths, dtype=np.int64)
    term = pc.index_in(phrases.terms, row["terms"].values).fill_null(-1).to_numpy()
    rarity = np.append(np.where(term < 0, 0, counts[term] if len(counts) else 0), np.iinfo(np.int32).max)
    here = rarity[phrases.windows]
    lists: dict[int, np.ndarray] = {}

    def positions(t: int) -> np.ndarray:
        if t not in lists:
            end = ends[term[t]]
            lists[t] = np.cumsum(gaps[end - rarity[t] : end], dtype=np.int64)
        return lists[t]

    spans: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for w in np.flatnonzero(here.min(axis=1) > 0):
        length, window = int(phrases.lengths[w]), phrases.windows[w]
        order = np.argsort(here[w], kind="stable")[:length]
        starts = positions(window[order[0]]) - order[0]
        for i in order[1:]:
            if not len(starts):
                break
            starts = starts[_near(positions(window[i]), starts + i, slop)]
        starts = starts[starts >= 0]
        docs = np.searchsorted(doc_ends, starts, side="right")
        inside = docs < len(doc_ends)
        starts, docs = starts[inside], docs[inside]
        inside = starts + length <= doc_ends[docs]
        for start, doc in zip(starts[inside].tolist(), docs[inside].tolist()):
            for item in phrases.items[w]:
                spans[doc, item].append((start, start + length))
    segment = row["segment"].as_py()
    base = (segment >> 32 << 40) + ((segment & 0xFFFFFFFF) << 20)
    for (doc, item), found in spans.items():
        begin, (start, stop) = int(doc_ends[doc] - lengths[doc]), min(found)
        for a, b in sorted(found):
            if a > stop:
                yield base + doc, item, start - begin, stop - begin
                start = a
            stop = max(stop, b)
        yield base + doc, item, start - begin, stop - begin


def search(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where the documents of an index repeat the items (``item_id``, ``text``).

    An item is searched as all its runs of ``window`` consecutive words, or
    whole if it has fewer; an item without words matches nothing.  With
    ``slop`` 0 a match is exact.  Otherwise it is a proximity match: every word
    of the run lies at most ``slop`` words from its place.  Returns one row for
    each maximal run of covered words: ``row`` (see :func:`indexed_documents`),
    ``item_id``, ``start`` and ``stop`` in words of the document.

    Items are broadcast in blocks of ``BLOCK_WORDS`` words, one search each.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], MATCH)
    schema = pa.schema([("row", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])

    def matches(block: list) -> DataFrame:
        phrases = spark.sparkContext.broadcast(_Phrases(block, window))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    rows = list(_search_segment({n: batch.column(n)[i] for n in batch.schema.names}, phrases.value, slop))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema
                    )

        return index.mapInArrow(run, MATCH)

    block, size = [], 0
    for item in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        if text := folded_words(item.text):
            block.append((item.item_id, text))
            size += len(text)
        if size >= BLOCK_WORDS:
            found, block, size = found.unionByName(matches(block)), [], 0
    return found.unionByName(matches(block)) if block else found


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document repeats test items word for word.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a repeated run of 13 item words), ``item_ids`` (the items
    repeated, ascending) and ``contaminated``.  Null and empty texts have no words and are
    clean.  A null ``item_id`` counts towards ``n_hit`` but is not listed.
    """
    index = build_index(docs)
    rows = indexed_documents(index).unionByName(search(index, items), allowMissingColumns=True)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["stop"]))).alias("n"),
            F.greatest(a["stop"], s["stop"]).alias("stop"),
        ),
    )["n"]
    span = F.when(F.col("stop").isNotNull(), F.struct("start", "stop"))
    return (
        rows.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
             F.collect_set("item_id").alias("items"), F.collect_list(span).alias("spans"))
        .select("doc_id", "n_words", covered.cast("long").alias("n_hit"), F.array_sort("items").alias("item_ids"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words")))
    )
