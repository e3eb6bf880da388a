"""Aligning the tokens that two tokenizers make of the same texts.

Both spell out the same bytes, so a text's tokens of either kind are known by
the byte offsets where they end, and aligning them means merging two sorted
lists of ends.  The merge is cut along its diagonals: a binary search tells how many
ends of either list come before every 64th place of the merged list.  The pieces between the
cuts are equal in work and independent, however long a text is, and are walked side by side.
Each emits the overlaps of its tokens and numbers its own groups; adding up the groups of the pieces
before it joins the groups that a cut runs through.

How many documents link two tokens is counted over the whole corpus.  For that, the
links of many documents are gathered in a chunk, so that a pair of tokens is
looked up once for each chunk and not for each document.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm.stored import stored
from cinerank.llm.tokens import SPELLING, WordEncoder, tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"
# Ends in a piece of the merge.
PIECE_ENDS = 64
# Texts aligned together, and texts whose links are counted together, in bytes.
BATCH_BYTES, CHUNK_BYTES = 1 << 20, 8 << 20
PAIR_BITS = 32

CHUNK_SCHEMA = (
    "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups array<string>, "
    "sizes array<long>, links binary, pairs array<long>, held array<int>"
)
OUT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def piece_tokenizer_path(folder: str | None = None) -> str:
    """The piece tokenizer's file in ``folder`` or, by default, in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


class Vocabulary:
    """The bytes of every token, end to end, and its id in decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        width = len(str(len(tokens)))
        self.digits = np.frombuffer("".join(str(i).rjust(width, "\0") for i in range(len(tokens))).encode(), np.uint8).reshape(-1, width)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of some tokens."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Tokenizers(NamedTuple):
    """Both tokenizers with their vocabularies; neither knows special tokens inside a text."""

    encoder: WordEncoder
    pieces: sentencepiece.SentencePieceProcessor
    a: Vocabulary
    b: Vocabulary


@lru_cache(maxsize=1)
def tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """Load both tokenizers; a Python worker keeps them from task to task."""
    words = Tokenizer.from_file(byte_path)
    words.encode_special_tokens = True
    encoder = WordEncoder(words, " ", WordEncoder(words, ""))
    shown = {chr(SPELLING.get(b, b)): b for b in range(256)}
    entries = [words.id_to_token(i) or "" for i in range(words.get_vocab_size())]
    a = [bytes(shown[c] for c in t) if all(c in shown for c in t) else t.encode() for t in entries]
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    b = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.vocab_size())
    ]
    return Tokenizers(encoder, pieces, Vocabulary(a), Vocabulary(b))


def diagonals(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` come before every ``step``-th place of the merged list; among equals ``a``'s are first."""
    place = np.arange(0, len(a) + len(b), step)
    low, high = np.maximum(0, place - len(b)), np.minimum(place, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(place - middle - 1, 0)]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    return low, place - low


class Merged(NamedTuple):
    """For each place of the merged list: the tokens that are open there, whether they overlap, the group, and whose end it is."""

    a: np.ndarray
    b: np.ndarray
    linked: np.ndarray
    group: np.ndarray
    from_a: np.ndarray


def merge(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> Merged:
    """Merge two ascending lists of token ends that share their last end, all pieces at once."""
    i, j = diagonals(a, b, step)
    total, last = len(a) + len(b), np.iinfo(np.int64).max
    a_ends, b_ends = np.r_[-1, a, last], np.r_[b, last]  # the token before a's i-th ends at a_ends[i]
    found = Merged(*(np.empty((step, len(i)), kind) for kind in (np.int64, np.int64, bool, np.int64, bool)))
    group = np.zeros(len(i), np.int64)
    for t in range(step):
        end = b_ends[j]
        from_a = a_ends[i + 1] <= end
        common = ~from_a & (a_ends[i] == end)  # a's token has just ended at the same place
        for column, values in zip(found, (i, j, ~common, group, from_a)):
            column[t] = values
        group = group + common
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    found.group[:] += np.cumsum(group) - group
    return Merged(*(column.T.ravel()[:total] for column in found))


def describe_groups(merged: Merged, a_ids: np.ndarray, b_ids: np.ndarray, vocabularies: tuple[Vocabulary, Vocabulary]) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;``, and where each token's digits end there in the order of the groups."""
    a_group, b_group = merged.group[merged.from_a], merged.group[~merged.from_a]
    n_a, n_b = np.bincount(a_group), np.bincount(b_group)
    a_place = np.arange(len(a_ids)) + (np.cumsum(n_b) - n_b)[a_group]
    b_place = np.arange(len(b_ids)) + np.cumsum(n_a)[b_group]
    width = max(v.digits.shape[1] for v in vocabularies)
    text = np.zeros((len(a_ids) + len(b_ids), width + 1), np.uint8)
    for vocabulary, ids, place, group, close in zip(vocabularies, (a_ids, b_ids), (a_place, b_place), (a_group, b_group), b"|;"):
        text[place, width - vocabulary.digits.shape[1] : width] = vocabulary.digits[ids]
        text[place, width] = np.where(np.r_[group[1:] != group[:-1], True], close, ord(","))
    used = text != 0
    return text[used].tobytes(), np.cumsum(used.sum(axis=1))


class Aligned(NamedTuple):
    """What is known of some texts once they are aligned: counts for each, and their distinct (text, pair) links with how often."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align_texts(texts: list[str | None], tools: Tokenizers) -> Aligned:
    """Align some texts; null, empty and differently spelled ones have no tokens."""
    plain = [(" " + t).encode() if t else b"" for t in texts]
    coded = [np.frombuffer(tools.encoder.encode(" " + t), "<u4").astype(np.int64) if t else np.zeros(0, np.int64) for t in texts]
    pieces = [np.array(ids, np.int64) for ids in tools.pieces.encode([t or "" for t in texts], num_threads=1)]
    for k, data in enumerate(plain):
        if not data or any(v.spell(ids).tobytes() != data for v, ids in ((tools.a, coded[k]), (tools.b, pieces[k]))):
            coded[k] = pieces[k] = np.zeros(0, np.int64)
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (coded, pieces))
    none = np.zeros(0, np.int64)
    if not n_a.any():
        return Aligned(n_a, n_b, n_a, [b""] * len(texts), none, none, none)
    a_ids, b_ids = np.concatenate(coded), np.concatenate(pieces)
    merged = merge(np.cumsum(tools.a.sizes[a_ids]), np.cumsum(tools.b.sizes[b_ids]))
    # A text's last tokens close a group, so groups never run from one text into the next.
    closed = np.r_[0, merged.group[merged.from_a] + 1][np.cumsum(n_a)]
    n_groups = np.diff(closed, prepend=0)
    described, ends = describe_groups(merged, a_ids, b_ids, (tools.a, tools.b))
    ends = np.r_[0, ends][np.cumsum(n_a + n_b)]
    groups = [described[start : max(start, end - 1)] for start, end in zip([0, *ends], ends)]
    text = np.repeat(np.arange(len(texts)), n_a + n_b - n_groups)
    pair = (a_ids[merged.a[merged.linked]] << PAIR_BITS) + b_ids[merged.b[merged.linked]]
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])])
    return Aligned(n_a, n_b, n_groups, groups, text[first], pair[first], np.diff(np.r_[first, len(text)]))


def _chunk(ids: list[pa.Array], parts: list[Aligned], describe: Callable[[bytes], str]) -> pa.RecordBatch:
    """One row with the counts of many texts, their links as places in a list of distinct pairs, and that list."""
    pairs, place = np.unique(np.concatenate([p.pair for p in parts]), return_inverse=True)
    sizes = np.concatenate([np.bincount(p.text, minlength=len(p.n_a)) for p in parts])
    # Links ascend within a text, so their differences are small and pack well.
    links = np.stack([np.diff(place, prepend=0), np.concatenate([p.times for p in parts])]).astype("<i4")
    packed = zstandard.ZstdCompressor(level=3).compress(links.view(np.uint8).reshape(-1, 4).T.tobytes())
    column = lambda name: np.concatenate([getattr(p, name) for p in parts])
    groups = [describe(g) for p in parts for g in p.groups]
    row = {
        "doc_id": pa.concat_arrays(ids), "n_a": column("n_a"), "n_b": column("n_b"), "n_groups": column("n_groups"),
        "groups": pa.array(groups, pa.string()), "sizes": sizes, "links": None, "pairs": pairs, "held": np.bincount(place, minlength=len(pairs)).astype(np.int32),
    }
    lists = {name: pa.ListArray.from_arrays([0, len(values)], pa.array(values)) for name, values in row.items() if values is not None}
    return pa.RecordBatch.from_pydict({name: lists.get(name, pa.array([packed], pa.binary())) for name in row})


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the corpus-wide counts of each text's links, chunk by chunk."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for k in range(len(batch)):
            doc_id, n_a, n_b, n_groups, groups, sizes, links, places, counts, best = (
                c[k].as_buffer() if pa.types.is_binary(c.type) else c[k].values for c in batch.columns
            )
            links = np.frombuffer(unpacker.decompress(links), np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(2, -1).astype(np.int64)
            at, ends = np.cumsum(links[0]), np.r_[0, np.cumsum(sizes.to_numpy())]
            sums = []
            for values in (best, counts):
                found = np.zeros(len(values), np.int64)
                found[places.to_numpy()] = values.to_numpy()
                sums.append(np.diff(np.r_[0, np.cumsum(links[1] * found[at])][ends]))
            n_links = n_a.to_numpy() + n_b.to_numpy() - n_groups.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [doc_id, n_a, n_b, n_groups, pa.array(n_links), *map(pa.array, sums), groups], names=[f.split()[0] for f in OUT_SCHEMA.split(", ")]
            )


def align(docs: DataFrame, byte_path: str, piece_path: str, describe: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Align the tokens of both tokenizers in every text of ``docs`` (``doc_id``, ``text``).

    Returns a row per row of ``docs``: ``n_a`` and ``n_b`` tokens, ``n_groups`` between common ends, ``n_links``
    between overlapping tokens, ``n_best`` (links that no link of the same first token beats in the number of documents that
    have it), ``count_sum`` (those numbers over all links) and ``groups``: ``describe`` of the text
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts and those that a tokenizer spells differently
    have no tokens.  Rows that share a ``doc_id`` count as documents of their own.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, ids, parts, size = tokenizers(byte_path, piece_path), [], [], 0
        for whole in batches:
            lengths = np.cumsum(pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(lengths // BATCH_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(whole)]):
                batch = whole.slice(start, end - start)
                ids.append(batch.column(0))
                parts.append(align_texts(batch.column(1).to_pylist(), tools))
                size += int(lengths[end - 1] - (lengths[start - 1] if start else 0))
                if size >= CHUNK_BYTES:
                    yield _chunk(ids, parts, describe)
                    ids, parts, size = [], [], 0
        if parts:
            yield _chunk(ids, parts, describe)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, CHUNK_SCHEMA)
    chunks = stored(rows.withColumn("chunk", F.monotonically_increasing_id()), "aligned_texts")
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "own"))
    pairs = pairs.select("chunk", "place", F.shiftright("own.pairs", PAIR_BITS).cast("int").alias("a"), F.sum("own.held").over(Window.partitionBy("own.pairs")).alias("count"))
    pairs = stored(pairs, "aligned_pairs")
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))  # at most a row per entry of a vocabulary
    known = pairs.join(F.broadcast(highest), "a").groupBy("chunk").agg(
        F.collect_list(F.struct("place", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))).alias("known")
    )
    own = chunks.drop("pairs", "held").join(known, "chunk", "left")
    fields = [F.coalesce(F.col(f"known.{name}"), F.array().cast(f"array<{kind}>")).alias(name) for name, kind in (("place", "int"), ("count", "long"), ("best", "int"))]
    return own.select("doc_id", "n_a", "n_b", "n_groups", "groups", "sizes", "links", *fields).mapInArrow(_looked_up, OUT_SCHEMA)
