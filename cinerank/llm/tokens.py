"""Token ids of whole documents, stored as Parquet lists for selective reads."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.settings import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Words whose ids a task remembers.
REMEMBERED = 600_000
# Marks that may end a word; an apostrophe can open a contraction.
MARKS = string.punctuation.replace("'", "")
# Byte-level vocabularies spell a byte as its Latin-1 character if that is visible, else as the next one from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
SPELLING = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}
_SPELLED = "".join(chr(SPELLING.get(byte, byte)) for byte in range(256))
# Small row groups and pages let a reader fetch the ids of a few documents.
ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's file in ``folder`` or, by default, in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder(dict):
    """Encodes texts word by word and remembers the words' ids as little-endian bytes.

    A byte-level tokenizer never joins what stands before a space with the
    space, unless that is preceded by another space.  So the ids of a text
    without double spaces are those of its words, each with the space before it.
    Letters are never joined with the marks after them either, nor a lone line
    break with its neighbours.  A word of letters alone needs no further splitting, so
    it goes straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, opening: WordEncoder | None = None):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.opening = self if opening is None else opening

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, word: str) -> bytes:
        spelled = (self.before + word).encode().decode("latin-1").translate(_SPELLED)
        ids = [t.id for t in self.model.tokenize(spelled)]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self._encode_letters(word)
        else:
            line, end, rest = word.partition("\n")
            if rest[:1].isalnum() and (line[-1:].isalnum() or line[-1:] in MARKS) and line:
                return self[line] + self.opening[end] + self.opening[rest]
            letters = word.rstrip(MARKS)
            ids = self[letters] + self.opening[word[len(letters) :]] if letters.isalpha() else self._encode(self.before + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; a null text has none."""
        if not text or "  " in text or "<|" in text:
            return self._encode(text or "")
        first, *rest = text.split(" ")
        return self.opening[first] + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer's file; a Python worker keeps it, with its words, from task to task."""
    tokenizer = Tokenizer.from_file(path)
    return WordEncoder(tokenizer, " ", WordEncoder(tokenizer, ""))


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> str:
    """Encode every document and write its ids in ascending ``doc_id`` order; returns the folder.

    Each row holds ``part`` (the files' order), ``doc_id``, ``start`` (ids before it in the part),
    ``n_tokens`` and ``tokens``, which end with ``end_id``.  A null text is encoded as empty.  Ids are
    dictionary-encoded, ``doc_id`` and ``start`` as deltas, and page indexes
    let a reader skip to the documents it wants.
    """
    names = ["part", "doc_id", "start", "n_tokens", "tokens"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for i in range(0, len(whole), 1000):
                batch = whole.slice(i, 1000)
                ids = [np.frombuffer(encoder.encode(t.as_py()) + end, np.int32) for t in batch.column(1)]
                sizes = np.array([len(x) for x in ids])
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), batch.column(0), pa.array(start + ends - sizes), pa.array(sizes), lists],
                    names=names,
                )
                start += int(ends[-1])

    path = new_run_dir(docs.sparkSession, "tokens")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = rows.mapInArrow(encode, "part int, doc_id long, start long, n_tokens long, tokens array<int>")
    coded.write.options(**{
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#start": "false",
        "parquet.block.size": str(ROW_GROUP_BYTES),
        "parquet.page.size": str(PAGE_BYTES),
    }).parquet(path)
    return path


def read_tokens(spark, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    Columns that are not selected are not read, and filters on ``doc_id`` skip pages.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file, so the running sum is short however large the corpus.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens"
    )
