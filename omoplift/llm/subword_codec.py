"""SentencePiece encoding and decoding through a table of distinct marked words.

In the vocabularies this codec accepts, a piece may start with white-space markers but never holds one after
another character. No merge can then cross from the end of a word to the marker of the next, so a text splits
into marked words (a run of markers and the characters up to the next marker) that are segmented independently.
Each distinct marked word is segmented once by the sentencepiece library and its ids are joined back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from omoplift.llm.tables import prepare

MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Bytes of marked words and ids that a task takes in before it lets go of those not met since as many bytes ago. It
# bounds memory; results don't depend on it.
TABLE_BYTES = 48 << 20
# Bytes of texts that are split into words at once. Their words and ids take many times as much.
PART_BYTES = 1 << 20
# What Python needs for a table entry besides its characters and ids.
_ENTRY_BYTES = 150


def read_model(path: str | None = None) -> bytes:
    """The serialised model; by default the 32k piece model in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    with open(path, "rb") as file:
        return file.read()


def require_separable(model: bytes) -> None:
    """Raise unless marked words can be segmented on their own under this model."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(sp.id_to_piece, range(sp.get_piece_size())) if re.search(f"[^{MARKER}]{MARKER}", p)]
    if crossing or sp.encode("a  b ") == sp.encode("a b") or sp.encode("a") == sp.encode("a", add_bos=True):
        raise ValueError(f"pieces cross white-space markers or white space is folded: {crossing[:3]}")


def _separate(texts: pa.Array) -> pa.Array:
    """Texts in which each space separates two marked words, which stand without their first marker.

    The other markers of a word, and those the text starts with, are written out.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
    texts = pc.replace_substring(pc.replace_substring(texts, "  ", f" {MARKER}"), f"{MARKER} ", MARKER * 2)
    return pc.replace_substring_regex(texts, "^ ", MARKER)


class MarkedWordTable:
    """Ids of distinct marked words, kept as 32-bit little-endian bytes.

    The table has two generations: words met lately, and those met in the generation before, which move up when they
    are met again.
    """

    def __init__(self, model: bytes, size: int = TABLE_BYTES):
        self.sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size, self.used = size, 0
        self.alone = np.array([self.sp.piece_to_id(MARKER)], dtype="<i4").tobytes()
        self.ids: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> list[bytes]:
        """Ids of words that the table lacks; the library puts the missing marker before each."""
        ids = self.sp.encode(words, num_threads=1)
        data = np.fromiter(chain.from_iterable(ids), dtype="<i4").tobytes()
        ends = list(accumulate(map(len, ids)))
        return [data[4 * a:4 * b] if word else self.alone for word, a, b in zip(words, [0, *ends[:-1]], ends, strict=True)]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each of the given distinct words."""
        if self.used > self.size:
            self.earlier, self.ids, self.used = self.ids, {}, 0
        ids = list(map(self.ids.get, words))
        missing = [at for at, found in enumerate(ids) if found is None]
        for at in missing:
            ids[at] = self.earlier.get(words[at])
        new = [at for at in missing if ids[at] is None]
        if new:
            for at, found in zip(new, self._segment([words[at] for at in new]), strict=True):
                ids[at] = found
        for at in missing:
            self.ids[words[at]] = ids[at]
            self.used += len(words[at]) + _ENTRY_BYTES
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null or empty text has none."""
        words = pc.split_pattern(_separate(texts), " ")
        firsts = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        ids = self.look_up(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        place = coded.indices.to_numpy()
        counts = sizes[place]
        # An empty text splits into one word without characters, which is no marker here.
        counts[firsts[:-1][pc.equal(pc.fill_null(texts, ""), "").to_numpy(zero_copy_only=False)]] = 0
        ends = np.concatenate(([0], np.cumsum(counts)))
        starts = (np.cumsum(sizes) - sizes)[place]
        out = np.frombuffer(b"".join(ids), dtype="<i4")[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[firsts], type=pa.int32()), pa.array(out, type=pa.int32()))


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about PART_BYTES, or of one text where that is longer; one empty slice for none."""
    rows = max(1, len(texts) * PART_BYTES // max(1, texts.nbytes))
    for start in range(0, max(1, len(texts)), rows):
        yield texts.slice(start, rows)


def _lists(ids: pa.ListArray) -> Iterator[list[list[int]]]:
    """The rows as Python lists, some at a time; null rows are empty."""
    for start in range(0, len(ids), 1000):
        rows = pc.fill_null(ids.slice(start, 1000), [])
        ends = (rows.offsets.to_numpy() - rows.offsets[0].as_py()).tolist()
        values = rows.flatten().to_numpy()
        yield [values[a:b].tolist() for a, b in pairwise(ends)]


def _texts(sp: sentencepiece.SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    """The library's text for each row of ids."""
    return pa.concat_arrays([pa.array([], type=pa.string()), *(pa.array(sp.decode(rows, num_threads=1), type=pa.string())
                                                               for rows in _lists(ids))])


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids",
           decoded_col: str | None = None) -> DataFrame:
    """Add `ids_col`: the library's ids of each whole text, without begin or end ids.

    A null or empty text has no ids. A column already named `ids_col` is replaced. With `decoded_col`, also add the text
    that `decode` gives for the ids. Both then come from one Python process for each task, which needs much less memory
    than one process for either.
    """
    prepare(docs.sparkSession)
    require_separable(model)
    ids_type = ArrayType(IntegerType())

    @F.arrow_udf(StructType().add("ids", ids_type).add("text", StringType()) if decoded_col else ids_type)
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = MarkedWordTable(model)
        for batch in batches:
            done = []
            for part in _parts(batch):
                ids = table.encode(part)
                done.append(pa.StructArray.from_arrays([ids, _texts(table.sp, ids)], ["ids", "text"]) if decoded_col else ids)
            yield pa.concat_arrays(done)
        # The process goes on to serve other tasks, which need the memory.
        pa.default_memory_pool().release_unused()

    if not decoded_col:
        return docs.withColumn(ids_col, coded(F.col(text_col).cast("string")))
    both = docs.withColumn("__coded", coded(F.col(text_col).cast("string")))
    return both.withColumns({ids_col: F.col("__coded.ids"), decoded_col: F.col("__coded.text")}).drop("__coded")


def decode(docs: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add `text_col`: the library's text for the ids; empty for null or no ids."""

    @F.arrow_udf(StringType())
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield _texts(sp, batch)

    return docs.withColumn(text_col, to_text(F.col(ids_col)))
