"""Token ids in ORC files: packed integers, row indexes and Bloom filters on document ids."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.words import stored

SCHEMA = "doc_id long, ids array<int>"
PIECES_REMEMBERED = 1_000_000
TEXT_BYTES_AT_ONCE = 4 << 20
# What the pre-tokenizer keeps as one piece: letters, digits or punctuation, after a space or not.
SINGLE = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-/:-@\[-`{-~]+)")
SPACE, LINE_BREAK, APOSTROPHE = b" \n'"
# White space beyond ASCII, as the number that its UTF-8 bytes form.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (
    0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000)]


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the rest for characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {byte: 256 + i for i, byte in enumerate(others)}


def _byte_kinds() -> np.ndarray:
    """1 for each ASCII letter, 2 for digits, 3 for punctuation, 0 for all other bytes."""
    return np.array([0 if not 32 < b < 127 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
                     for b in range(256)], np.uint8)


KINDS = _byte_kinds()


def piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 texts, laid end to end, where the pre-tokenizer surely starts a new piece.

    It does so at the last white space before a word, after a line break before a
    word, and where ASCII letters, digits and punctuation meet. An apostrophe may
    belong to the letters after it (``'ll``).
    """
    marks = np.zeros(len(data) + 1, bool)
    follows = np.append(data[1:], np.zeros(4, np.uint8))
    follows[ends - 1] = 0
    at = np.flatnonzero(((data == SPACE) | (data == LINE_BREAK)) & (follows[:len(data)] > SPACE))
    character = follows[at].astype(np.uint32) << 16 | follows[at + 1].astype(np.uint32) << 8 | follows[at + 2]
    at = at[~(np.isin(character, WIDE_SPACES) | np.isin(character >> 8, WIDE_SPACES))]
    marks[at] = True
    marks[at[data[at] == LINE_BREAK] + 1] = True
    kinds = KINDS[data]
    before, after = kinds[:-1], kinds[1:]
    marks[1:-1] |= (before != after) & (before > 0) & (after > 0) & (data[:-1] != APOSTROPHE)
    return marks[:-1]


class CachedEncoder:
    """Byte-level BPE that encodes each distinct piece of many texts once and remembers it.

    Texts are cut only where the pre-tokenizer cuts them too. Texts that hold a
    special token are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.characters = self.tokenizer.model, _byte_characters()
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _piece(self, piece: str) -> list[int]:
        if not SINGLE.fullmatch(piece) or any(token in piece for token in self.special):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if piece.isascii():
            characters = piece.replace(" ", "\u0120")
        else:
            characters = piece.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.model.tokenize(characters)]

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """The ids of each text, then ``end_id``."""
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = piece_starts(data, bounds[1:]) if len(data) else np.zeros(0, bool)
        for token in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                starts[bounds[i]:bounds[i + 1]] = False
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))

        # The remembered pieces come first in the dictionary, then the new ones.
        coded, n_known = pa.concat_arrays([self.pieces, pieces]).dictionary_encode(), len(self.pieces)
        new = map(self._piece, coded.dictionary[n_known:].to_pylist())
        known = pa.concat_arrays([self.ids, pa.array(new, pa.list_(pa.int32()))])
        self.pieces, self.ids = coded.dictionary[:PIECES_REMEMBERED], known[:PIECES_REMEMBERED]

        lists = known.take(coded.indices[n_known:])
        ends = lists.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        ids = np.insert(lists.values.to_numpy(), ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(ids))


@cache
def encoder(tokenizer_file: str) -> CachedEncoder:
    """One encoder for each worker process, kept between its tasks."""
    return CachedEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", *, end_id: int = 0,
                      stripe_bytes: int = 64 << 20) -> None:
    """Encode every text and write ``doc_id, ids`` as ORC files in ascending order of ids.

    ``end_id`` ends each document; a null text is that id alone. Files cover
    consecutive ranges of document ids, so minima and maxima in the stripes'
    row indexes, and Bloom filters, let readers skip what they do not need.
    Texts are sorted before they are encoded, as they are smaller than ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(tokenizer_file)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            parts = np.cumsum(pc.binary_length(texts)) // TEXT_BYTES_AT_ONCE
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]):
                ids = of.encode(texts[start:stop].cast(pa.string()), end_id)
                encoded = pa.RecordBatch.from_arrays([batch.column(0)[start:stop], ids], ["doc_id", "ids"])
                yield from (encoded.slice(at, 500) for at in range(0, len(ids), 500))

    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA)
     .write.option("compression", "zstd").option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000")
     .option("orc.stripe.size", str(stripe_bytes)).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Read token files, all or only those documents; the filter skips stripes by their indexes."""
    df = spark.read.schema(SCHEMA).orc(path)
    return df if doc_ids is None else df.where(F.col("doc_id").isin([int(i) for i in doc_ids]))


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it. Each file's ids are
    summed first, then the documents within each file, so no task sees more
    than one file. Documents without an id come first.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
    rows = stored(rows.mapInArrow(digest, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-digest")
    earlier = Window.orderBy(F.col("low").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("low")).select(
        F.col("file").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(files, F.col("file") == F.col("of"))
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
