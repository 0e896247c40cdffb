"""Harmonic packing of tokenized documents into training sequences.

A piece longer than ``1/(k+1)`` and at most ``1/k`` of the capacity belongs to class ``k``, and each
sequence of class ``k`` holds exactly ``k`` such pieces.  Every task packs its own documents, one open
sequence for each class, without looking at other tasks.

Documents are cut so that little of a sequence stays free: first into whole sequences, then, where
``k`` copies of the rest would leave a gap, at the size that fills a sequence of the next class.  What
a task's open sequences hold at its end is joined and cut at the capacity; the last part is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, pre_tokenizers

from ledgerflow.llm.tokens import ChunkEncoder, tokenizer_json
from ledgerflow.llm.words import text_slices
from ledgerflow.sources.tables import table_path

CAPACITY = 4096
END_ID = 2
WIDTH = 4  # bytes of an id

# A gap of this share of a sequence is accepted instead of another cut.
ACCEPTED_GAP = 1 / 64


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encode many words of letters at once; the ids of each end with one that stands at a word's end.

    Such words need no search for boundaries inside them, so they are lowered here together and go
    through a copy of the tokenizer that only splits at spaces.
    """
    plain = Tokenizer.from_str(tokenizer.to_str())
    plain.normalizer = None
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def encode(words: list[str]) -> list[bytes]:
        # Each character is lowered on its own; only a sigma's lower case depends on its neighbours.
        lines = [unicodedata.normalize("NFC", " ".join(words[i:i + 500])).replace("Σ", "σ").lower()
                 for i in range(0, len(words), 500)]
        found = plain.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in found for i in line.ids], "<u4")
        ends = ((np.flatnonzero(last[ids]) + 1) * WIDTH).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    return encode


def shared_encoder(definition: Broadcast) -> ChunkEncoder:
    """The encoder of this Python worker, kept from task to task beside the broadcast tokenizer."""
    if not hasattr(definition, "encoder"):
        tokenizer = Tokenizer.from_str(definition.value)
        definition.encoder = ChunkEncoder(lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids,
                                          word_encoder(tokenizer))
    return definition.encoder


class Piece(NamedTuple):
    doc: object  # id of the document
    start: int  # the document's tokens before this piece
    ids: bytes
    doc_tokens: int

    def split(self, length: int) -> tuple[Piece, Piece]:
        cut = length * WIDTH
        return self._replace(ids=self.ids[:cut]), self._replace(start=self.start + length, ids=self.ids[cut:])

    @property
    def length(self) -> int:
        return len(self.ids) // WIDTH


def cut(piece: Piece, capacity: int) -> Iterator[tuple[int, Piece]]:
    """Cut a document into pieces that fill sequences of their class well; yields class and piece."""
    while piece.length > capacity:
        part, piece = piece.split(capacity)
        yield 1, part
    while True:
        k = capacity // piece.length
        if capacity - k * piece.length <= capacity * ACCEPTED_GAP:
            yield k, piece
            return
        part, piece = piece.split(capacity // (k + 1))
        yield k + 1, part


def fill(pieces: Iterator[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Pack documents into sequences, each returned as its pieces in order."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for document in pieces:
        for k, piece in cut(document, capacity):
            waiting[k].append(piece)
            if len(waiting[k]) == k:
                yield waiting.pop(k)
    rest = [piece for k in sorted(waiting) for piece in waiting[k]]
    left = sum(piece.length for piece in rest)
    while left:
        free = size = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        sequence = []
        while free:
            piece = rest.pop()
            if piece.length > free:
                piece, later = piece.split(free)
                rest.append(later)
            sequence.append(piece)
            free -= piece.length
        yield sequence
        left -= size


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's tokens are those of its text and one end; each lies in exactly one piece.  Null and
    empty texts have the end alone.  ``ids`` holds packed 32-bit ids.  Sequence ids are unique but
    not consecutive.  Rows with equal or null ids are packed as documents of their own.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_dir))
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType
    end = END_ID.to_bytes(WIDTH, "little")
    types = [to_arrow_type(kind), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)

        def documents() -> Iterator[Piece]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    found = encoder.encode(part.column("text"))
                    for doc, ids in zip(part.column("doc").to_pylist(), found):
                        ids += end
                        yield Piece(doc, 0, ids, len(ids) // WIDTH)

        def packed(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*done), types)], names)

        sequence_id, done, size = TaskContext.get().partitionId() << 40, [], 0
        for sequence in fill(documents(), capacity):
            offset = 0
            for piece in sequence:
                done.append((piece.doc, piece.start, piece.length, piece.ids, piece.doc_tokens, sequence_id, offset))
                offset += piece.length
            sequence_id += 1
            size += offset
            if size > 1_000_000:
                yield packed(done)
                done, size = [], 0
        if done:
            yield packed(done)

    return rows.mapInArrow(compute, f"`{id_col}` {kind.simpleString()}, start bigint, length bigint, ids binary, "
                                    "doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document; each piece comes with a checksum of its ids instead of the ids."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
