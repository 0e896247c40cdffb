"""Byte-pair encoding and decoding of whole texts.

A word is encoded with two short arrays: where its parts begin, and the merge rank of each part with
the next.  The smallest rank is found by a scan, the boundary between its two parts is deleted, and
the ranks beside it are looked up anew, until no neighbours can merge.  Words too long for scans use
a heap of the same ranks.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import ChunkEncoder, pack_ids, tokenizer_json
from ledgerflow.llm.words import text_slices
from ledgerflow.sources.tables import table_path

NEVER = 1 << 60
SCANNED = 200  # longest word, in symbols, that is scanned


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for a tokenizer definition with word ends and byte symbols."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = {i: token for token, i in (self.ids | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.symbols = byte_symbols()
        split = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of a piece of text, special tokens in it included."""
        ids = []
        for part in self.specials.split(text) if "<|" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.words.findall(self.normalize(part)):
                ids += self.encode_word(word)
        return ids

    @staticmethod
    def normalize(text: str) -> str:
        """Compose and lower each character on its own, whatever stands around it."""
        # Only a sigma's lower case depends on its neighbours.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of words that consist of letters alone."""
        return [pack_ids(self.encode_word(self.normalize(word))) for word in words]

    def encode_word(self, word: str) -> list[int]:
        # Printable ASCII characters are their own symbols.
        plain = word.isascii() and word.isprintable()
        symbols = word if plain else "".join([self.symbols[b] for b in word.encode()])
        text, n = symbols + self.suffix, len(symbols)
        cuts = [*range(n), len(text)]
        merge = self._scan if n <= SCANNED else self._heap
        cuts = merge(text, cuts)
        return [self.ids[text[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _scan(self, text: str, cuts: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank((text[a:b], text[b:c]), NEVER) for a, b, c in zip(cuts, cuts[1:], cuts[2:])]
        while ranks and (least := min(ranks)) < NEVER:
            at = ranks.index(least)
            del cuts[at + 1], ranks[at]
            start, end = cuts[at], cuts[at + 1]
            merged = text[start:end]
            if at < len(ranks):
                ranks[at] = rank((merged, text[end:cuts[at + 2]]), NEVER)
            if at:
                ranks[at - 1] = rank((text[cuts[at - 1]:start], merged), NEVER)
        return cuts

    def _heap(self, text: str, cuts: list[int]) -> list[int]:
        after = dict(zip(cuts, cuts[1:]))
        before = dict(zip(cuts[1:], cuts))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(a: int | None) -> None:
            b = after.get(a)
            c = after.get(b)
            if c is not None and (r := self.ranks.get((text[a:b], text[b:c]))) is not None:
                heapq.heappush(waiting, (r, a, b, c))

        for a in cuts:
            offer(a)
        while waiting:
            _, a, b, c = heapq.heappop(waiting)
            if after.get(a) == b and after.get(b) == c:
                after[a], before[c] = c, a
                del after[b]
                offer(a)
                offer(before.get(a))
        return [a for a in after] + [cuts[-1]]

    def decode(self, ids: memoryview) -> str:
        """The tokens' names, word ends included, with a space between them."""
        return " ".join([self.names[i] for i in ids])


def shared_codec(definition: Broadcast) -> tuple[BytePairCodec, ChunkEncoder]:
    """The codec of this Python worker and its encoder, kept from task to task beside the broadcast tokenizer."""
    if not hasattr(definition, "codec"):
        codec = BytePairCodec(definition.value)
        definition.codec = codec, ChunkEncoder(codec.encode_chunk, codec.encode_words)
    return definition.codec


def encode_texts(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Replace the text column by ``ids`` (packed 32-bit ids) and ``decoded`` (the text of those ids).

    A null or blank text has no ids and decodes to an empty string.  ``tokenizer_dir`` holds the
    tokenizer's file and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_dir))
    others = [f for f in docs.schema.fields if f.name != text_col]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["ids binary", "decoded string"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, encoder = shared_codec(definition)
        for batch in batches:
            for part in text_slices(batch, text_col):
                ids = encoder.encode(part.column(text_col))
                decoded = [codec.decode(memoryview(x).cast("I")) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    [f.name for f in others] + ["ids", "decoded"])

    return docs.mapInArrow(compute, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return its number of tokens and digests of ids and text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_texts(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
