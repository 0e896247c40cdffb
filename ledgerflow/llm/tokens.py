"""Token ids of whole texts, encoded chunk by chunk with a cache.

A tokenizer that splits at white space gives each run of other characters the same ids in every
text, so each distinct run is encoded once and then looked up.  Ids are packed as little-endian
unsigned 32-bit integers, the form in which training data is stored.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"

# Distinct runs kept, and the longest one kept; the cache starts anew when full.
CACHED = 200_000
CACHED_CHARS = 100


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkEncoder:
    """Encodes texts by their runs of characters without white space.

    ``encode_words`` gives the packed ids of many plain words at once, ``encode_chunk`` the ids of any
    other run.
    """

    def __init__(self, encode_chunk: Callable[[str], list[int]], encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_chunk = encode_chunk
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; none for a null or blank one."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = chunks.flatten().dictionary_encode()
        found = self._encode_distinct(encoded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        which = encoded.indices.to_numpy()
        counts = lengths[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(starts[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[at].tobytes()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy())])
        cuts = (ends[bounds] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_distinct(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of distinct chunks.

        Punctuation after a plain word is never encoded with it, so "word", "word," and "word." share
        the word's ids.
        """
        known = self.known
        if len(known) >= CACHED:
            known.clear()
        stems = {chunk: chunk.rstrip(string.punctuation) for chunk in chunks if chunk not in known}
        # A word whose lower case is all letters too is never split before its encoding.
        words = {stem for stem in stems.values() if stem.isalpha() and stem.lower().isalpha()}
        new = [word for word in words if word not in known]
        known.update(zip(new, self.encode_words(new)))
        for chunk, stem in stems.items():
            if stem not in words:
                known[chunk] = pack_ids(self.encode_chunk(chunk))
            elif len(stem) < len(chunk):
                end = chunk[len(stem):]
                if end not in known:
                    known[end] = pack_ids(self.encode_chunk(end))
                known[chunk] = known[stem] + known[end]
        found = list(map(known.__getitem__, chunks))
        for chunk in [chunk for chunk in stems if len(chunk) > CACHED_CHARS]:
            for part in (chunk, stems[chunk], chunk[len(stems[chunk]):]):
                known.pop(part, None)
        return found


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, read once by the caller; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text()
