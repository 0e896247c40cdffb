"""A word n-gram language model in an Elias-Fano trie, trained and applied by Spark tasks.

The trie has three levels of memory-mapped files in the shared folder: words, pairs and triples.  The
word level holds the hash and count of every training word, and numbers the words.  A node of a lower
level is a node of the level above and the word seen after it.  Both numbers together, ascending, are
Elias-Fano coded, with the probability of each node in one byte; a node's place is its own number.
Every level holds all that the training texts hold, split into files by the node above.

The probability of a word is its share of all counts, half a count added for each word and for the
unknown word.  After a known word or pair, the discounted share of what follows it is added and the
probability by the shorter context is scaled to the mass left, so the probabilities after any context
sum to one at most.  Rounding to a byte always goes down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import elias_fano
from ledgerflow.llm.mapped import read_arrays, shared_folder, write_arrays
from ledgerflow.llm.words import split_words, text_slices, xxh64
from ledgerflow.operators.relational import materialize
from ledgerflow.sources.tables import table_path

# Words in one file, tokens counted in one file of pairs or triples, and those gathered in a task at once.
SHARD = 1_000_000
GATHER = 2_000_000

# The end of a text, hashed as a single space, which no word is; it also precedes the first word.
END = (xxh64(np.array([32], np.uint8), np.array([0]), np.array([1])) >> np.uint64(1)).astype(np.int64)[0]


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative hashes of all tokens, an end after each text, and each text's number of tokens."""
    words = split_words(texts)
    hashes = xxh64(words.data, words.starts, words.ends)
    return np.insert((hashes >> np.uint64(1)).astype(np.int64), words.firsts[1:], END), words.counts + 1


def _counted(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count equal keys in large runs, so that a task passes on little."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= GATHER:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


@dataclass
class WordTrie:
    """Where the files of a model lie and what they hold; tasks open them on first use."""

    folder: str
    tokens: int
    words: int
    shards: int
    # For each level the number of the first node of each file, and at last the number of nodes.
    offsets: list[list[int]] = field(default_factory=list)
    _open: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def file(self, name: str) -> dict[str, np.ndarray]:
        if name not in self._open:
            self._open[name] = read_arrays(f"{self.folder}/{name}")
        return self._open[name]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and number of each word; 0 and -1 if unknown."""
        counts, numbers = np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        file = ((hashes >> 32) * self.shards) >> 31  # ranges of hashes of equal width
        for shard in np.unique(file) if self.words else []:
            own = np.flatnonzero(file == shard)
            if self.offsets[0][shard] == self.offsets[0][shard + 1]:
                continue
            words = self.file(f"words-{shard}")
            at = np.minimum(np.searchsorted(words["hash"], hashes[own]), len(words["hash"]) - 1)
            hit = words["hash"][at] == hashes[own]
            counts[own[hit]] = words["count"][at[hit]]
            numbers[own[hit]] = at[hit] + self.offsets[0][shard]
        return counts, numbers

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word by its count alone."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def after(self, level: int, above: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Discounted share of each word after a node of the level above, the mass left there, and the new node.

        An ``above`` of -1 is unknown and leaves all mass; a ``word`` never seen there has no share and node -1.
        """
        keys, back = np.unique(np.where(above >= 0, above * (self.words + 1) + word + 1, -1), return_inverse=True)
        above, word = np.divmod(keys, self.words + 1)
        share, rest, node = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), -1)
        files, size = len(self.offsets[level]) - 1, self.offsets[level - 1][-1]
        # Keys ascend, and so do their files.
        cuts = np.searchsorted(above, [-(-i * size // files) for i in range(files + 1)])
        for i in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[i], cuts[i + 1])
            held = self.file(f"level{level}-{i}")
            at = above[own] - held["first"][0]
            rest[own] = _value(held["rest"][at], held["rest_scale"])
            known = np.flatnonzero(word[own] > 0)
            target = (at[known] * self.words + word[own][known] - 1).astype(np.uint64)
            n = len(held["share"])
            place = elias_fano.successor(held, np.zeros(len(target), np.int64), np.full(len(target), n), target)
            inside = np.flatnonzero(place < n)
            inside = inside[elias_fano.access(held, place[inside]) == target[inside]]
            share[own][known[inside]] = _value(held["share"][place[inside]], held["share_scale"])
            node[own][known[inside]] = place[inside] + self.offsets[level][i]
        return share[back], rest[back], node[back]


def _code(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Round positive values down to one of 256 steps of equal ratio; returns bytes and the scale."""
    logs = np.log10(values)
    low = logs.min() if len(logs) else 0.0
    step = max((logs.max() - low) / 255, 1e-9) if len(logs) else 1.0
    return np.minimum((logs - low) / step, 255).astype(np.uint8), np.array([low, step])


def _value(codes: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 10.0 ** (scale[0] + codes * scale[1])


def train(texts: DataFrame, text_col: str = "text") -> WordTrie:
    """Count the words, pairs and triples of all rows and write the trie.  Null texts count as empty."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text_col).cast("string").alias("text"))
    folder = shared_folder(spark, "ngrams")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(token_hashes(part.column("text"))[0]
                                     for batch in batches for part in text_slices(batch, "text")):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "count"])

    counts = materialize(texts.mapInArrow(count_words, "key bigint, count bigint")
                         .groupBy("key").agg(F.sum("count").alias("count")))
    tokens, words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shards = -(-words // SHARD) or 1
    trie = WordTrie(folder, tokens, words, shards)

    def write_words(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        write_arrays(f"{folder}/words-{key[0].as_py()}", {"hash": rows["key"].to_numpy(), "count": rows["count"].to_numpy()})
        return pa.table({"file": [key[0].as_py()], "nodes": [len(rows)]})

    written = counts.withColumn("shard", F.expr(f"shiftright(shiftright(key, 32) * {shards}, 31)")).groupBy("shard")
    trie.offsets.append(_offsets(written.applyInArrow(write_words, "file bigint, nodes bigint"), shards))
    for level in (1, 2) if words else ():
        trie.offsets.append(_train_level(texts, trie, level))
    return trie


def _offsets(written: DataFrame, files: int) -> list[int]:
    nodes = dict(written.collect())
    return [0, *accumulate(nodes.get(i, 0) for i in range(files))]


def _train_level(texts: DataFrame, trie: WordTrie, level: int) -> list[int]:
    """Write the nodes below those of the level above."""
    size, words = trie.offsets[-1][-1], trie.words
    if size * (words + 1) >= 1 << 63:
        raise OverflowError(f"{size} nodes and {words} words are too many to number what follows")
    files = min(trie.tokens // SHARD + 1, size)
    firsts = [-(-i * size // files) for i in range(files + 1)]

    def keys_of(texts: pa.Array) -> np.ndarray:
        hashes, sizes = token_hashes(texts)
        unique, back = np.unique(hashes, return_inverse=True)
        word = trie.find(unique)[1][back]
        above = _contexts(word, sizes, trie)
        if level == 2:
            above = _before(trie.after(1, above, word)[2], sizes, -1)
        return (above * words + word)[above >= 0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(keys_of(part.column("text")) for batch in batches for part in text_slices(batch, "text")):
            cuts = np.searchsorted(keys, [first * words for first in firsts])
            for i in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[i], cuts[i + 1])
                # Bytes of equal weight side by side compress well, as the upper ones are mostly zero.
                packed = [np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T).tobytes() for x in (
                    np.diff(keys[own], prepend=firsts[i] * words), counts[own])]
                yield pa.RecordBatch.from_arrays([pa.array([i]), *(pa.array([x], pa.binary()) for x in packed)],
                                                 ["file", "keys", "counts"])

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        i = key[0].as_py()
        first, last = firsts[i], firsts[i + 1]

        def unpacked(name: str) -> list[np.ndarray]:
            return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view(np.int64).ravel()
                    for x in rows[name] if x.is_valid]

        keys = np.concatenate([np.zeros(0, np.int64), *map(np.cumsum, unpacked("keys"))])
        counts = np.concatenate([np.zeros(0, np.int64), *unpacked("counts")])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        above = keys // words
        total = np.bincount(above, counts, last - first)
        share, share_scale = _code((counts - discount) / total[above])
        rest, rest_scale = _code(np.maximum(1 - np.bincount(above, _value(share, share_scale), last - first), 1e-9))
        write_arrays(f"{trie.folder}/level{level}-{i}", {
            "first": np.array([first]), "share": share, "share_scale": share_scale, "rest": rest,
            "rest_scale": rest_scale, **elias_fano.encode(keys)})
        return pa.table({"file": [i], "nodes": [len(keys)]})

    # An empty row for each file makes sure that it is written.
    each = texts.sparkSession.range(files).selectExpr("id AS file", "CAST(NULL AS binary) AS keys", "CAST(NULL AS binary) AS counts")
    found = texts.mapInArrow(count, "file bigint, keys binary, counts binary").unionByName(each)
    return _offsets(found.groupBy("file").applyInArrow(write, "file bigint, nodes bigint"), files)


def _before(numbers: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The number of the token before each token, and ``start`` before the first of a text."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[np.cumsum(sizes) - sizes] = start
    return before


def _contexts(words: np.ndarray, sizes: np.ndarray, trie: WordTrie) -> np.ndarray:
    """The word before each token; an end stands before the first of a text."""
    return _before(words, sizes, trie.find(np.array([END]))[1][0])


def score(docs: DataFrame, trie: WordTrie, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens, n_known, base_score, score``.

    ``n_tokens`` counts words and one end, ``n_known`` those seen in training.  ``base_score`` sums
    the words' log10 probabilities by their own counts, ``score`` by the whole model.  A null text
    counts as empty: its score is that of an end alone.
    """
    others = [f for f in docs.schema.fields if f.name != text_col]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others]
                       + ["n_tokens bigint", "n_known bigint", "base_score double", "score double"])
    names = [f.name for f in others] + ["n_tokens", "n_known", "base_score", "score"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                hashes, sizes = token_hashes(part.column(text_col))
                unique, back = np.unique(hashes, return_inverse=True)
                counts, numbers = trie.find(unique)
                alone, number = trie.share(counts)[back], numbers[back]
                whole, above = alone, _contexts(number, sizes, trie)
                for level in range(1, len(trie.offsets)):
                    share, rest, node = trie.after(level, above, number)
                    whole, above = share + rest * whole, _before(node, sizes, -1)
                begins = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, begins) for x in (
                    (counts > 0)[back].astype(np.int64), np.log10(alone), np.log10(whole))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), *map(pa.array, (sizes, *sums))], names)

    return docs.mapInArrow(compute, schema)


def held_out(doc_id: Column | str) -> Column:
    """One document in five, chosen by the checksum of its id, stays out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of the documents that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "text")
    trie = train(docs.where("NOT held_out"))
    return score(docs, trie).select("doc_id", "held_out", "n_tokens", "n_known",
                                    F.lit(trie.tokens).cast("long").alias("train_tokens"), "base_score", "score")
