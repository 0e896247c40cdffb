"""Document quality by hierarchical empirical Bayes: each text's evidence and that of its site.

A logistic classifier of plain text measures gives each document its own evidence.  The expected
share of good documents is then aggregated by site and by section of a site.  Each section's share
is shrunk toward its site's and each site's toward the global one, the more the fewer documents it
has; how much is estimated from the spread between sites.  A document's posterior odds are its own
evidence moved by its section's share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.mapped import shared_folder
from ledgerflow.llm.words import split_words, text_slices, xxh64
from ledgerflow.sources.tables import table_path

# Labelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000
LEVELS = ("source", "lang")

PLAIN = ".,;:?'\"()-"  # punctuation of ordinary prose
_KINDS = np.zeros((256, 3), np.float32)  # digits, exclamation marks, symbols
_KINDS[48:58, 0] = _KINDS[33, 1] = 1
_KINDS[[c for c in range(34, 127) if not chr(c).isalnum() and chr(c) not in PLAIN], 2] = 1


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes and of repeated words, word length, length."""
    words = split_words(texts)
    hashes = xxh64(words.data, words.starts, words.ends)
    repeated = np.zeros(len(hashes), bool)
    for back in (1, 2, 3, 4):
        repeated[back:] |= hashes[back:] == hashes[:-back]
    kinds = np.add.reduceat(_KINDS[words.data], words.starts) if len(hashes) else np.zeros((0, _KINDS.shape[1]))
    by_word = np.column_stack([repeated, words.ends - words.starts, kinds])
    # The row of zeros keeps the sums of texts at the end that have no words in range.
    sums = np.add.reduceat(np.vstack([by_word, np.zeros(by_word.shape[1])]), words.firsts[:-1])
    sums[words.counts == 0] = 0
    n, size = np.maximum(words.counts, 1), np.maximum(sums[:, 1], 1)
    capitals = pc.count_substring_regex(texts.fill_null(""), r"\p{Lu}").to_numpy(zero_copy_only=False)
    shares = np.column_stack([sums[:, 0] / n, sums[:, 2:] / size[:, None], capitals / size])
    return np.column_stack([shares, np.sqrt(shares), sums[:, 1] / n / 10, np.log1p(words.counts) / 10])


def fit(rows: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights = np.zeros(rows.shape[1])
    for _ in range(30 if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (good - p) / len(rows) - penalty * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows / len(rows) + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Fit the classifier on at most ``sample`` labelled documents, chosen by a hash of their ids.

    An id counts once for each of its labels, however many rows it has.
    """
    chosen = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
              .distinct().orderBy(F.xxhash64("id"), "id", "good").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("good").cast(pa.float64()), pa.array(list(measures(part.column("text"))))],
                    ["id", "good", "x"])

    kind = rows.schema["id"].dataType.simpleString()
    table = (rows.select("id", "good", "text").mapInArrow(compute, f"id {kind}, good double, x array<double>")
             .groupBy("id", "good").agg(F.min("x").alias("x")).toArrow())
    good = table["good"].to_numpy()
    return fit(np.array(table["x"].to_pylist(), float).reshape(len(good), -1) if len(good) else
               measures(pa.array([""]))[:0], good)


def with_evidence(docs: DataFrame, weights: np.ndarray, text_col: str = "text", name: str = "_evidence") -> DataFrame:
    """Add the log odds that a text is good, by the classifier alone."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields] + [f"`{name}` double"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                odds = np.clip(measures(part.column(text_col)) @ weights[:-1] + weights[-1], -30, 30)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(odds)], [*part.schema.names, name])

    return docs.mapInArrow(compute, schema)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrunk(rows: DataFrame, prior: str) -> DataFrame:
    """Add ``share``: each row's mean of ``good`` over ``n``, shrunk toward its ``prior`` share.

    The prior counts as many documents as make the spread between rows what it is beyond chance.
    """
    p = F.col(prior)
    spread, chance, total, variance = rows.agg(
        F.sum(F.pow(F.col("good") / F.col("n") - p, 2) * F.col("n")), F.sum(p * (1 - p)), F.sum("n"),
        F.sum(p * (1 - p) * F.col("n"))).first()
    between = max((spread or 0) - (chance or 0), 1e-4 * (variance or 0)) / (total or 1)
    strength = max((variance or 0) / (total or 1) / between - 1, 1.0) if between else 1.0
    return rows.withColumn("share", (F.col("good") + strength * p) / (F.col("n") + strength))


def section_shares(evidence: DataFrame, levels: Sequence[str] = LEVELS, name: str = "_evidence") -> DataFrame:
    """``levels`` and ``shift``: how far each section moves the log odds of its documents."""
    site, section = levels
    good = 1 / (1 + F.exp(-F.col(name)))
    folder = shared_folder(evidence.sparkSession, "quality")
    counted = evidence.groupBy(F.col(site).alias("site"), F.col(section).alias("section")).agg(
        F.count("*").alias("n"), F.sum(good).alias("good"))
    # Written tables have a known size, by which Spark chooses the joins.
    counted.write.parquet(f"{folder}/counts")
    counts = evidence.sparkSession.read.parquet(f"{folder}/counts")
    share = counts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = _shrunk(counts.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                    .withColumn("prior", F.lit(share)), "prior").select("site", F.col("share").alias("site_share"))
    joined = counts.alias("c").join(sites.alias("s"), F.expr("c.site <=> s.site")).select("c.*", "site_share")
    shares = _shrunk(joined, "site_share")
    shares.select("site", "section", (_odds(F.col("share")) - _odds(F.lit(share))).alias("shift")).write.parquet(
        f"{folder}/shifts")
    return evidence.sparkSession.read.parquet(f"{folder}/shifts")


def judge_documents(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = LEVELS, text_col: str = "text") -> DataFrame:
    """Add ``_evidence`` and ``_posterior``, log odds that a document is good; columns of these names are replaced.

    Null sites and sections are groups of their own; null texts count as empty.  Without labels the
    evidence is 0 everywhere and so is the posterior.
    """
    docs = docs.drop("_evidence", "_posterior")
    weights = train_classifier(docs, labels, text_col=text_col)
    judged = with_evidence(docs, weights, text_col)
    shifts = section_shares(with_evidence(docs.select(*levels, text_col), weights, text_col), levels)
    site, section = (F.col(f"d.{level}") for level in levels)
    near = site.eqNullSafe(F.col("s.site")) & section.eqNullSafe(F.col("s.section"))
    return (judged.alias("d").join(shifts.alias("s"), near, "left")
            .select("d.*", (F.col("d._evidence") + F.coalesce("s.shift", F.lit(0.0))).alias("_posterior")))


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(tables_dir, name)) for name in names]


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, by its text alone and with its site, and the verdict."""
    docs, labels = _tables(spark, tables_dir, "documents", "labels")
    judged = judge_documents(docs.select("doc_id", "text", *LEVELS), labels)
    return judged.select("doc_id", (1 / (1 + F.exp(-F.col("_evidence")))).alias("text_quality"),
                         (1 / (1 + F.exp(-F.col("_posterior")))).alias("quality"), (F.col("_posterior") >= 0).alias("keep"))
