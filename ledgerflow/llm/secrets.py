"""Secrets in texts: known forms by pattern, others by how random their characters are.

Long runs of identifier characters are compared by two first-order character Markov models, one of
random strings and one of ordinary identifiers.  A run is a secret when the log of the likelihood
ratio exceeds a threshold.  The models are trained from labelled samples: digests written in the
usual alphabets of keys, and identifiers made of neighbouring words of all documents.

Everything runs as DataFrame functions, and a document never leaves its task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import table_path

# Kind, pattern, group that holds the secret, and its least length, in the order of equal starts.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # The least length stands in these patterns too, as nearly every word holds a shorter match.
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
# What a text must contain for a pattern to leave anything.
HINTS = {"assign": "(?i)(?:pass|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-+/="
RUN = r"(?<![\p{L}\p{N}_+/=-])[A-Za-z0-9_+/=-]{20,}(?![\p{L}\p{N}])"

# Digests that train the model of random strings.
SAMPLE_DIGESTS = 1000
# Counts of ordinary pairs are scaled down to this sum, so that a pair never seen weighs the same in any large corpus.
PAIRS = 4_000_000
# A run counts as random from this log-likelihood ratio on: odds of ten thousand to one.
THRESHOLD = math.log(1e4)


def _found(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans ``start, kind, end`` (code points) of the matches whose secret is long enough."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The pieces between matches and the matches themselves alternate, so their lengths give places.
    rows = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), secret.alias("secret")),
                   1, F.size(whole))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,size:int>>")

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["gap"])
        end = start + F.length(row["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.length(row["secret"]).alias("size"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.filter(spans, lambda span: span["size"] >= least)


def _pair_counts(strings: DataFrame) -> dict[str, int]:
    """How often each character follows each other in column ``run``, seen ``times``; at most one row per pair."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("run") - 1), lambda i: F.substring("run", i, F.lit(2)))
    runs = strings.where(F.length("run") > 1).select(F.explode(pairs).alias("pair"), "times")
    return dict(runs.where(F.col("pair").rlike(r"^[A-Za-z0-9_+/=-]{2}$")).groupBy("pair").agg(F.sum("times")).collect())


def train_ratios(docs: DataFrame, text_col: str = "text") -> list[float]:
    """For each pair of characters the log-likelihood ratio of random to ordinary, row by row."""
    words = F.regexp_extract_all(text_col, F.lit(r"(?<![\p{L}\p{N}])[A-Za-z]{2,}(?![\p{L}\p{N}])"), F.lit(0))
    # A word and the initial of the next give all pairs of a joined identifier, and few distinct rows.
    joints = F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.substring(F.get("words", i + 1), 1, 1).alias("next")))
    counted = (docs.select(words.alias("words")).select(F.explode(joints).alias("joint"))
               .groupBy("joint.word", "joint.next").agg(F.count("*").alias("times")))
    runs = [F.concat("word", "next"), F.concat("word", F.lit("_"), "next"), F.concat(F.initcap("word"), F.upper("next")),
            F.lower(F.concat("word", F.lit("-"), "next"))]
    ordinary = counted.select(F.explode(F.array(*[F.coalesce(run, "word") for run in runs])).alias("run"), "times")
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    coded = F.base64(F.unhex(digest))
    random = docs.sparkSession.range(SAMPLE_DIGESTS).select(F.explode(F.array(
        digest, F.upper(F.substring(digest, 1, 32)), coded, F.translate(coded, "+/", "-_"),
        F.regexp_replace(coded, "[+/=]", ""))).alias("run"), F.lit(1).alias("times"))

    def model(counts: dict[str, int]) -> list[float]:
        logs, scale = [], min(1, PAIRS / max(sum(counts.values()), 1))
        for a in ALPHABET:
            row = [counts.get(a + b, 0) * scale + 0.5 for b in ALPHABET]
            logs += [math.log(n / sum(row)) for n in row]
        return logs

    return [a - b for a, b in zip(model(_pair_counts(random)), model(_pair_counts(ordinary)))]


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Add ``secrets``: all spans ``start, kind, end`` of each text, in order.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns and ``random`` for runs that the
    models find; the latter never overlap the others.  A null or empty text has no spans.  An
    existing column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,size:int>>")
    known = F.concat(*[F.when(text.rlike(HINTS[kind]), _found(text, i, pattern, group, least)).otherwise(none)
                       for i, (kind, pattern, group, least) in enumerate(PATTERNS)])
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")

    def place(run: Column, at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(run, at, F.lit(1)))

    def random(span: Column) -> Column:
        run = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        ratio = F.aggregate(F.sequence(F.lit(1), F.length(run) - 1), F.lit(0.0), lambda total, i: total + F.element_at(
            table, ((place(run, i) - 1) * len(ALPHABET) + place(run, i + 1)).cast("int")))
        return ratio > THRESHOLD

    runs = F.when(text.rlike("[A-Za-z0-9_+/=-]{20}"), _found(text, len(PATTERNS), RUN, 0, 20)).otherwise(none)
    apart = F.filter(runs, lambda run: ~F.exists("_known", lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"])))
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS], F.lit("random"))
    return (docs.withColumn("_known", known).withColumn("secrets", F.transform(
        F.array_sort(F.concat("_known", F.filter(apart, random))), lambda s: F.struct(
            s["start"].alias("start"), kinds[s["kind"]].alias("kind"), s["end"].alias("end")))).drop("_known"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_secrets(docs, train_ratios(docs)).select("doc_id", "secrets")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind, *_ in PATTERNS]
    base = joined(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
