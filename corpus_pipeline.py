"""Training sequences from a table of documents, in four stages.

Documents of low quality go first, then all but one of each group of near-duplicates.  Personal data
in the rest is replaced, and the texts are packed into sequences of token ids.  Each stage reads the
Parquet files that the one before wrote; a failed run that was given a folder goes on from the last
stage that ended there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.mapped import shared_folder
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import LEVELS, judge_documents
from ledgerflow.llm.simhash import simhash_groups
from ledgerflow.llm.surrogates import replace_personal_data
from ledgerflow.sources.sinks import full_refresh, has_published, read_published
from ledgerflow.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by their text and their source."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    # All columns travel in one, so that none can clash with those that the judgement adds.
    rows = docs.select("doc_id", "text", *LEVELS, F.struct("*").alias("row"))
    return judge_documents(rows, labels).where("_posterior >= 0").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id stay or go together.
    """
    first = simhash_groups(docs, shingle_words=4, max_bits=4).where("doc_id <=> component_id")
    first = first.select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def replace_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars``, if there is one, follows the new text."""
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("others")
    # The list of what was replaced is left behind here.
    docs_now = replace_personal_data(docs.select(others, "text")).select("others.*", "text")
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.col("n_chars"))
        docs_now = docs_now.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return docs_now.select(*[F.col(f"`{name}`") for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into sequences of token ids."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("personal_data", replace_people),
          ("packing", pack)]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Take the documents through all stages.

    Results between them go to ``folder``, or else to a new one in the shared work folder.  Stages whose result
    is already in ``folder`` are not run again.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = folder or shared_folder(spark, "corpus")
    for name, stage in STAGES[:-1]:
        if not has_published(spark, folder, name):
            full_refresh(spark, stage(spark, docs, tables_dir), folder, name)
        docs = read_published(spark, folder, name)
    return STAGES[-1][1](spark, docs, tables_dir)
