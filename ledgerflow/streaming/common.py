"""Shared pieces of the streaming jobs: file stream sources, batch-keyed logs and draining.

Exactly-once output with ``foreachBatch`` rests on two rules used by every job here:

* everything a micro-batch writes goes to folders named by its batch id, written in overwrite
  mode, so a replayed batch rewrites the same folders instead of adding rows twice;
* the tables a batch changes are published together under a commit named by the batch id; a batch
  whose commit exists is skipped when replayed.

Spark's checkpoint records which batches were planned and finished; on restart the query resumes
from it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.schemas import INPUT_SCHEMAS


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk instead of the executor heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def stream_source_path(path: str) -> str:
    """A glob for ``path`` that the file stream source accepts for a single file as for a folder.

    The stream source needs a folder as its base; a glob pattern (here the last character as a
    one-character class) makes the parent folder the base while still naming only ``path``.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None, optional: str | None = None) -> DataFrame:
    """Stream table ``name`` from a Parquet file or folder with its declared schema, oldest file first.

    ``optional`` declares further columns, null in files that lack them.
    """
    schema = INPUT_SCHEMAS[name]
    if optional:
        schema = T.StructType(schema.fields + T.StructType.fromDDL(optional).fields)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows of an append-only table, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None,
                 through: int | None = None) -> DataFrame:
    """Rows of an append-only, batch-keyed table, optionally only batches ``< before`` / ``<= through``."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)
    if "batch_id" not in df.columns:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    if through is not None:
        df = df.where(F.col("batch_id") <= through)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
