"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bizlens.sources.tables import schema_of, table_path


def _folders(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the folders in the folder ``path``; None if it is a file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return None
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def stream_table(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files under its declared schema.

    ``source`` is a folder that receives the table's files, or a single Parquet
    file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folders = _folders(spark, source)
    if folders is not None:
        # Folders such as status=delivered hold a column in their names, which a recursive search would lose.
        partitioned = any("=" in f for f in folders)
        return reader.option("recursiveFileLookup", str(not partitioned).lower()).parquet(source)
    folder, _, file_name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def table_source(root: str, name: str) -> str:
    return table_path(root, name)


def overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that rewrites ``path`` with the batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed all input, then check it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def complete_aggregate(agg: DataFrame, checkpoint: str, out: str) -> None:
    """Run a complete-mode aggregation over everything available and publish it to ``out``."""
    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(overwrite_sink(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
