"""Structured Streaming jobs.

Sources are folders of landed Parquet files read with ``readStream``; file
progress lives in the query checkpoint.  Sinks use ``foreachBatch`` and
write each micro-batch into a folder named by its batch id, replacing any
partial output of an interrupted attempt, so a restart neither loses nor
repeats rows.  Which observations were seen, and which days were opened, is
kept in Spark's disk-backed state store, so a micro-batch looks up only its own keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their keyed state on disk instead of in executor memory."""
    before = spark.conf.get(STORE_SETTING, None)
    spark.conf.set(STORE_SETTING, DISK_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STORE_SETTING)
        else:
            spark.conf.set(STORE_SETTING, before)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Processes everything available now in as many micro-batches as the source
    allows, then stops; the checkpoint makes the next call resume after it.

    Each micro-batch is persisted while its handler runs, since handlers
    read it more than once (key bounds, then the write).
    """
    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(persisted).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    with disk_backed_state(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    """The folder holding one micro-batch's output."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"
