"""Starting and finishing streaming writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_options(max_files: int | None) -> dict[str, int]:
    """Source options for ``max_files`` new files per micro-batch; all new files without it."""
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def with_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    """Run until caught up (``availableNow``) or continuously every ``processing_time``."""
    if processing_time is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


def finish(query: StreamingQuery, processing_time: str | None) -> StreamingQuery:
    """Wait for a catch-up run to end and surface its failure; leave continuous runs going."""
    if processing_time is None:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query


def append_files(df: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append each batch of ``df`` to the table at ``target`` through the file sink."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = with_trigger(writer, processing_time).start(target)
    return finish(query, processing_time)
