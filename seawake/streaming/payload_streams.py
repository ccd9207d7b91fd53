"""Continuous ingestion and port tagging with Structured Streaming.

Payload ingestion runs each micro-batch through the replay-safe stores of
``sources.payload_store`` inside ``foreachBatch``, keyed by the batch id, so
a restart from the checkpoint (which may replay the last batch) neither
loses a payload nor appends it twice.  Conflicts with payloads of earlier
batches are seen through the store, as conflicts with lower payload ids.

Port tagging is stateless: each arriving report is normalised, filtered by
the per-row cleaning rules and tagged with its nearest port; the file sink
with a checkpoint writes each row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seawake.operators.cleaning import normalize_messages, passes_row_rules
from seawake.operators.port_tagging import nearest_port
from seawake.sources import payload_store


def start_message_ingest(stream: DataFrame, base_messages: DataFrame, store_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of message payloads into ``store_path``."""
    def run(batch: DataFrame, epoch: int) -> None:
        payload_store.ingest_messages(batch, base_messages, store_path, epoch)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_vessel_ingest(stream: DataFrame, registry: DataFrame, store_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of vessel payloads into ``store_path``."""
    def run(batch: DataFrame, epoch: int) -> None:
        payload_store.ingest_vessels(batch, registry, store_path, epoch)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def port_tagging_stream(raw_stream: DataFrame, ports: DataFrame) -> DataFrame:
    """Normalise, row-filter and tag a stream of raw reports (stateless)."""
    typed = normalize_messages(raw_stream)
    kept = passes_row_rules(typed)
    return nearest_port(kept, ports).select("id", "mmsi", "ts", "nearest_port_no", "dist_km",
                                            "port_name")


def start_port_tagging(raw_stream: DataFrame, ports: DataFrame, out_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write tagged reports to Parquet at ``out_path`` with a checkpoint."""
    writer = (port_tagging_stream(raw_stream, ports).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_table(spark: SparkSession, folder: str, schema, file_glob: str = "*",
                      max_bytes: int = 1 << 30) -> DataFrame:
    """A file stream over the Parquet files matching ``file_glob`` in ``folder``, or in folders of that name.

    New files become micro-batches of about ``max_bytes`` each, as every batch
    looks through the stored keys, however few payloads it brings.
    The braces make the path a pattern, which may name a file as well as a folder.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .parquet(f"{folder}/{{{file_glob}}}"))
