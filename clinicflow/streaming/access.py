"""Access-log audit as a stream.

Redelivered events are dropped by the streaming deduplication on event_id,
whose state lives in the query's checkpoint, so a copy arriving in a later
micro-batch is recognised and no row is lost or repeated after a restart.
There is no watermark: late rows are labelled like any other.  Labelling is
a per-row expression and the file sink appends exactly once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators.access import label_accesses
from clinicflow.streaming.state import read_feed_stream, run_until_drained

LABELLED = "event_id bigint, user_name string, object_name string, action string, allowed boolean"


def stream_access_audit(spark: SparkSession, source: str, out: str, file_glob: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    log = read_feed_stream(spark, source, "access_log", file_glob, files_per_trigger)
    query = (label_accesses(log.dropDuplicates(["event_id"]))
             .writeStream.format("parquet").option("path", f"{out}/audit")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    run_until_drained(query)
    return spark.read.schema(LABELLED).parquet(f"{out}/audit")
