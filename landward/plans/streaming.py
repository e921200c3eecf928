"""Streaming jobs: running profiles and hit rates, and ingest of files as they land.

The state and checkpoint folders live in the shared work folder; passing the same
folders again resumes a stream without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landward.plans.landing import BATCH_SCHEMA, ingest_batch
from landward.session import read_table, work_root
from landward.sinks.store import LakeStore
from landward.streaming.incremental import merged_profile, merged_rates, run_incremental

PROFILE_OUT = ["column_name", "number_of_rows", "number_of_unique_values", "percent_missing",
               "minimum_value", "maximum_value", "minimum_length", "average_length", "maximum_length"]


#: Bytes of stored files that a micro-batch takes. Each batch has jobs of its own and compares its values with
#: all earlier ones, so the number of batches follows the data, not how many files it is cut into.
BATCH_BYTES = 512 << 20


def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table's own files as a stream, be it one file or a folder of part files."""
    schema = read_table(spark, data_dir, name).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{data_dir}/{name}.parque[t]"))  # a stream takes a single file only by a pattern


def stream_column_profile(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running column profile of the station readings, streamed."""
    state = state or work_root(spark, "stream-profile")
    run_incremental(_stream_of(spark, data_dir, "bike_status"), f"{state}/state", f"{state}/checkpoint",
                    rates=False, profile=True, distinct=True)
    return merged_profile(spark, f"{state}/state").select(*PROFILE_OUT)


def stream_pii_hit_rates(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running detector hit rates of every column of the clinical notes, streamed."""
    state = state or work_root(spark, "stream-rates")
    run_incremental(_stream_of(spark, data_dir, "patient_notes"), f"{state}/state", f"{state}/checkpoint",
                    rates=True, profile=False, distinct=False)
    return merged_rates(spark, f"{state}/state")


def stream_ingest(spark: SparkSession, manifest_folder: str, store: LakeStore, key: bytes, tweak: bytes,
                  state: str) -> DataFrame:
    """Ingest landed files as their manifest rows arrive on a stream.

    Each micro-batch of manifest rows is loaded as by `ingest_batch`. Its summary is written
    when its loads are finished, and files with a summary are skipped; decisions are kept
    before any load is stored, so a restart neither repeats nor loses a load.
    """
    schema = spark.read.parquet(manifest_folder).schema
    stream = spark.readStream.schema(schema).parquet(manifest_folder)
    summary = f"{state}/summary"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        done = None
        if store.exists(summary):
            done = spark.read.schema(BATCH_SCHEMA).option("recursiveFileLookup", "true").parquet(summary).select("file_id")
        loads = ingest_batch(spark, store, batch, key, tweak, done=done, decided=f"{state}/decided/{batch_id}")
        if not loads.isEmpty():
            loads.write.mode("overwrite").parquet(f"{summary}/{batch_id}")

    query = (stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.exists(summary):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).option("recursiveFileLookup", "true").parquet(summary).select(
        "file_id", "table_name", "stamp", "status", "row_count", "schema_verdict", "route")

