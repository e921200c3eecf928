"""Stored loads brought in line with a policy that changed after they were masked.

All loads are kept in one table of records (`masked_records`), and the control table
cipher_formats says which columns of which load are encrypted. What has to change follows from
comparing that with the latest policy, so a second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.operators import policy as pol
from landward.operators import records as rec
from landward.plans.loads import flagged_cells, mask_loads
from landward.sinks.store import FORMAT_SCHEMA, READABLE, RECORD_SCHEMA, LakeStore

LOAD = ["table_name", "stamp"]
COLUMN = [*LOAD, "column_name"]
#: Replacements that are ready to be put in place, and whether that is still to be finished.
NEXT_RECORDS, NEXT_FORMATS, UNFINISHED = "next_records", "next_formats", "unfinished_remask"


def store_loads(store: LakeStore, records: DataFrame, policy: DataFrame, key: bytes, tweak: bytes, user: str) -> DataFrame:
    """Store many loads: those with flagged columns masked (`mask_loads`), the others as they are."""
    mask_loads(store, records, policy, key, tweak, user)
    readable = records.join(store.cipher_formats().select(*LOAD).distinct(), LOAD, "left_anti")
    return store.write_records("masked_records", readable)


def masking_changes(stored: DataFrame, formats: DataFrame, policy: DataFrame) -> DataFrame:
    """(table_name, stamp, column_name, action, value_count) for each column whose masking breaks the latest policy.

    A readable column that is flagged has the action `mask`. An encrypted one that is no longer
    flagged has `unmask`, unless its table waits for a review or the policy doesn't know the
    column. Only loads that can have such a column are read.
    """
    latest = pol.latest_policy(policy)
    flags = latest.groupBy("table_name", "column_name").agg(F.coalesce(F.bool_or("pii_flag"), F.lit(False)).alias("flagged"))
    settled = latest.groupBy("table_name").agg((F.count_if(F.coalesce("review_flag", F.lit(True))) == 0).alias("settled"))
    encrypted = formats.select(*COLUMN, F.lit(True).alias("encrypted"))
    wanted = (stored.select(*LOAD).distinct().join(flags, "table_name").join(settled, "table_name")
              .join(encrypted, COLUMN, "left").select(*COLUMN, F.when(F.col("flagged") & F.col("encrypted").isNull(), "mask")
                                                      .when(~F.col("flagged") & F.col("encrypted") & F.col("settled"), "unmask")
                                                      .alias("action")).filter("action is not null"))
    affected = stored.join(wanted.select(*LOAD).distinct(), LOAD, "left_semi")
    return (rec.cells(affected, LOAD).groupBy(*COLUMN).agg(F.count("value").alias("value_count"))
            .join(wanted, COLUMN).select(*COLUMN, "action", "value_count"))


def _finish(store: LakeStore) -> None:
    """Put prepared replacements in place. Running this again changes nothing."""
    store.write_records("masked_records", store.read_plain(NEXT_RECORDS, RECORD_SCHEMA))
    store.write_control("cipher_formats", store.read_plain(NEXT_FORMATS, FORMAT_SCHEMA))
    for name, schema in ((UNFINISHED, "stamp bigint"), (NEXT_RECORDS, RECORD_SCHEMA), (NEXT_FORMATS, FORMAT_SCHEMA)):
        store.write_plain(name, store.spark.createDataFrame([], schema))


def remask_loads(store: LakeStore, key: bytes, tweak: bytes, user: str) -> DataFrame:
    """Replace each stored load whose masking differs from the latest policy, and return `masking_changes`.

    New loads and formats are written aside in full before any is put in place. If a run stops in
    between, the next one first finishes it, so no load is left with formats that don't fit it.
    Columns that keep their flag keep their encryption. Values of fewer than two characters
    stay padded once they have been encrypted.
    """
    if not store.read_plain(UNFINISHED, "stamp bigint").isEmpty():
        _finish(store)
    stored, formats, policy = store.read_records("masked_records"), store.cipher_formats(), store.read_control("pii_policy")
    changes = store.write_plain("remasked_columns", masking_changes(stored, formats, policy))
    if changes.isEmpty():
        return changes
    loads = changes.select(*LOAD).distinct()
    affected = stored.join(loads, LOAD, "left_semi")
    kept = formats.join(loads, LOAD, "left_semi")
    opened = kept.join(changes.filter("action = 'unmask'"), COLUMN, "left_semi")
    closing = flagged_cells(affected, policy, LOAD).join(changes.filter("action = 'mask'"), COLUMN, "left_semi")
    added = store.write_plain("added_formats", rec.fit_formats(closing, COLUMN, "wanted"))
    readable = rec.mask_records(affected, opened, LOAD, key, tweak, decrypt=True)
    store.write_plain(NEXT_RECORDS, rec.mask_records(readable, added, LOAD, key, tweak))
    left = kept.join(opened.select(*COLUMN), COLUMN, "left_anti").unionByName(added.select(*kept.columns)).unionByName(
        opened.withColumns({"format": F.lit(READABLE), "alphabet": F.lit(None).cast("string")}))
    store.write_plain(NEXT_FORMATS, left.select("table_name", "column_name", "format", "alphabet",
                                                F.lit(user).alias("update_user_name"), F.col("stamp").alias("update_time_stamp")))
    store.write_plain(UNFINISHED, store.spark.range(1).select(F.col("id").alias("stamp")))
    _finish(store)
    return changes
