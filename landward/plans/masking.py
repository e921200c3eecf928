"""Masking jobs: encrypting and decrypting patient columns, masked zones and audits.

Every job takes the key and tweak as bytes; when they are not given they are read
from the session settings `spark.landward.key` and `spark.landward.tweak` (hex).
There is no built-in key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landward.functions.ff1 import format_name
from landward.operators import masking as M
from landward.operators import nested
from landward.operators import policy as pol
from landward.operators.columns import col
from landward.operators.spread import spread
from landward.session import cipher_key, load_stamp, load_user, read_table, work_root
from landward.sinks.store import AUDIT_ZONE, LakeStore

PATIENT_TABLE = "Patient_Information"


def _keys(spark, key, tweak):
    if key is None:
        return cipher_key(spark)
    return key, (tweak or b"")


def _patients(spark, data_dir):
    return spread(read_table(spark, data_dir, "patient_information"))


def encrypt_column_job(df: DataFrame, column: str, fmt: str, key: bytes, tweak: bytes) -> DataFrame:
    """Patient_ID and the encrypted column as `masked`."""
    return df.select("Patient_ID", M.encrypt(column, fmt, key, tweak, column).alias("masked"))


def encrypt_numeric(spark: SparkSession, data_dir: str, key: bytes | None = None,
                    tweak: bytes | None = None) -> DataFrame:
    """Social security numbers as same-length digit text (leading zeros kept)."""
    key, tweak = _keys(spark, key, tweak)
    return encrypt_column_job(_patients(spark, data_dir), "Social_Security_Number", "numeric", key, tweak)


def encrypt_text_all(spark: SparkSession, data_dir: str, key: bytes | None = None,
                     tweak: bytes | None = None) -> DataFrame:
    """E-mail addresses over the 92-symbol printable alphabet."""
    key, tweak = _keys(spark, key, tweak)
    return encrypt_column_job(_patients(spark, data_dir), "Email_Address", "all", key, tweak)


def encrypt_names(spark: SparkSession, data_dir: str, key: bytes | None = None,
                  tweak: bytes | None = None) -> DataFrame:
    """City names over letters and space (the default format)."""
    key, tweak = _keys(spark, key, tweak)
    return encrypt_column_job(_patients(spark, data_dir), "Address_City", "default", key, tweak)


def encrypt_dashed(df: DataFrame, column: str, key: bytes, tweak: bytes) -> DataFrame:
    """Dashed identifiers over digits and dash (dash positions are not kept)."""
    return encrypt_column_job(df, column, "numericwithdashes", key, tweak)


def encrypt_custom_domain(spark: SparkSession, data_dir: str, key: bytes | None = None,
                          tweak: bytes | None = None, alphabet: str = "0123456789",
                          min_length: int = 2, max_length: int = 20) -> DataFrame:
    """Patient ids as decimal text under a caller-given alphabet and length range."""
    key, tweak = _keys(spark, key, tweak)
    df = _patients(spark, data_dir)
    return df.select("Patient_ID", M.encrypt_custom(col("Patient_ID").cast("string"), alphabet,
                                                    min_length, max_length, key, tweak,
                                                    name="Patient_ID").alias("masked"))


def decrypt_column(spark: SparkSession, data_dir: str, key: bytes | None = None,
                   tweak: bytes | None = None) -> DataFrame:
    """Round trip of the e-mail column: encrypt with `all`, then decrypt (`plain`)."""
    key, tweak = _keys(spark, key, tweak)
    masked = encrypt_text_all(spark, data_dir, key, tweak)
    return masked.select("Patient_ID", M.decrypt("masked", "all", key, tweak, "Email_Address").alias("plain"))


def pad_short_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padding the cipher applies, shown for three columns."""
    df = read_table(spark, data_dir, "patient_information")
    return df.select("Patient_ID",
                     M.pad_short(col("Email_Address"), "all").alias("Email_Address"),
                     M.pad_short(col("Social_Security_Number").cast("string"), "numeric")
                     .alias("Social_Security_Number"),
                     M.pad_short(col("Address_State"), "all").alias("Address_State"))


def cipher_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each column each format could not take."""
    return M.domain_report(read_table(spark, data_dir, "patient_information"))


def encrypt_bigint_cycle_walk(spark: SparkSession, data_dir: str, key: bytes | None = None,
                              tweak: bytes | None = None) -> DataFrame:
    """Social security numbers to bigints of the same digit count, reversibly."""
    key, tweak = _keys(spark, key, tweak)
    df = _patients(spark, data_dir)
    return df.select("Patient_ID", M.encrypt_bigint("Social_Security_Number", key, tweak,
                                                    "Social_Security_Number").alias("masked"))


def policy_types(policy: DataFrame, table: str) -> dict[str, str]:
    """{flagged column: format name} of the table's latest policy (a handful of control rows)."""
    rows = pol.policy_lookup(policy.filter(F.col("table_name") == table)).collect()
    return {r.column_name: format_name(r.encryption_type) for r in rows}


def formats_for(df: DataFrame, types: dict[str, str]) -> dict[str, M.Format]:
    """A format for every flagged column that holds its values; a column the table lacks is an error."""
    missing = sorted(set(types) - set(df.columns))
    if missing:
        raise ValueError(f"flagged columns missing from the table: {missing}")
    return {c: fmt for c, (fmt, _) in M.fit_formats(df, types).items()}


LANDED_TABLES = {PATIENT_TABLE: "patient_information", "Patient_Notes": "patient_notes", "Bike_Status": "bike_status"}


def masked_zone_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every flagged column of the landed tables, the format it is masked with and why."""
    policy, rows = read_table(spark, data_dir, "pii_policy"), []
    for table, name in LANDED_TABLES.items():
        df, types = read_table(spark, data_dir, name), policy_types(policy, table)
        fitted = M.fit_formats(df, {c: t for c, t in types.items() if c in df.columns})
        for c, wanted in types.items():
            fmt, fits = fitted.get(c, (None, None))
            rows.append((table, c, wanted, fits, fmt and fmt.name, fmt and fmt.alphabet))
    return spark.createDataFrame(rows, "table_name string, column_name string, policy_format string, "
                                       "policy_fits boolean, format string, alphabet string")


def mask_by_policy(spark: SparkSession, data_dir: str, key: bytes | None = None,
                   tweak: bytes | None = None) -> DataFrame:
    """The patient table with every column its latest policy flags encrypted, all as text."""
    key, tweak = _keys(spark, key, tweak)
    return M.mask_columns(_patients(spark, data_dir), _formats(spark, data_dir, None), key, tweak)


def _formats(spark, data_dir, formats):
    if formats is not None:
        return formats
    types = policy_types(read_table(spark, data_dir, "pii_policy"), PATIENT_TABLE)
    return formats_for(read_table(spark, data_dir, "patient_information"), types)


def write_masked_zone(spark: SparkSession, data_dir: str, root: str, key: bytes, tweak: bytes,
                      user: str, stamp: int, formats: dict[str, M.Format] | None = None) -> LakeStore:
    """Write the masked zone and the archive of one load of the patient table.

    `formats` defaults to the flagged columns of the table's latest policy.
    """
    store = LakeStore(spark, root)
    df = read_table(spark, data_dir, "patient_information")
    store.write_archive(df, PATIENT_TABLE, stamp)
    formats = _formats(spark, data_dir, formats)
    store.write_formats(PATIENT_TABLE, stamp, user, formats)
    archived = spread(store.read_zone("archive", PATIENT_TABLE, stamp))
    store.write_zone(M.mask_columns(archived, formats, key, tweak, as_text=False), "masked",
                     PATIENT_TABLE, user, stamp)
    return store


def decrypt_zone(zone: DataFrame, formats: dict[str, M.Format], key: bytes, tweak: bytes) -> DataFrame:
    """A zone table with its audit columns removed and flagged columns decrypted, all as text."""
    data = zone.drop(*AUDIT_ZONE)
    return M.mask_columns(data, formats, key, tweak, decrypt_=True)


def restore_archive(store: LakeStore, table: str, stamp: int, key: bytes, tweak: bytes) -> DataFrame:
    """Write a load's archive anew from its masked zone and stored formats, and return it.

    Columns that were encrypted come back as text, short values padded; the others as they were.
    """
    zone = spread(store.read_zone("masked", table, stamp)).drop(*AUDIT_ZONE)
    store.write_archive(M.mask_columns(zone, store.read_formats(table, stamp), key, tweak, decrypt_=True, as_text=False),
                        table, stamp)
    return store.read_zone("archive", table, stamp)


def decrypt_masked_zone(spark: SparkSession, data_dir: str, key: bytes | None = None,
                        tweak: bytes | None = None, root: str | None = None,
                        out: str | None = None, formats: dict[str, M.Format] | None = None) -> DataFrame:
    """Mask a load of the patient table, then read the zone back and decrypt it into `out`."""
    key, tweak = _keys(spark, key, tweak)
    root = root or work_root(spark, "lake")
    stamp, user = load_stamp(spark), load_user(spark)
    formats = _formats(spark, data_dir, formats)
    store = write_masked_zone(spark, data_dir, root, key, tweak, user, stamp, formats)
    plain = decrypt_zone(spread(store.read_zone("masked", PATIENT_TABLE, stamp)), formats, key, tweak)
    out = out or f"{root}/decrypted/{PATIENT_TABLE}/{stamp}"
    plain.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def verify_zone(zone: DataFrame, archive: DataFrame, formats: dict[str, M.Format], key: bytes,
                tweak: bytes) -> DataFrame:
    """Audit a masked zone against its archive, column by column.

    round_trip_ok compares multisets: per column, the (value, count) pairs of the
    decrypted zone against those of the padded archive, with an exact full join on
    (column, value) - no row order or row id is assumed. plaintext_overlap is the
    share of distinct zone values also present in the archive.
    """
    data = zone.drop(*AUDIT_ZONE)
    names = [c for c in archive.columns]
    # A stored value that no encryption can have made is kept apart, so that it matches nothing.
    made = {c: (F.length(c) >= 2) & (F.translate(col(c).cast("string"), M.Format.of(f).alphabet, "") == "")
            for c, f in formats.items()}
    readable = data.select(*[F.when(made[c], col(c).cast("string")).alias(c) if c in formats else col(c) for c in names],
                           *[F.coalesce(~ok, F.lit(False)).alias(f"{c}:foreign") for c, ok in made.items()])
    plain = M.mask_columns(readable, formats, key, tweak, decrypt_=True)
    plain = plain.select(*[F.when(col(f"{c}:foreign") == "true", F.lit("\0")).otherwise(col(c)).alias(c)
                           if c in formats else col(c) for c in names])
    padded = archive.select(*[
        (M.pad_short(col(c).cast("string"), formats[c]) if c in formats else col(c).cast("string")).alias(c)
        for c in names])
    stored = data.select(*[col(c).cast("string").alias(c) for c in names])

    def long(df, tag):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in names])).alias("p")
        ).select("p.column_name", "p.value").groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias(tag))

    a, b = long(plain, "n_zone"), long(padded, "n_arch")
    diff = (a.join(b, [a.column_name == b.column_name, a.value.eqNullSafe(b.value)], "full")
            .select(F.coalesce(a.column_name, b.column_name).alias("column_name"),
                    (~F.col("n_zone").eqNullSafe(F.col("n_arch"))).alias("bad")))
    trip = diff.groupBy("column_name").agg((~F.bool_or("bad")).alias("round_trip_ok"))
    zone_vals = long(stored, "z").filter(F.col("value").isNotNull()).select("column_name", "value")
    arch_vals = long(archive.select(*[col(c).cast("string").alias(c) for c in names]), "a") \
        .filter(F.col("value").isNotNull()).select("column_name", "value").withColumn("hit", F.lit(1))
    overlap = (zone_vals.join(arch_vals, ["column_name", "value"], "left")
               .groupBy("column_name").agg(
                   (F.count("hit") / F.count(F.lit(1))).cast("double").alias("plaintext_overlap")))
    flagged = F.col("column_name").isin(list(formats)) if formats else F.lit(False)
    order = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(c), F.lit(i))])
    return (trip.join(overlap, "column_name", "left")
            .select("column_name", flagged.alias("flagged"), "round_trip_ok", "plaintext_overlap")
            .orderBy(order[F.col("column_name")]))


def verify_masked_zone(spark: SparkSession, data_dir: str, key: bytes | None = None,
                       tweak: bytes | None = None, root: str | None = None,
                       formats: dict[str, M.Format] | None = None) -> DataFrame:
    """Write one masked load of the patient table and audit it against its archive."""
    key, tweak = _keys(spark, key, tweak)
    root = root or work_root(spark, "lake")
    stamp, user = load_stamp(spark), load_user(spark)
    formats = _formats(spark, data_dir, formats)
    store = write_masked_zone(spark, data_dir, root, key, tweak, user, stamp, formats)
    return verify_zone(store.read_zone("masked", PATIENT_TABLE, stamp),
                       store.read_zone("archive", PATIENT_TABLE, stamp), formats, key, tweak)


def rekey_zone(store: LakeStore, table: str, stamp: int, formats: dict[str, M.Format],
               old: tuple[bytes, bytes], new: tuple[bytes, bytes]) -> None:
    """Re-encrypt a masked zone under a new key, replacing it in place."""
    zone = spread(store.read_zone("masked", table, stamp))
    store.replace_zone(M.rekey_columns(zone, formats, old, new), "masked", table, stamp)


def rekey_masked_zone(spark: SparkSession, data_dir: str, old_key: bytes | None = None,
                      old_tweak: bytes | None = None, new_key: bytes | None = None,
                      new_tweak: bytes | None = None, root: str | None = None,
                      formats: dict[str, M.Format] | None = None) -> DataFrame:
    """Mask a load with the old key, re-key the zone in place, and return it as text."""
    old_key, old_tweak = _keys(spark, old_key, old_tweak)
    if new_key is None:
        raise ValueError("a new key is required")
    new_tweak = new_tweak or b""
    root = root or work_root(spark, "lake")
    stamp, user = load_stamp(spark), load_user(spark)
    formats = _formats(spark, data_dir, formats)
    store = write_masked_zone(spark, data_dir, root, old_key, old_tweak, user, stamp, formats)
    rekey_zone(store, PATIENT_TABLE, stamp, formats, (old_key, old_tweak), (new_key, new_tweak))
    zone = store.read_zone("masked", PATIENT_TABLE, stamp).drop(*AUDIT_ZONE)
    return zone.select(*[col(c).cast("string").alias(c) for c in zone.columns])


def mask_nested(df: DataFrame, out: str, key: bytes, tweak: bytes) -> DataFrame:
    """Find personal data in nested records, write them to `out` with it encrypted, and describe every leaf.

    The written records keep their structs and lists; flagged leaves are text.
    """
    scores = df.sparkSession.createDataFrame((rows := nested.score_leaves(df)).collect(), rows.schema)  # one row per leaf
    flagged = [row.path for row in scores.filter("pii_flag").collect()]
    masked = nested.mask_leaves(df, nested.fit_leaves(df, flagged), key, tweak)
    masked.select("now.*").write.mode("overwrite").parquet(out)
    return scores.join(nested.changed_values(masked), "path")


def masked_key_join(spark: SparkSession, data_dir: str, key: bytes | None = None,
                    tweak: bytes | None = None) -> DataFrame:
    """Join notes to patients on separately masked ids; counts per masked id.

    Both sides are reduced to (id, count) before the join, so a patient with a third
    of all notes is one row per side, and the cipher runs once per distinct id.
    """
    key, tweak = _keys(spark, key, tweak)
    patients = (read_table(spark, data_dir, "patient_information").groupBy("Patient_ID")
                .agg(F.count(F.lit(1)).alias("patient_rows")))
    notes = (read_table(spark, data_dir, "patient_notes").filter(F.col("patient_id").isNotNull())
             .groupBy("patient_id").agg(F.count(F.lit(1)).alias("note_count")))
    p = patients.select(M.encrypt("Patient_ID", "numeric", key, tweak, "Patient_ID")
                        .alias("masked_patient_id"), "patient_rows")
    n = notes.select(M.encrypt("patient_id", "numeric", key, tweak, "patient_id")
                     .alias("masked_patient_id"), "note_count")
    return p.join(n, "masked_patient_id").select(
        "masked_patient_id", F.col("patient_rows").cast("bigint"), F.col("note_count").cast("bigint"))

