"""Detection jobs over the landed tables: match lists, rates, flags and the draft policy.

Each job takes a session and the folder holding the landed tables as
`<name>.parquet`, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landward.operators import matches, scoring
from landward.operators.spread import spread
from landward.session import load_stamp, load_user, read_table

NOTES = "patient_notes"
PATIENTS = "patient_information"


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, NOTES).select("note_id", "note_text"))


def _kind_job(kind: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return matches.matches_of_kind(_notes(spark, data_dir), "note_id", "note_text", kind)
    job.__name__ = f"extract_{kind}s"
    job.__doc__ = f"Every {kind} match in each clinical note (note_id, matches)."
    return job


extract_times = _kind_job("time")
extract_ips = _kind_job("ip")
extract_phones = _kind_job("phone")
extract_links = _kind_job("link")
extract_dates = _kind_job("date")
extract_emails = _kind_job("email")


def extract_all_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six match lists of each clinical note."""
    return matches.matches_wide(_notes(spark, data_dir), "note_id", "note_text")


def pattern_matches_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match in the clinical notes as a row: note_id, kind, position, match."""
    return matches.matches_long(_notes(spark, data_dir), "note_id", "note_text")


def top_matched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent matched texts of each kind across all notes."""
    long = matches.matches_long(_notes(spark, data_dir), "note_id", "note_text")
    return matches.top_values(long, "note_id", 10)


def pii_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six detector hit rates for every column of the patient table."""
    return scoring.hit_rates(spread(read_table(spark, data_dir, PATIENTS)))


def column_pii_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """max_rate and the 0.35-threshold flag for every column of the patient table."""
    return scoring.pii_flags(pii_hit_rates(spark, data_dir))


def draft_pii_policy(spark: SparkSession, data_dir: str, table: str = "Patient_Information",
                     user: str | None = None, stamp: int | None = None) -> DataFrame:
    """A first policy version for the patient table."""
    rates = pii_hit_rates(spark, data_dir)
    return scoring.draft_policy(rates, table, user or load_user(spark),
                                stamp if stamp is not None else load_stamp(spark))


def sampled_pii_hit_rates(spark: SparkSession, data_dir: str, min_rows: int = 10000) -> DataFrame:
    """Rates estimated from samples of at least `min_rows` rows of two large tables."""
    parts = [scoring.sampled_rates(spread(read_table(spark, data_dir, name)), name, min_rows)
             for name in ("bike_status", PATIENTS)]
    return parts[0].unionByName(parts[1])


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the patient table hold PII, and does the table need review?"""
    return draft_pii_policy(spark, data_dir, user="landward", stamp=0).select(
        "column_name", *scoring.RATE_COLUMNS, "pii_flag", "review_flag")



# Reference SQL (DuckDB dialect) for two detectors over a view named patient_notes.
# DuckDB's regex engine agrees with Java on these two patterns.
EXTRACT_IPS_SQL = (
    "SELECT note_id, coalesce(regexp_extract_all(note_text, '"
    + r"((25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
    + "', 0), []) AS matches FROM patient_notes")
EXTRACT_EMAILS_SQL = (
    "SELECT note_id, coalesce(regexp_extract_all(note_text, $$"
    + r"[a-z0-9!#$%&'*+/=?^_`{|}~-]+@([a-z0-9]+\.)+([a-z0-9]+)"
    + "$$, 0), []) AS matches FROM patient_notes")
