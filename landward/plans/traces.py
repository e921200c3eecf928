"""Where patients' contact details turn up outside the patient table, for access and erasure requests."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landward.functions.patterns import extract
from landward.operators.records import cells
from landward.plans.loads import ascii_lower
from landward.sources.records import landed_records

#: What a host can be made of, and what can stand before the @ of an address.
HOST = ascii_letters + digits + ".-"
MAILBOX = HOST + "_+"
#: Any match of the phone detector with ten digits or more holds this.
TEN_DIGITS = r"\d{3}\W*+\d{3}\W*+\d{4}"
PHONE_DIGITS = 10


def _last_digits(number: Column) -> Column:
    """The last ten digits of a phone number; null if it has fewer."""
    found = F.regexp_replace(number, "[^0-9]", "")
    return F.when(F.length(found) >= PHONE_DIGITS, F.substring(found, -PHONE_DIGITS, PHONE_DIGITS))


def _address(before: Column, after: Column) -> Column:
    """The address around an @, in lower case: the end of the text before it and the start of the text after it."""
    mailbox = F.substring(before, F.length(F.rtrim(before, F.lit(MAILBOX))) + 1, F.length(before))
    host = F.substring(after, F.lit(1), F.length(after) - F.length(F.ltrim(after, F.lit(HOST))))
    return ascii_lower(F.concat(mailbox, F.lit("@"), F.rtrim(host, F.lit(".-"))))


def _of_kind(kind: str, values: Column) -> Column:
    """The distinct values of an array as structs of kind and identifier."""
    return F.transform(F.array_distinct(F.array_compact(values)), lambda value: F.struct(
        F.lit(kind).alias("kind"), value.alias("identifier")))


def text_identifiers(text: str) -> Column:
    """Every e-mail address (in lower case) and phone number (its last ten digits) in a text, each once."""
    # Addresses are cut out by plain text functions: searching for them by a pattern takes several times as long.
    parts = F.split(text, "@")
    found = F.zip_with(parts, F.slice(parts, 2, F.size(parts)), _address)  # null for the last part
    none = F.array().cast("array<string>")
    addresses = F.coalesce(F.when(F.contains(F.col(text), F.lit("@")), found), none)
    numbers = F.coalesce(F.when(F.col(text).rlike(TEN_DIGITS), F.transform(extract(text, "phone"), _last_digits)), none)
    return F.explode(F.concat(_of_kind("email", addresses), _of_kind("phone", numbers)))


def patient_identifiers(patients: DataFrame) -> DataFrame:
    """(kind, identifier, patient_count) for the e-mail addresses and phone numbers of the patient table."""
    own = F.concat(_of_kind("email", F.array(ascii_lower(F.trim("Email_Address")))),
                   _of_kind("phone", F.array(_last_digits(F.col("Phone_Number")))))
    return (patients.select("Patient_ID", F.explode(own).alias("found")).groupBy("found.kind", "found.identifier")
            .agg(F.count_distinct("Patient_ID").alias("patient_count")))


def find_traces(patients: DataFrame, texts: DataFrame) -> DataFrame:
    """Each patient's e-mail address or phone number in each place that holds it, however often.

    `texts` has place, place_id and text; a place may have many texts, and nothing is matched across
    two of them. An address counts if it is all that stands around its @; a phone number if the last
    ten digits of what the phone detector finds are the same. patient_count is the number of patients that share the identifier.
    Null texts hold nothing.
    """
    found = texts.select("place", "place_id", text_identifiers("text").alias("found")).select(
        "found.kind", "found.identifier", "place", "place_id")
    return (found.join(patient_identifiers(patients), ["kind", "identifier"])
            .groupBy("kind", "identifier", "place", "place_id").agg(F.first("patient_count").alias("patient_count")))


def lake_texts(notes: DataFrame, documents: DataFrame, manifest: DataFrame) -> DataFrame:
    """(place, place_id, text) of all notes, readable documents and values in landed table files."""
    values = cells(landed_records(manifest), ["file_id"]).filter("value is not null")
    parts = [notes.select(F.lit("note").alias("place"), F.col("note_id").alias("place_id"), F.col("note_text").alias("text")),
             documents.filter("status = 'ok'").select(F.lit("file"), "file_id", "text"),
             values.select(F.lit("file"), "file_id", "value")]
    return parts[0].union(parts[1]).union(parts[2])
