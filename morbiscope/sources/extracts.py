"""Diagnosis extracts: pipe-delimited text files with six fields per line and no quoting or padding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.functions.dates import parse_iso_date_or_null
from morbiscope.sources.exports import replacing
from morbiscope.sources.schemas import DIAGNOSIS_VALUE_COLUMNS

VALID = "valid"
# Line feeds, a leading byte order mark and null lines do not survive a text file round trip, so they are escaped.
ESCAPES = {"%": "%25", "\n": "%0A", "\ufeff": "%FF"}
NULL_LINE = "%00"


def read_lines(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read a folder of text files as (file_name, line_text) rows. Accepts LF and CRLF line endings by default."""
    lines = spark.read.schema("line_text string").text(
        folder, lineSep=line_separator or "\n"
    )
    text = (
        F.col("line_text")
        if line_separator
        else F.regexp_replace("line_text", r"\r\z", "")
    )
    return lines.select("_metadata.file_name", text.alias("line_text"))


def round_trip_text_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write `lines` to text files in `folder` and read them back, preserving each `line_text` exactly."""
    escaped = unescaped = F.col("line_text")
    for char, escape_sequence in ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape_sequence))
    for char, escape_sequence in reversed(ESCAPES.items()):
        unescaped = F.replace(unescaped, F.lit(escape_sequence), F.lit(char))
    replacing(lines.select(F.coalesce(escaped, F.lit(NULL_LINE))), folder).text(
        folder, lineSep="\n"
    )
    reloaded_lines = read_lines(lines.sparkSession, folder, "\n")
    return reloaded_lines.withColumn(
        "line_text", F.when(F.col("line_text") != NULL_LINE, unescaped)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding a validation `status` and six typed diagnosis columns (null for invalid lines).

    The first matching status applies, in order: blank, header, field_count, bad_person, bad_type, bad_date, valid.
    Empty fields become null and codes remain strings. Malformed lines never fail the job.
    """
    fields = F.col("_fields")
    person_id, type_id, start, end, code, vocabulary = (
        F.get(fields, index) for index in range(len(DIAGNOSIS_VALUE_COLUMNS))
    )
    status = (
        F.when(F.isnull("line_text") | (F.col("line_text") == ""), "blank")
        .when(person_id == "person_id", "header")
        .when(F.size(fields) != len(DIAGNOSIS_VALUE_COLUMNS), "field_count")
        .when(~person_id.rlike(r"\A[0-9]{1,18}\z"), "bad_person")
        .when(~type_id.rlike(r"\A[0-9]{0,9}\z"), "bad_type")
        .when(
            (F.isnull("_start") & (start != "")) | (F.isnull("_end") & (end != "")),
            "bad_date",
        )
        .otherwise(VALID)
    )
    type_id, code, vocabulary = (
        F.nullif(field, F.lit("")) for field in (type_id, code, vocabulary)
    )
    values = [person_id, type_id, F.col("_start"), F.col("_end"), code, vocabulary]
    typed_columns = [
        F.when(F.col("status") == VALID, value.try_cast(data_type)).alias(name)
        for value, (name, data_type) in zip(
            values, DIAGNOSIS_VALUE_COLUMNS.items(), strict=True
        )
    ]
    return (
        lines.withColumn("_fields", F.split("line_text", r"\|"))
        .withColumns(
            {
                "_start": parse_iso_date_or_null(start),
                "_end": parse_iso_date_or_null(end),
            }
        )
        # Unlike a projection, a generator is not inlined into downstream filters, so each line is validated only once.
        .withColumn("status", F.explode(F.array(status)))
        .select(*lines.columns, "status", *typed_columns)
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(F.col("status") == VALID)


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(F.col("status") != VALID)
