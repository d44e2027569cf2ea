"""Incident report CSV lines read into typed records.

The header names 13 fields; a field wrapped in double quotes may hold commas.
Lines are split at the commas that lie outside quotes, which keeps the whole
parse a per-row expression in the scan stage.  Lines that do not give a record
are kept apart with their line_id for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.functions.columns import SIGNED_INT, int64_or_null

# The header of an incident export, in field order.
INCIDENT_FIELDS = (
    "ID", "Case Number", "Date", "Block", "Primary Type", "Description", "Location Description",
    "Arrest", "Domestic", "District", "Latitude", "Longitude", "Location",
)
# Date format of the Date field.
INCIDENT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# Columns of a typed incident record.
RECORD_COLUMNS = (
    "line_id", "incident_id", "case_number", "occurred_at", "block", "primary_type", "description",
    "location_description", "arrest", "domestic", "district", "latitude", "longitude",
)
# Stands for the commas between fields while a line is split; a control character that text exports lack.
_FIELD_END = "\u0001"


def _text(field):
    return F.when(field == "", F.lit(None)).otherwise(field)


def _flag(field):
    lowered = F.lower(field)
    return F.when(lowered == "true", True).when(lowered == "false", False)


def _quoted_fields(line):
    """The fields of a CSV line: a comma separates fields when an even number of double quotes follows it."""
    def fields(parts):
        outside = lambda i: (F.size(parts) - 1 - i) % 2 == 0
        marked = F.transform(parts, lambda part, i: F.when(outside(i), F.replace(part, F.lit(","), F.lit(_FIELD_END))).otherwise(part))
        return F.split(F.array_join(marked, '"'), _FIELD_END, -1)

    # As a lambda argument, the parts are split off once and not again for each of them.
    return F.transform(F.array(F.split(line, '"', -1)), fields).getItem(0)


def split_records(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """(line_id, value, fields) with fields unquoted; quoted commas stay inside a field."""
    raw = lines.select(
        F.col(id_col).alias("line_id"),
        F.col(value_col).alias("value"),
        _quoted_fields(F.col(value_col)).alias("raw_fields"),
    )
    unquoted = F.transform(
        "raw_fields",
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.regexp_replace(F.substring(f, 2, 1_000_000_000), r'"\z', ""), '""', '"'),
        ).otherwise(f),
    )
    return raw.select("line_id", "value", unquoted.alias("fields"))


def parse_incident_records(lines: DataFrame, id_col: str = "line_id",
                           value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(records, rejected) of incident lines.

    A record has exactly the 13 header fields, an integer ID and a Date in
    ``INCIDENT_DATE_FORMAT``, read as UTC.
    Records keep the original text in ``value`` next to ``RECORD_COLUMNS``;
    rejected rows keep line_id and the original text.
    """
    split = split_records(lines, id_col, value_col)
    f = [F.col("fields").getItem(i) for i in range(len(INCIDENT_FIELDS))]
    incident_id = int64_or_null(f[0], SIGNED_INT)
    occurred = F.try_to_timestamp(F.concat(f[2], F.lit(" Z")), F.lit(f"{INCIDENT_DATE_FORMAT} X"))

    def number(field):
        value = field.try_cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)

    typed = split.select(
        "line_id",
        "value",
        (F.size("fields") == len(INCIDENT_FIELDS)).alias("_shape"),
        incident_id.alias("incident_id"),
        _text(f[1]).alias("case_number"),
        occurred.alias("occurred_at"),
        _text(f[3]).alias("block"),
        _text(f[4]).alias("primary_type"),
        _text(f[5]).alias("description"),
        _text(f[6]).alias("location_description"),
        _flag(f[7]).alias("arrest"),
        _flag(f[8]).alias("domestic"),
        f[9].try_cast("int").alias("district"),
        number(f[10]).alias("latitude"),
        number(f[11]).alias("longitude"),
    )
    ok = F.col("_shape") & F.col("incident_id").isNotNull() & F.col("occurred_at").isNotNull()
    records = typed.where(ok).drop("_shape")
    rejected = typed.where(~ok).select("line_id", "value")
    return records, rejected


def incident_duplicates(records: DataFrame) -> DataFrame:
    """(incident_id, copies, first_line_id, identical) for ids exported more than once.

    ``records`` carry the raw line in ``value``; ``identical`` compares the texts
    of all copies through their min and max, which aggregate partially, so an id
    repeated very often stays cheap.
    """
    return (
        records.groupBy("incident_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            (F.min("value") == F.max("value")).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )
