"""Coordinate lines, incident CSV lines and K-value lines.

* ``parse_points``: one ``latitude,longitude`` point per line, decimals with
  optional sign and exponent, white space around fields allowed;
* ``parse_points_lenient``: several points per line separated by single spaces,
  only plain decimals, each token kept or dropped whole;
* ``extract_coordinates``: the trailing ``"(lat, lon)"`` location of an incident line;
* ``parse_k_values``: the cluster counts to try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.functions.columns import (
    DECIMAL_NUMBER,
    PLAIN_DECIMAL,
    UNSIGNED_INT,
    comma_fields,
    finite_double_or_null,
    int64_or_null,
    strip_trailing_commas,
    trim_space,
)

# Characters removed from the two location fields of an incident line.
LOCATION_PUNCTUATION = '"()'


def parse_points(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """(id, latitude, longitude) for lines with exactly two decimal fields."""
    fields = comma_fields(strip_trailing_commas(F.col(value_col)))
    lat = finite_double_or_null(trim_space(fields.getItem(0), r"\s"), DECIMAL_NUMBER)
    lon = finite_double_or_null(trim_space(fields.getItem(1), r"\s"), DECIMAL_NUMBER)
    parsed = lines.select(
        F.col(id_col).alias("id"),
        F.when(F.size(fields) == 2, lat).alias("latitude"),
        F.when(F.size(fields) == 2, lon).alias("longitude"),
    )
    return parsed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def parse_points_lenient(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """(line_id, point_no, latitude, longitude): every plain-decimal pair token of a line.

    Tokens are split at single spaces and numbered from 1, empty tokens included.
    """
    exploded = lines.select(
        F.col(id_col).alias("line_id"),
        F.posexplode(F.split(F.col(value_col), " ", -1)).alias("pos", "token"),
    )
    fields = comma_fields(F.col("token"))
    two = F.size(fields) == 2
    lat = F.when(two, finite_double_or_null(fields.getItem(0), PLAIN_DECIMAL))
    lon = F.when(two, finite_double_or_null(fields.getItem(1), PLAIN_DECIMAL))
    parsed = exploded.select(
        "line_id",
        (F.col("pos") + 1).cast("int").alias("point_no"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )
    return parsed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def extract_coordinates(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """(line_id, latitude, longitude) from lines whose last comma field holds ')'.

    Fields are split at every comma, quotes ignored, trailing empty fields dropped;
    the last two fields lose their quotes and parentheses and must read as finite
    decimal numbers.
    """
    fields = comma_fields(strip_trailing_commas(F.col(value_col)))
    n = F.size(fields)
    last = F.element_at(fields, -1)

    def number(field):
        cleaned = trim_space(F.translate(field, LOCATION_PUNCTUATION, ""), r"\s")
        return finite_double_or_null(cleaned, DECIMAL_NUMBER)

    qualifies = (n >= 2) & last.contains(")")
    parsed = lines.select(
        F.col(id_col).alias("line_id"),
        F.when(qualifies, number(F.element_at(fields, -2))).alias("latitude"),
        F.when(qualifies, number(last)).alias("longitude"),
    )
    return parsed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def parse_k_values(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(k): distinct positive integers among the trimmed lines; other lines are skipped."""
    text = trim_space(F.col(value_col), r"\s")
    k = int64_or_null(text, UNSIGNED_INT)
    return (
        lines.select(k.alias("k"))
        .where((F.col("k") > 0) & (F.col("k") <= F.lit(2**31 - 1)))
        .select(F.col("k").cast("int"))
        .distinct()
    )
