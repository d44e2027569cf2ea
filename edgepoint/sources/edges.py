"""Follow-edge text parsing.

A follow line holds one or more ``a,b`` tokens separated by white space; ``a,b``
means account ``a`` follows account ``b``.  Three readings exist:

* ``parse_edges`` keeps every token with exactly two integer fields and drops the rest;
* ``parse_edges_strict`` fails the job on the first record without two integer fields;
* ``line_follow_keys`` reads whole lines and keeps malformed ones under a null key.

All parsing is per row and made of built-in expressions, so it runs inside the
scan stage with no shuffle; the result does not depend on how lines are split
into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepoint.functions.columns import (
    UNSIGNED_INT,
    comma_fields,
    int64_or_null,
    space_tokens,
    strip_trailing_commas,
    trim_space,
)

# Two integers with a comma between them, and any number of commas at the end.
_EDGE = r"^-?[0-9]+,-?[0-9]+,*\z"


def _line_tokens(lines: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """(line_id, token_no, token): the non-empty tokens of every line, numbered from 1."""
    tokens = lines.select(F.col(id_col).alias("line_id"), F.posexplode(space_tokens(F.col(value_col))).alias("pos", "token"))
    return tokens.where(F.col("token") != "").select("line_id", (F.col("pos") + 1).cast("int").alias("token_no"), "token")


def _edge_ends(token: Column) -> tuple[Column, Column]:
    """The two ids of a token that has the form of an edge, null where they don't fit in 64 bits."""
    second = F.substring_index(F.substring_index(token, ",", 2), ",", -1)
    return F.substring_index(token, ",", 1).try_cast("bigint"), second.try_cast("bigint")


def edge_tokens(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Every non-empty white-space token of every line with its parse.

    Columns: line_id, token_no (1-based), token, src, dst, is_edge.  ``src``/``dst``
    are null unless the token is an edge.
    """
    well_formed = F.col("token").rlike(_EDGE)
    src, dst = (F.when(well_formed, end) for end in _edge_ends(F.col("token")))
    parsed = _line_tokens(lines, id_col, value_col).select("line_id", "token_no", "token", src.alias("src"), dst.alias("dst"))
    return parsed.withColumn("is_edge", F.col("src").isNotNull() & F.col("dst").isNotNull())


def parse_edges(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Typed edges (line_id, token_no, src, dst), one per token of two integer ids.

    Tokens are matched once, in a filter; the ids of those left are cut out without patterns.
    """
    src, dst = _edge_ends(F.col("token"))
    edges = _line_tokens(lines, id_col, value_col).where(F.col("token").rlike(_EDGE))
    return edges.select("line_id", "token_no", src.alias("src"), dst.alias("dst")).where("src is not null and dst is not null")


def parse_edges_strict(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Typed edges where every record must start with two integer ids.

    Fields after the second are ignored.  A record with fewer than two fields or a
    non-integer id fails the whole job with an error naming its line_id; the check
    runs inside the scan stage, so nothing is collected to find it.
    """
    exploded = lines.select(
        F.col(id_col).alias("line_id"),
        F.posexplode(space_tokens(F.col(value_col))).alias("pos", "token"),
    ).where(F.col("token") != "")
    fields = comma_fields(F.col("token"))
    src = int64_or_null(fields.getItem(0))
    dst = F.when(F.size(fields) >= 2, int64_or_null(fields.getItem(1)))
    bad = src.isNull() | dst.isNull()
    failure = F.raise_error(F.concat(F.lit("malformed follow record at line_id "), F.col("line_id").cast("string"),
                                     F.lit(": "), F.col("token")))
    # The check is a filter, so it also runs when only some columns, or none, are asked for.
    return exploded.where(F.when(bad, failure.cast("boolean")).otherwise(F.lit(True))).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("token_no"), src.alias("src"), dst.alias("dst"))


def line_follow_keys(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per line: the followed id when the line is ``a,b``, else null.

    Trailing commas are stripped; the second field, trimmed of white space, must be
    unsigned ASCII digits that fit in 64 bits.  The first field is not checked.
    """
    fields = comma_fields(strip_trailing_commas(F.col(value_col)))
    second = trim_space(fields.getItem(1), r"\s")
    key = F.when(F.size(fields) == 2, int64_or_null(second, UNSIGNED_INT))
    return lines.select(key.alias("user_id"))


def validate_lines(tokens: DataFrame, lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Per-line outcome of edge parsing: tokens, edges, rejected and a status.

    ``tokens`` is the output of ``edge_tokens``.  Blank lines have no tokens, so
    the per-line counts are joined back to every line; both sides are keyed and
    partitioned by line_id, so the aggregation and the join share one shuffle.
    """
    per_line = tokens.groupBy("line_id").agg(
        F.count(F.lit(1)).cast("int").alias("tokens"),
        F.count(F.when(F.col("is_edge"), 1)).cast("int").alias("edges"),
    )
    counted = (
        lines.select(F.col(id_col).alias("line_id"))
        .join(per_line, "line_id", "left")
        .select(
            "line_id",
            F.coalesce("tokens", F.lit(0)).alias("tokens"),
            F.coalesce("edges", F.lit(0)).alias("edges"),
        )
        .withColumn("rejected", F.col("tokens") - F.col("edges"))
    )
    status = (
        F.when(F.col("tokens") == 0, "blank")
        .when(F.col("rejected") == 0, "ok")
        .when(F.col("edges") == 0, "rejected")
        .otherwise("partial")
    )
    return counted.withColumn("status", status)
