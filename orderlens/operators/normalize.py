"""Normalization of raw feed lines: null tokens, trimming, case and parsing.

Every rule and every output reads the columns produced here, so the text is
cleaned once per line and all later steps share one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.functions.numbers import parse_decimal
from orderlens.functions.text import NULL_TOKENS, null_token, trim_blank
from orderlens.schema import CONTENT_COLUMNS, EXTRA_COLUMNS, REQUIRED_COLUMNS

# Columns that identify where a line came from; never part of its content.
POSITION_COLUMNS = ("line_id", "file_name", "line_no")

NORMALIZED_COLUMNS = ("line_id",) + CONTENT_COLUMNS


def as_text(df: DataFrame, columns=CONTENT_COLUMNS) -> DataFrame:
    """Cast content columns to string and add absent optional ones as null.

    Typed inputs (an integer quantity, a float price) are then checked by the
    same text rules as a raw feed.
    """
    present = set(df.columns)
    out = df
    for name in columns:
        if name in present:
            out = out.withColumn(name, F.col(name).cast("string"))
        elif name in EXTRA_COLUMNS:
            out = out.withColumn(name, F.lit(None).cast("string"))
    return out


def raw_lines(feed: DataFrame, tokens=NULL_TOKENS, keep=POSITION_COLUMNS) -> DataFrame:
    """Position columns plus ``raw``, the content as sent after null tokens.

    ``raw`` is a struct of the twelve content columns before trimming; two
    lines are exact repeats when their ``raw`` structs are equal (nulls
    equal).  Every normalized value is a function of ``raw``.
    """
    text = as_text(feed)
    raw = {name: null_token(F.col(name), tokens) for name in CONTENT_COLUMNS}
    carried = [F.col(c) for c in keep if c in text.columns]
    return text.select(*carried, F.struct(*[raw[name].alias(name) for name in CONTENT_COLUMNS]).alias("raw"))


def _normalized(lines: DataFrame, others: list[Column], raw: dict[str, Column]) -> DataFrame:
    """``others`` plus the twelve normalized content columns computed from ``raw``.

    Two projections: the trimmed texts first, then the parsed values, so each
    trimmed value is computed once even though the date parser reads it for
    every accepted layout.
    """
    trimmed = lines.select(
        *others,
        *[trim_blank(raw[name]).alias(f"_t_{name}") for name in REQUIRED_COLUMNS],
        *[raw[name].alias(f"_t_{name}") for name in EXTRA_COLUMNS],
    )
    values = {name: F.col(f"_t_{name}") for name in CONTENT_COLUMNS}
    values["status"] = F.lower(values["status"])
    values["order_date"] = parse_order_date(values["order_date"])
    values["quantity"] = parse_decimal(values["quantity"])
    values["unit_price"] = parse_decimal(values["unit_price"])
    kept = [F.col(c) for c in trimmed.columns if not c.startswith("_t_")]
    return trimmed.select(*kept, *[values[name].alias(name) for name in CONTENT_COLUMNS])


def with_normalized(lines: DataFrame) -> DataFrame:
    """Add the twelve normalized content columns computed from ``raw``."""
    others = [F.col(c) for c in lines.columns if c not in CONTENT_COLUMNS]
    return _normalized(lines, others, {name: F.col(f"raw.{name}") for name in CONTENT_COLUMNS})


def normalize_lines(feed: DataFrame, tokens=NULL_TOKENS, keep=POSITION_COLUMNS) -> DataFrame:
    """Normalized feed lines plus ``raw`` (see ``raw_lines``).

    The normalized columns don't depend on ``raw``, so a job that never looks
    at the raw content doesn't build it.
    """
    text = as_text(feed)
    raw = {name: null_token(F.col(name), tokens) for name in CONTENT_COLUMNS}
    whole = F.struct(*[raw[name].alias(name) for name in CONTENT_COLUMNS]).alias("raw")
    return _normalized(text, [*[F.col(c) for c in keep if c in text.columns], whole], raw)


def normalized_orders(feed: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row per feed line with its normalized values, keyed by ``line_id``."""
    return normalize_lines(feed, tokens).select(*NORMALIZED_COLUMNS)
