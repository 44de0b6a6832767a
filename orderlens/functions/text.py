"""Text cleaning expressions that stay inside Spark's generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact values that a feed uses to mean "no value"; matched case-sensitively, before trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters stripped from both ends of a value: the Unicode White_Space set
# plus the four information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the untrimmed value equals one of ``tokens`` exactly."""
    return F.when(~col.isin(*tokens), col)


def trim_blank(col: Column) -> Column:
    """Strip outer white space; a value that is then empty becomes null."""
    return F.nullif(F.btrim(col, F.lit(WHITESPACE)), F.lit(""))


def matched_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """The null token that ``col`` equals exactly, else null."""
    return F.when(col.isin(*tokens), col)
