"""Render typed values as text for column-level change reports.

Strings pass unchanged; dates render as yyyy-MM-dd, timestamps as
yyyy-MM-dd HH:mm:ss, booleans as true/false, and doubles as the shortest plain
decimal that reads back to the same value (no exponent, no trailing '.0').
Null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` once (a one-element ``transform``), keeping the expression tree linear."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shortest_text(d: Column) -> Column:
    """A double's text with the fewest significant digits that read back as the same double.

    Spark's text form of a double is Java's, which on Java releases before 19
    sometimes carries one digit more than needed (4.9E-324 for 5E-324). The
    correctly rounded forms one and two digits shorter are tried, and the
    shortest that parses back exactly is kept; otherwise Java's text is.
    """
    java = d.cast("string")
    mantissa = F.regexp_replace(F.substring_index(java, "E", 1), r"[-.]", "")
    sig = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))

    def rounded(m: Column) -> Column:
        return F.printf(F.concat(F.lit("%."), F.greatest(m - 1, F.lit(0)).cast("string"), F.lit("E")), d)

    def reads_back(text: Column, m: Column) -> Column:
        return (m >= 1) & (text.cast("double") == d)

    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))) & (d != 0)
    two, one = rounded(sig - 2), rounded(sig - 1)
    return (F.when(~finite, java).when(reads_back(two, sig - 2), two).when(reads_back(one, sig - 1), one)
            .otherwise(java))


def plain_number(d: Column) -> Column:
    """A double as its shortest round-trip digits written without an exponent.

    The shortest text (``shortest_text``) may use scientific notation (1.0E7,
    1.0E-5); the mantissa's digits are shifted by the exponent to place the
    decimal point, then trailing zeros are removed.
    """

    def split(s: Column) -> Column:
        a = F.regexp_replace(s, "^-", "")
        mant = F.substring_index(a, "E", 1)
        exp = F.when(a.contains("E"), F.substring_index(a, "E", -1).cast("int")).otherwise(F.lit(0))
        return F.struct(
            s.startswith("-").alias("neg"),
            F.regexp_replace(mant, r"\.", "").alias("digits"),
            (F.when(F.instr(mant, ".") > 0, F.instr(mant, ".") - 1).otherwise(F.length(mant)) + exp).alias("point"),
            (F.isnan(F.lit(None).cast("double")) | a.startswith("Infinity") | a.startswith("NaN")).alias("special"),
            s.alias("s"),
        )

    def place(p: Column) -> Column:
        digits, point = p["digits"], p["point"]
        n = F.length(digits)
        body = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
            .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
        )
        return F.struct(p["neg"].alias("neg"), body.alias("body"), p["special"].alias("special"), p["s"].alias("s"))

    def tidy(p: Column) -> Column:
        body = p["body"]
        trimmed = F.when(body.contains("."), F.regexp_replace(F.regexp_replace(body, "0+$", ""), r"\.$", "")).otherwise(body)
        trimmed = F.regexp_replace(trimmed, "^0+([0-9])", "$1")
        signed = F.when(p["neg"], F.concat(F.lit("-"), trimmed)).otherwise(trimmed)
        return F.when(p["special"], p["s"]).otherwise(signed)

    staged = _let(_let(_let(shortest_text(d), split), place), tidy)
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(staged)


def as_text(c: Column, data_type: T.DataType) -> Column:
    """Render a column of the given type as text, null staying null."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, T.BooleanType):
        return F.when(c.isNull(), F.lit(None).cast("string")).when(c, F.lit("true")).otherwise(F.lit("false"))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return plain_number(c.cast("double"))
    return c.cast("string")
