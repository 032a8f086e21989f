"""Raw query responses: JSON text that is taken whole or set aside whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Whole numbers may be written as 5, 5.0 or 5e0, which only a decimal reads alike.
ANY_NUMBER = T.DecimalType(38, 6)


def judge_responses(responses: DataFrame, record: T.StructType, key: str, body: str = "body") -> DataFrame:
    """Adds ``records``, the parsed elements of a sound body, and ``reason``, why another one is unsound (null if sound).

    A sound body is one complete JSON list, maybe empty, of objects with a ``key``. Fields are read by the declared
    ``record`` schema; unknown ones are ignored and absent ones are null. Parsers stop at the end of the first value, so
    the body is also read inside an object and inside a list: only a single whole value fits into both.
    """
    read_as = T.StructType([T.StructField(f.name, ANY_NUMBER if isinstance(f.dataType, T.LongType) else f.dataType) for f in record])
    inside = T.StructType([T.StructField("v", T.ArrayType(read_as))])
    keys = T.ArrayType(T.ArrayType(T.StructType([T.StructField(key, T.StringType())])))
    parsed = F.from_json(F.concat(F.lit('{"v":'), F.col(body), F.lit("}")), inside, STRICT_JSON).getField("v")
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), keys, STRICT_JSON)
    judged = responses.withColumn("_parsed", parsed).withColumn("_listed", listed)
    reason = (
        F.when(F.trim(F.coalesce(body, F.lit(""))) == "", "empty")
        .when(~F.regexp_replace(body, r"^\s+", "").startswith("["), "not a list of records")
        .when(F.col("_parsed").isNull() | F.col("_listed").isNull() | (F.size("_listed") != 1), "cut off or not valid JSON")
        .when(~F.forall("_parsed", lambda r: r.isNotNull() & r.getField(key).isNotNull()), "a record without an id"))
    typed = F.transform("_parsed", lambda r: F.struct(*[r.getField(f.name).cast(f.dataType).alias(f.name) for f in record]))
    return judged.withColumn("reason", reason).withColumn("records", F.when(F.col("reason").isNull(), typed)).drop("_parsed", "_listed")
