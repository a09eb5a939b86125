"""Strict parsing of text fields. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointfold.functions.vectors import all_finite

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"

# The accepted format for each type. Spark's casts alone would also accept values such as
# "1d", "0x1p3", "NaN" or a date without a time.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a string, int, bigint, finite double or timestamp_ntz."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    matches_format = text.rlike(_PATTERNS_BY_TYPE[data_type])
    return F.when(
        all_finite(value) & matches_format if data_type == "double" else matches_format,
        value,
    )
