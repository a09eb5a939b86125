"""Shared column expressions for text, arrays and whole rows."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_lines(text: Column | str) -> Column:
    """Split text into lines. Null or empty text yields one empty line."""
    return F.split(text_or_empty(text), "\n")


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash. An 8-byte hash would collide at a few billion values."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return inclusive prefix sums. Doubling the stride at each step avoids an array copy per element."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add temporary ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unpack_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Reverse ``pack_columns`` and add the output ``columns``, replacing input columns with the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")
