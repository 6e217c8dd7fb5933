"""Column expressions that clean and parse raw order-line text.

All are built-in Spark expressions (JVM side, whole-stage codegen), so the
cleaning of billions of lines never leaves the executors' JVMs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters stripped from both ends of every field:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that the order-line feed uses for a missing value (after stripping).
NULL_TOKENS = ["nan", "NaN", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "None"]

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

INTEGRAL_DECIMAL = r"^-?[0-9]+(\.0+)?$"

# A plain decimal number up to its 18th decimal.
LEADING_DECIMAL = r"^(-?[0-9]+(\.[0-9]{1,18})?)"

# Accepted date spellings; the time of day is dropped.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def null_tokens(stripped: Column) -> Column:
    """Empty text and the missing-value tokens become NULL; anything else is kept as is.

    A lookup in one array keeps the generated code short: with a comparison for
    each token and field, it is too long for the JVM to compile well. Text longer
    than any token needs no lookup.
    """
    missing = F.array(*[F.lit(token) for token in ["", *NULL_TOKENS]])
    longer = F.octet_length(stripped) > max(map(len, NULL_TOKENS))
    return F.when(longer | ~F.array_contains(missing, stripped), stripped)


def clean_text(col: Column) -> Column:
    """Strip white space; empty text and the missing-value tokens become NULL. Case is kept."""
    return null_tokens(strip_ws(col))


def parse_row_id(cleaned: Column) -> Column:
    """A plain decimal number with an integral value as bigint (``123.0`` is 123), else NULL."""
    return F.when(cleaned.rlike(INTEGRAL_DECIMAL), F.substring_index(cleaned, ".", 1).try_cast("bigint"))


# The warehouse money type decimal(14,2) holds amounts below this.
MONEY_LIMIT = 10**12
_SMALLEST = "-0.000000000000000001"
_LARGEST = "-10000000000000000000"


def parse_sales(cleaned: Column) -> Column:
    """Sales as an unrounded wide decimal; anything but a plain decimal number is NULL.

    The text decides the sign, so an amount below zero stays below zero however
    small or large it is. Decimals after the 18th are cut off, which never
    changes how an amount rounds to cents. An amount that rounds to more than
    the money type can hold is NULL, like a missing one.
    """
    value = F.regexp_extract(cleaned, LEADING_DECIMAL, 1).try_cast("decimal(38,18)")
    below_zero = cleaned.startswith("-") & cleaned.rlike("[1-9]")
    negative = F.coalesce(F.least(value, F.lit(_SMALLEST).cast("decimal(38,18)")), F.lit(_LARGEST).cast("decimal(38,18)"))
    fits = F.round(value, 2) < F.lit(MONEY_LIMIT)
    return F.when(cleaned.rlike(PLAIN_DECIMAL), F.when(below_zero, negative).when(fits, value))


def parse_amount(cleaned: Column, kind: str) -> Column:
    """A plain decimal number, of either sign, as the decimal type ``kind``; anything else is NULL."""
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast(kind))


def parse_date(cleaned: Column) -> Column:
    """``yyyy-MM-dd``, ``M/d/yyyy`` or ``yyyy-MM-dd HH:mm:ss`` as a date; impossible dates are NULL."""
    month, day = F.substring_index(cleaned, "/", 1), F.substring_index(F.substring_index(cleaned, "/", 2), "/", -1)
    return (
        F.when(cleaned.rlike(ISO_DATE), cleaned.try_cast("date"))
        .when(cleaned.rlike(US_DATE), F.concat_ws("-", F.substring_index(cleaned, "/", -1), month, day).try_cast("date"))
        .when(cleaned.rlike(ISO_DATETIME), cleaned.try_cast("timestamp_ntz").cast("date"))
    )


def round_cents(sales: Column) -> Column:
    """Round half up to cents as the warehouse money type."""
    return F.round(sales, 2).cast("decimal(14,2)")
