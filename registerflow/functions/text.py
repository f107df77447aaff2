"""Parse application numbers from user input or extracted text."""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_substr, translate, when

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ASCII_DIGITS_PATTERN = r"\A[0-9]++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def ascii_digits(text: Column) -> Column:
    """Strip `text` and normalize it to ASCII digits. Return null unless it consists of Unicode decimal digits."""
    normalized = translate(strip(text), *digit_alphabets())
    return when(text.rlike(ASCII_DIGITS_PATTERN), text).otherwise(
        regexp_substr(normalized, lit(ASCII_DIGITS_PATTERN))
    )


@cache
def digit_alphabets() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents as a pair of strings."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)
