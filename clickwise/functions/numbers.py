"""Lenient reading of numeric text.

Producers send numbers as free text.  The lake keeps a number when the text,
after trimming control characters and spaces (code points up to U+0020) at
both ends, is an optional sign followed by ASCII digits with at most one
decimal point.  The value is truncated toward zero; anything else (exponents,
``NaN``, non-ASCII digits, empty text, values outside the column type) is NULL.

This is done with a regex guard in front of ``try_cast`` rather than a bare
cast: a bare ANSI cast raises on bad input, ``try_cast`` rejects ``'1.5'``,
and a malformed-input fast path keeps the cast cheap on dirty data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters trimmed around a numeric field: U+0000 .. U+0020.
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_PART = r"^(?<sign>[+-]?)(?<digits>[0-9]*).*$"

# A campaign id "reads as a number" when, trimmed of white space, it is a
# signed decimal with an optional fraction and exponent.
_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def lenient_number(text: Column, dtype: T.DataType) -> Column:
    """Read ``text`` as a number of ``dtype`` (int or bigint), or NULL."""
    trimmed = F.btrim(text, F.lit(_TRIM_CHARS))
    # Keep sign and integer digits; a leading 0 makes '', '-' and '.5' valid.
    integer_text = F.regexp_replace(trimmed, _INTEGER_PART, "${sign}0${digits}")
    return F.when(trimmed.rlike(_PLAIN_NUMBER), integer_text.try_cast(dtype))


def reads_as_campaign_number(campaign: Column, max_digits: int = 10) -> Column:
    """True when ``campaign`` reads as a number whose value, rounded half away
    from zero, has at most ``max_digits`` integer digits."""
    number_text = F.regexp_extract(campaign, _DECIMAL_TEXT, 1)
    value = number_text.try_cast(T.DecimalType(38, 18))
    limit = F.lit(10**max_digits).cast(T.DecimalType(38, 18)) - F.lit(0.5).cast(
        T.DecimalType(38, 18)
    )
    return (
        campaign.rlike(_DECIMAL_TEXT)
        & value.isNotNull()
        & (F.abs(value) < limit)
    )
