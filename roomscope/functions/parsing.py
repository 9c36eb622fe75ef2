"""Lenient number parsing for raw text columns.

Scraped exports hold numbers as text with currency signs, thousands
separators, blanks and junk. These expressions turn such text into numbers
without ever failing the job: anything that is not a plain decimal number
becomes NULL. A regular expression gates the cast, so the accepted syntax is
exactly the documented one and does not depend on what the JVM's number
parser happens to accept (``Infinity``, ``1d``, hex floats).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also let a line break follow.
# Optional sign, digits with an optional fraction (or a bare fraction), an
# optional exponent; spaces may surround the number.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Optional sign and digits only; spaces may surround the number.
INT64_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Read decimal text as a double; NULL for blanks, junk and NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_int64(c: Column | str) -> Column:
    """Read integer text as a 64-bit integer; NULL when invalid or out of range.

    ``123.0`` and ``n/a`` are not integers and give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT64_PATTERN), F.trim(c).try_cast("bigint"))


def parse_price(c: Column | str) -> Column:
    """Read price text such as ``$1,250.00``: drop every ``$`` and ``,``, then parse."""
    return parse_decimal(F.translate(_col(c), "$,", ""))


def with_sentinel(c: Column, sentinel: float | None) -> Column:
    """Replace NULL by ``sentinel`` when one is given."""
    if sentinel is None:
        return c
    return F.coalesce(c, F.lit(float(sentinel)))
