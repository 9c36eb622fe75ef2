"""Text normalisation and tokenisation of descriptions and amenity sets.

The rules follow Java's ``String.split`` conventions: leading and inner
empty tokens are kept, trailing ones are dropped, an empty text splits into
one empty token and a text made only of separators splits into nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive description normalisation: Unicode letters
# (general category L) and the plain space.
NOT_LETTER_OR_SPACE = r"[^\p{L} ]"

# Characters that survive amenity cleaning: letters, the space and the comma.
NOT_LETTER_SPACE_OR_COMMA = r"[^\p{L} ,]"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Delete all but letters and spaces, then lower-case; NULL reads as ''.

    ``'Cozy 2-bed, near park!'`` becomes ``'cozy bed near park'`` and
    ``'Café WI-FI'`` becomes ``'café wifi'``. Spaces are not collapsed.
    """
    return F.lower(F.regexp_replace(F.coalesce(_col(c), F.lit("")), NOT_LETTER_OR_SPACE, ""))


def _split_keep_inner(text: Column, sep: str, trailing: Column) -> Column:
    """Split ``text`` on ``sep`` with trailing empty items removed.

    ``trailing`` is ``text`` with its trailing separators stripped.
    """
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(trailing, sep, -1))
    )


def tokenize(normalized: Column | str, drop_empty: bool = False) -> Column:
    """Split normalised text on single spaces.

    ``''`` gives ``['']``; ``'   '`` gives ``[]``; ``' a  b  '`` gives
    ``['', 'a', '', 'b']``. With ``drop_empty`` the empty tokens are removed.
    """
    text = _col(normalized)
    tokens = _split_keep_inner(text, " ", F.rtrim(text))
    return F.filter(tokens, lambda t: t != "") if drop_empty else tokens


def amenity_list(c: Column | str) -> Column:
    """Turn an amenity set literal into lower-case names.

    Everything but letters, spaces and commas is deleted, the rest is
    lower-cased and split on commas. ``'{TV,"Cable TV"}'`` gives
    ``['tv', 'cable tv']``; ``'{}'`` gives ``['']``; ``'{1,2}'`` gives ``[]``.
    Items are neither trimmed nor de-duplicated. NULL reads as ''.
    """
    text = F.lower(F.regexp_replace(F.coalesce(_col(c), F.lit("")), NOT_LETTER_SPACE_OR_COMMA, ""))
    return _split_keep_inner(text, ",", F.regexp_replace(text, ",+$", ""))
