"""Text cleansing expressions.

Every function takes and returns a ``Column`` so it runs inside Spark's
generated code on whole tables.  "Whitespace" means Unicode white space as
Python's ``str.isspace`` defines it (29 characters), because the exports are
cleaned by that rule: Spark's own ``trim`` only removes the ASCII space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point for which str.isspace() is true, derived from the rule
# rather than typed out.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Java regex character class matching one whitespace character.
WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]"

# A word of a title starts after any character that is neither a letter nor
# a decimal digit; splitting after such a character keeps it on the left part.
_TITLE_WORD_BREAK = r"(?<=[^\p{L}\p{Nd}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or whitespace-only text."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def strip_blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn an empty result into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """Turn exactly '' into NULL, leaving padding alone."""
    return F.nullif(_col(c), F.lit(""))


def fill_default_text(c: Column | str, default: str) -> Column:
    """NULL or '' becomes ``default``; any other text, even a lone space, stays."""
    return F.coalesce(empty_to_null(c), F.lit(default))


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    A word starts after any character that is not a letter or digit, so
    ``d'x-markt OUTLET`` becomes ``D'X-Markt Outlet`` (Spark's ``initcap``
    only breaks words at spaces).
    """
    parts = F.split(F.lower(_col(c)), _TITLE_WORD_BREAK)
    capitalised = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))


def normalize_status(c: Column | str) -> Column:
    """Strip and lower-case an order status; blank becomes NULL."""
    return F.lower(strip_blank_to_null(c))


def name_match_key(c: Column | str) -> Column:
    """Key that ignores case, token order and extra white space in a name.

    Lower-cases, splits on runs of white space, sorts the tokens by code
    point and joins them with one space.  Accents, punctuation and repeated
    tokens are kept.  A blank name gives ''; NULL gives NULL.  All white space
    becomes the ASCII space first, as splitting at one plain character needs
    no regular expression.
    """
    spaced = F.translate(F.lower(_col(c)), WHITESPACE, " " * len(WHITESPACE))
    tokens = F.array_remove(F.split(spaced, " "), "")
    return F.array_join(F.sort_array(tokens), " ")
