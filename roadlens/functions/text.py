"""Text standardisation expressions.

Source text arrives with mixed case, outer spaces, tabs and non-breaking spaces, empty strings and the source's
"not reported" sentinel. These expressions stay JVM-side (no Python UDF) so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source system's "not reported" marker.
SENTINEL = "NÃO INFORMADO"

# Code points with the Unicode White_Space property.
WHITESPACE_CHARS = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner spaces stay (a character-set trim, no regex)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Upper-case, then strip outer Unicode whitespace. Accents and inner spaces are kept."""
    return strip_unicode(F.upper(col_of(c)))


def standardise_text(c: Column | str) -> Column:
    """Null or '' becomes the sentinel, then :func:`clean_text`.

    Emptiness is tested before stripping, so whitespace-only text ends as ''.
    """
    c = col_of(c)
    return clean_text(F.when(c.isNull() | (c == F.lit("")), F.lit(SENTINEL)).otherwise(c))


def is_blank(c: Column | str) -> Column:
    """True for non-empty text made only of Unicode whitespace."""
    c = col_of(c)
    return (c != F.lit("")) & (strip_unicode(c) == F.lit(""))


def fallback_if_unreported(value: Column | str, fallback: Column | str) -> Column:
    """Use ``fallback`` when ``value`` is null or exactly the sentinel; any other spelling is kept."""
    value, fallback = col_of(value), col_of(fallback)
    return F.when(value.isNull() | (value == F.lit(SENTINEL)), fallback).otherwise(value)


def remove_spaces(c: Column | str) -> Column:
    """Remove every ASCII space, as road codes are written both 'SP 123' and 'SP123'."""
    return F.replace(col_of(c), F.lit(" "), F.lit(""))


def lighting_label(c: Column | str) -> Column:
    """Lit-road flag as published: true 'SIM', false 'NÃO', null the sentinel."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(SENTINEL)).when(c, F.lit("SIM")).otherwise(F.lit("NÃO"))
