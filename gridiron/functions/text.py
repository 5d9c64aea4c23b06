"""Text cleaning and franchise-code consolidation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions._col import as_col

# Raw team codes that name the same franchise, and the code each consolidates to.
# Matching is on the exact raw text: no trimming and no case folding first.
FRANCHISE_ALIASES: dict[str, tuple[str, ...]] = {
    "JAX": ("JAC", "JAX"),
    "LAR/STL": ("STL", "LA", "SL"),
    "LAC/SD": ("SD", "LAC"),
    "ARI": ("ARI", "ARZ"),
    "OAK/LV": ("OAK", "LV"),
    "HOU": ("HST", "HOU"),
    "BLT": ("BAL", "BLT"),
    "CLE": ("CLE", "CLV"),
}


# White space of any kind: ASCII and the Unicode spaces, such as the no-break space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def trimmed(value) -> Column:
    """The text without white space of any kind at either end."""
    return F.btrim(as_col(value), F.lit(WHITE_SPACE))


def nullif_blank(value) -> Column:
    """Strip leading and trailing white space; empty text becomes NULL."""
    return F.nullif(trimmed(value), F.lit(""))


def franchise_code(value, aliases: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Consolidate a raw team code into its franchise code.

    Exact alias text maps to the franchise; anything else is trimmed, blank becomes
    NULL, and case is kept (``'jac'`` stays ``'jac'``, ``' JAC'`` becomes ``'JAC'``).
    """
    c = as_col(value)
    mapping = FRANCHISE_ALIASES if aliases is None else aliases
    expr = None
    for code, raw_codes in mapping.items():
        cond = c.isin(*raw_codes)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    fallback = nullif_blank(c)
    return fallback if expr is None else expr.otherwise(fallback)


def left_chars(value, n: int) -> Column:
    """The first ``n`` characters of the text; ``n = 0`` gives ``''``."""
    return F.left(as_col(value).cast("string"), F.lit(n))
