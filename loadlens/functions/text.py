"""Text folding expressions: white space, case, accents and shifts.

Spark has no Unicode normalisation function, so accents are removed with a
``translate`` table built once on the driver from Python's ``unicodedata``
(every precomposed letter whose canonical decomposition is one base letter
plus combining marks maps to that base letter), followed by a regular
expression that drops any remaining combining mark.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, trimmed from both ends of a text.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_INNER_SPACE = r"(?U)\s+"
_COMBINING = r"\p{M}+"

# Normalised shift codes: spellings of morning and of afternoon.
MORNING_SPELLINGS = ("M", "MANANA", "AM")
AFTERNOON_SPELLINGS = ("T", "TARDE", "PM")


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Source and target strings for ``translate`` that strip accents."""
    src, dst = [], []
    for code in range(0x00C0, 0x2000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if decomposed != ch and len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_edges(col: Column) -> Column:
    """Remove Unicode white space at both ends (plain ``trim`` only removes spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def strip_accents(col: Column) -> Column:
    """Decompose accented letters and drop the combining marks."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col, src, dst), _COMBINING, "")


def fold_text(col: Column, collapse_inner: bool = False) -> Column:
    """Trim Unicode white space, upper-case and remove accents.

    With ``collapse_inner`` inner runs of white space become one space.
    """
    out = strip_accents(F.upper(strip_edges(col)))
    if collapse_inner:
        out = F.regexp_replace(out, _INNER_SPACE, " ")
    return out


def normalize_shift(col: Column) -> Column:
    """Normalised shift code: 'M' for morning, 'T' for afternoon.

    NULL gives ''. Any other text is returned trimmed, upper-cased and
    without accents.
    """
    cleaned = fold_text(col)
    codes = F.create_map(
        *[x for s in MORNING_SPELLINGS for x in (F.lit(s), F.lit("M"))],
        *[x for s in AFTERNOON_SPELLINGS for x in (F.lit(s), F.lit("T"))],
    )
    # The folded text is computed once: a lookup, then itself, then '' for NULL.
    return F.coalesce(F.try_element_at(codes, cleaned), cleaned, F.lit(""))


def shift_priority(shift_norm: Column) -> Column:
    """Rank of a shift when choosing a day's session: afternoon, morning, other."""
    return F.when(shift_norm == "T", 2).when(shift_norm == "M", 1).otherwise(0)


def shift_label(shift_norm: Column, raw_shift: Column) -> Column:
    """Display label of a session shift: 'Mañana', 'Tarde' or the raw text."""
    return (
        F.when(shift_norm == "M", F.lit("Mañana"))
        .when(shift_norm == "T", F.lit("Tarde"))
        .otherwise(raw_shift)
    )
