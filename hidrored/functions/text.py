"""Zone-name normalisation as a JVM-side column expression.

Raw feeds spell a borough with or without accents (precomposed or as a base
letter plus combining mark), in any case, with tabs and repeated spaces. The
normalised form is: Unicode-decomposed, combining marks dropped, upper case,
every white-space run made one space, trimmed. ``Ñ`` becomes ``N``.

Spark has no Unicode-normalisation function, so precomposed letters are
mapped to their base letter with ``translate`` over a table derived from the
Unicode database (every BMP character whose canonical decomposition is one
base character followed only by combining marks), and marks that arrive
already decomposed are removed with ``\\p{M}``. Everything stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: accented letter -> base letter."""
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) < 2 or unicodedata.combining(dec[0]):
            continue
        if all(unicodedata.combining(m) for m in dec[1:]):
            src.append(ch)
            dst.append(dec[0])
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Drop accent marks, precomposed or combining."""
    src, dst = accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}+", "")


def collapse_spaces(col: Column) -> Column:
    """Every run of white space (tabs, Unicode spaces) made one space, then trimmed."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def normalize_text(col: Column | str) -> Column:
    """Normalised zone spelling. Null stays null and empty text stays empty."""
    if isinstance(col, str):
        col = F.col(col)
    return collapse_spaces(F.upper(strip_accents(col)))


def normalize_python(text: str | None) -> str | None:
    """The same normalisation in plain Python, for checks on small inputs."""
    if text is None:
        return None
    dec = unicodedata.normalize("NFD", text)
    base = "".join(ch for ch in dec if not unicodedata.combining(ch))
    return " ".join(base.upper().split())
