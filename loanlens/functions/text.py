"""Text normalisation for categorical values.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only splits on
white space, so both are rebuilt from regular expressions here: strip every
Unicode white-space character (tabs and no-break spaces included), then give
each maximal run of letters an upper-case first letter and lower-case rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: Java's \s, the Unicode
# separators (spaces, no-break spaces, line and paragraph separators), the
# ASCII file/group/record/unit separators and NEL.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

_STRIP = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_RUNS = r"(\p{L}+|\P{L}+)"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def standardize_text(c: Column, missing: str | None = "Nan") -> Column:
    """Strip and title-case; a missing value becomes ``missing`` (kept NULL if None)."""
    out = title_case(strip_ws(c))
    return out if missing is None else F.coalesce(out, F.lit(missing))
