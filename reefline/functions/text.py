"""Cleaning of the free-text bleaching severity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings a CSV reader treats as missing; together with the empty string they
# mean "no severity given" (checked case-sensitively, before stripping).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The value that stands for "no bleaching".
HEALTHY_SEVERITY = "None"

# Unicode white space: ASCII controls \t \n \v \f \r, NEL and the separators.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x85\p{Z}]"
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the string or follows a non-letter.

    Every other letter is lower-cased; other characters stay.  The string is
    cut after each non-letter, so each piece starts a word.
    """
    pieces = F.split(col, r"(?<=\P{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                               F.lower(F.substring(p, 2, 1 << 30)))),
        "")


def normalize_severity(raw: Column) -> Column:
    """Cleaned severity: ``'None'`` for missing tokens, else stripped and title-cased."""
    missing = raw.isNull() | (raw == "") | raw.isin(*MISSING_TOKENS)
    return F.when(missing, F.lit(HEALTHY_SEVERITY)).otherwise(title_case(strip_unicode(raw)))


def severity_label(severity: Column) -> Column:
    """0 (healthy) for exactly ``'None'``, 1 (bleached) for any other value."""
    return F.when(severity == HEALTHY_SEVERITY, F.lit(0)).otherwise(F.lit(1))
