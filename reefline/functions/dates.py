"""Parsing of typed observation dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by THH:MM:SS with a valid clock time.
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def observation_date(raw: Column) -> Column:
    """The calendar day of a typed date, or NULL when it is not a valid one.

    Only the exact shapes of ``DATE_PATTERN`` are accepted, with no surrounding
    space, and the day must exist (no 2019-02-30, no month 13): the strict
    ``try_to_date`` parse returns NULL for those instead of failing.
    """
    shaped = F.coalesce(raw.rlike(DATE_PATTERN), F.lit(False))
    return F.when(shaped, F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd"))


def observation_month(raw: Column) -> Column:
    """Month 1-12 of a valid typed date, else NULL."""
    return F.month(observation_date(raw))
