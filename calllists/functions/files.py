"""Mailing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_file_name(name: Column) -> Column:
    """Turn '/', '\\' and ':' into '-' so the name is a single path component."""
    return F.translate(name, "/\\:", "---")


def mailing_base_name(campaign: Column, run_date: str, negotiator: Column | None = None) -> Column:
    """'Mailing {campaign} - [{negotiator} - ]{run_date}.csv', sanitised."""
    parts = [F.lit("Mailing "), campaign, F.lit(" - ")]
    if negotiator is not None:
        parts += [negotiator, F.lit(" - ")]
    parts += [F.lit(f"{run_date}.csv")]
    return sanitize_file_name(F.concat(*parts))
