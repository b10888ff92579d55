"""Normalised forms of tax documents (CPF/CNPJ) used to match outcomes to debtors.

Two forms exist on purpose. Debtor documents are reduced to their ASCII digits;
documents typed into the contact-outcome log only lose '.', '-' and '/'. A logged
document with a stray space therefore matches nobody unless the symmetric
option is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_key(document: Column | str) -> Column:
    """Keep only ASCII 0-9; other Unicode digits are removed too. NULL stays NULL."""
    return F.regexp_replace(F.col(document) if isinstance(document, str) else document, "[^0-9]", "")


def strip_key(document: Column | str) -> Column:
    """Remove only '.', '-' and '/'; spaces and everything else stay. NULL stays NULL."""
    return F.translate(F.col(document) if isinstance(document, str) else document, ".-/", "")
