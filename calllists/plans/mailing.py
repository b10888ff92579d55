"""The two call-list jobs as one lazy plan each.

Campaign mailing: eligible positions, minus recently blocked debtors, merged
per identity (campaign, creditor, document, name) with up to 20 cleaned phones,
one row per identity and one file per campaign.

Negotiator mailing: the same, with the owning negotiator and the aging bucket
added to the identity, one file per (negotiator, campaign).

Suppression runs before the phone join: its key (the document) is part of the
identity, so dropping positions first is exact and shrinks the phone join.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.operators.eligibility import IDENTITY, debtor_positions
from calllists.operators.layout import drop_unkeyed_rows, keyed_rows, mailing_layout
from calllists.operators.ownership import negotiator_positions
from calllists.operators.phones import identity_phone_lists, rank_phones
from calllists.operators.suppression import split_suppressed, suppression_keys
from calllists.rules import Rules
from calllists.sources.tables import Tables

NEGOTIATOR_IDENTITY = IDENTITY + ["aging_bucket", "negotiator_name"]


@dataclasses.dataclass(frozen=True)
class MailingRun:
    """Lazy frames of one mailing run."""

    positions: DataFrame
    kept: DataFrame
    suppressed: DataFrame
    lists: DataFrame
    rows: DataFrame
    group_keys: tuple[str, ...]
    unkeyed: DataFrame | None = None

    def people(self) -> DataFrame:
        """The identity columns of ``rows``, one row each, worked out without the phone book."""
        identity = NEGOTIATOR_IDENTITY if "negociador" in self.group_keys else IDENTITY
        lines = self.kept.select(*identity).distinct().withColumn("phones", F.array().cast("array<string>"))
        return keyed_rows(mailing_layout(lines, 0, negotiator="negociador" in self.group_keys), list(self.group_keys))


def campaign_mailing(tables: Tables, rules: Rules, symmetric: bool = False) -> MailingRun:
    positions = debtor_positions(tables.installments, tables.persons, tables.campaigns, rules)
    keys = suppression_keys(tables.outcomes, rules, symmetric)
    kept, suppressed = split_suppressed(positions, keys)
    lists = identity_phone_lists(kept, rank_phones(tables.contacts), IDENTITY, rules)
    rows = keyed_rows(mailing_layout(lists, rules.phone_slots), ["campanha"])
    return MailingRun(positions, kept, suppressed, lists, rows, ("campanha",))


def negotiator_mailing(tables: Tables, rules: Rules, symmetric: bool = False) -> MailingRun:
    positions = negotiator_positions(
        tables.installments, tables.persons, tables.campaigns, tables.assignments, tables.operators, rules
    )
    keys = suppression_keys(tables.outcomes, rules, symmetric)
    kept, suppressed = split_suppressed(positions, keys)
    lists = identity_phone_lists(kept, rank_phones(tables.contacts), NEGOTIATOR_IDENTITY, rules)
    rows = keyed_rows(mailing_layout(lists, rules.phone_slots, negotiator=True), ["negociador", "campanha"])
    return MailingRun(
        positions, kept, suppressed, lists, rows, ("negociador", "campanha"), unkeyed=drop_unkeyed_rows(kept)
    )
