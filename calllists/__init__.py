"""Outbound call lists from receivables data, built as Spark DataFrame plans.

The package selects overdue debtors, ages their debt, drops anyone with an open
payment agreement or a recent blocking contact outcome, ranks and cleans their
phone numbers, attaches the owning negotiator and lays the result out as
per-campaign or per-negotiator mailing files, or as validated contact batches
with delivery receipts for a dialer.

Layout:

* ``functions`` - ``Column`` helpers (document keys, phone cleaning, aging, file names, JSON).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources`` / ``sinks`` - declared-schema readers, snapshot and CSV writers.
* ``plans`` - the two mailing jobs and one ``(spark, base_dir)`` job per report.
* ``streaming`` - Structured Streaming upkeep of the contact-outcome log.
"""

from calllists.rules import Rules

__all__ = ["Rules"]
