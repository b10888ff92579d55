"""One job per report or list, each a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the operational tables as
``{base_dir}/{table}.parquet``. Every job returns a DataFrame. Most are
lazy; some run Spark jobs while building (stored intermediate results that cut
lineage, models that are fitted), and jobs
that write files or tables do so under a fresh folder of the session's shared
checkpoint location (or a folder the caller names) and return what they
wrote, read back.

The run clock is ``calllists.as_of`` from the session, else the default in
``calllists.rules``.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calllists.functions.clock import at
from calllists.operators import (
    approx,
    attempts,
    components,
    contacts,
    coverage,
    delivery,
    dialer,
    eligibility,
    identity,
    manifest,
    outcome_stats,
    ownership,
    phones,
    propensity,
    quality,
    reports,
    sampling,
    suppression,
)
from calllists.plans import mailing
from calllists.plans import publish as publishing
from calllists.rules import TRAILING_SPACES_IGNORED, rules_for
from calllists.sinks import mailing_csv
from calllists.sources import lake
from calllists.sources import mailing_csv as mailing_csv_source
from calllists.sources.tables import Tables, table_path
from calllists.streaming import outcomes as outcome_streams
from calllists.workspace import fresh_folder, stored


def _ctx(spark: SparkSession, base_dir: str):
    return Tables(spark, base_dir), rules_for(spark)


# --- eligibility -----------------------------------------------------------------


def overdue_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return eligibility.overdue_installments(t.installments, rules)


def exclude_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return eligibility.exclude_campaigns(eligibility.overdue_installments(t.installments, rules), rules)


def known_debtors(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    rows = eligibility.exclude_campaigns(eligibility.overdue_installments(t.installments, rules), rules)
    return eligibility.known_debtors(rows, t.persons)


def without_open_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return eligibility.eligible_installments(t.installments, t.persons, rules)


def open_agreement_debtors(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return eligibility.open_agreement_debtors(t.installments, rules)


def debtor_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)


def aging_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.aging_summary(debtor_positions(spark, base_dir))


# --- ownership -------------------------------------------------------------------


def first_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return ownership.first_owner(t.assignments)


def assign_negotiator(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return ownership.negotiator_positions(
        t.installments, t.persons, t.campaigns, t.assignments, t.operators, rules
    )


def drop_unkeyed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return mailing.negotiator_mailing(t, rules).unkeyed


def share_out_unowned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callable debtors without an owner, shared out evenly among the negotiators."""
    t, _ = _ctx(spark, base_dir)
    return ownership.share_out_unowned(drop_unkeyed_rows(spark, base_dir), t.operators)


def negotiator_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.negotiator_workload(assign_negotiator(spark, base_dir))


def enrich_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return ownership.enrich_installments(t.installments, t.persons, t.campaigns, t.assignments, t.operators)


# --- phones ----------------------------------------------------------------------


def usable_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.usable_phones(t.contacts)


def phone_class(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.phone_classes(t.contacts)


def usable_phones_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.usable_phones_strict(t.contacts)


def rank_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.rank_phones(t.contacts)


def max_phone_count(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.max_phone_count(t.contacts)


def pivot_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.pivot_phones(t.contacts)


def merge_by_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    positions = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    return phones.merge_by_identity(positions, phones.rank_phones(t.contacts), eligibility.IDENTITY)


def attach_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    positions = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    return phones.attach_phones(positions, phones.rank_phones(t.contacts))


def clean_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return phones.clean_phones(t.contacts, rules)


def debtor_phone_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    positions = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    return phones.identity_phone_lists(positions, phones.rank_phones(t.contacts), eligibility.IDENTITY, rules)


def phone_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.phone_quality_report(t.contacts)


def shared_phone_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.shared_phone_numbers(t.contacts)


def duplicate_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.duplicate_contacts(t.contacts)


def strict_width_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return phones.strict_width_cutoff(t.contacts)


# --- suppression -----------------------------------------------------------------


def document_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return suppression.document_keys(t.persons)


def recent_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return suppression.recent_outcomes(t.outcomes, rules)


def suppression_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return suppression.suppression_keys(t.outcomes, rules)


def suppress_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    positions = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    return suppression.suppress_recent(positions, t.outcomes, rules)


def suppress_recent_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    positions = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    return suppression.suppress_recent(positions, t.outcomes, rules, symmetric=True)


def suppression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    positions = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    keys = suppression.suppression_keys(t.outcomes, rules)
    return reports.suppression_report(suppression.mark_suppressed(positions, keys))


# --- mailings --------------------------------------------------------------------


def campaign_mailing(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return mailing.campaign_mailing(t, rules).rows


def negotiator_mailing(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The negotiator mailing, after writing its files as ``write_by_negotiator`` does."""
    return _write_job(spark, base_dir, negotiator=True, folder=folder).rows


def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    run = mailing.campaign_mailing(t, rules)
    marked = suppression.mark_suppressed(run.positions, suppression.suppression_keys(t.outcomes, rules))
    return reports.campaign_funnel(marked, run.rows)


def mailing_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    today = mailing.campaign_mailing(t, rules).people()
    yesterday = mailing.campaign_mailing(t, rules.with_as_of(rules.as_of - timedelta(days=1))).people()
    return reports.day_over_day(today, yesterday)


def source_comparison_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whom the campaign lists gain or lose when text is compared as the source database does."""
    t, rules = _ctx(spark, base_dir)
    as_source = dataclasses.replace(rules, collation=TRAILING_SPACES_IGNORED)
    return reports.comparison_changes(mailing.campaign_mailing(t, rules).people(), mailing.campaign_mailing(t, as_source).people())


def uncalled_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each debtor is, or is not, on today's campaign lists."""
    t, rules = _ctx(spark, base_dir)
    kept = mailing.campaign_mailing(t, rules).kept
    return coverage.uncalled_reasons(t.installments, t.persons, kept, phones.rank_phones(t.contacts), rules)


def call_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign list, how many of its debtors were attempted lately, and how many never."""
    t, rules = _ctx(spark, base_dir)
    return coverage.call_coverage(mailing.campaign_mailing(t, rules).people(), t.outcomes, rules)


def repeat_dials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers that today's campaign lists would dial more than once."""
    t, rules = _ctx(spark, base_dir)
    return coverage.repeat_dials(mailing.campaign_mailing(t, rules).lists)


def creditor_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return reports.creditor_portfolio(t.installments, t.persons, rules)


def debtor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return reports.debtor_summary(t.installments, t.persons, t.contacts, t.outcomes, rules)



# --- outcome log -----------------------------------------------------------------


def late_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return outcome_stats.late_outcomes(t.outcomes, rules)


def daily_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return outcome_stats.daily_outcome_counts(t.outcomes)


def attempts_per_debtor(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return outcome_stats.attempts_per_debtor(t.outcomes, rules)


def last_outcome_per_debtor(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return outcome_stats.last_outcome_per_debtor(t.outcomes)


def top_called_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return outcome_stats.top_called_documents(t.outcomes)


def dialed_phone_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return outcome_stats.dialed_phone_stats(t.outcomes)


def operator_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return outcome_stats.operator_outcome_rates(t.outcomes, t.operators, rules)


def unmatched_outcome_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return outcome_stats.unmatched_outcome_documents(t.outcomes, t.persons)


def blocked_call_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls that followed a blocking outcome too soon, and whether the call lists could have known."""
    t, rules = _ctx(spark, base_dir)
    return attempts.blocked_call_audit(t.outcomes, rules)


def attempt_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contact attempt with what was known about the debtor before it."""
    t, rules = _ctx(spark, base_dir)
    return attempts.attempt_training_rows(t.call_history, t.installments, rules)


def approx_debtors_per_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_debtors_per_campaign(debtor_positions(spark, base_dir))


def approx_attempt_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return approx.approx_attempt_quantiles(t.outcomes)


def frequent_documents_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return approx.frequent_documents(t.outcomes)


# --- persons and data quality ----------------------------------------------------


def identity_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return identity.identity_collisions(t.persons)


def document_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return identity.document_conflicts(t.persons)


def validate_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine problematic installments into a table; return (installment_id, problems)."""
    t, rules = _ctx(spark, base_dir)
    target = f"{fresh_folder(spark, 'quarantine')}/installments"
    quality.installment_problems(t.installments, t.persons, t.campaigns, rules).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("installment_id", "problems")


# --- dialer replies and upload contacts ------------------------------------------


def campaign_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.campaign_catalog(t.dialer_replies)


def filter_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.filter_campaigns(dialer.campaign_catalog(t.dialer_replies), needle="varejo", only_active=True)


def extract_list_id(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.extract_list_id(t.dialer_replies)


def classify_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.classify_receipts(t.dialer_replies)


def receipt_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.receipt_contacts(t.dialer_replies, t.upload_contacts)


def failed_contacts_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.failed_contacts_retry(t.dialer_replies, t.upload_contacts)


def receipts_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.receipts_summary(t.dialer_replies)


def retried_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return dialer.retried_requests(t.dialer_replies)


def validate_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return contacts.validate_contacts(t.upload_contacts)


def rejected_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return contacts.rejected_contacts(t.upload_contacts)


def strict_upload_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which dialer lists a strict upload sends whole, and which it refuses."""
    t, _ = _ctx(spark, base_dir)
    return contacts.strict_upload_lists(t.upload_contacts)


def contact_json(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return contacts.contact_json(t.upload_contacts)


def contact_batches_json(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return contacts.contact_batches_json(t.upload_contacts)


def list_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-list bodies for catalog campaigns we know, weight bodies for returned list ids."""
    t, rules = _ctx(spark, base_dir)
    return dialer.list_requests(t.dialer_replies, t.campaigns, rules.run_date_text)


def contact_batches_array(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return contacts.contact_batches_array(t.upload_contacts)


# --- delivery, answered by the recorded replies of the dialer -----------------------

#: Contacts in an upload body for which replies were recorded.
RECORDED_BATCH = 10


def deliver_batches(spark: SparkSession, base_dir: str, receipts_dir: str | None = None) -> DataFrame:
    """Deliver the upload contacts, in the order in which they were handed over.

    Returns the last receipt of each body. With the ``receipts_dir`` of an earlier run,
    only unfinished bodies are sent.
    """
    t, _ = _ctx(spark, base_dir)
    arrived = t.upload_contacts.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    batches = stored(contacts.contact_batches_in_order(arrived, ["file", "row"], RECORDED_BATCH), "delivery-batches")
    target = receipts_dir or f"{fresh_folder(spark, 'receipts')}/receipts"
    receipts = delivery.deliver(batches, "upload_contacts", delivery.recorded(t.delivery_replies), target)
    return delivery.delivered(receipts).select(
        "batch_key", "mailing_id", "batch_no", F.col("attempt").alias("sendings"), "status", "outcome", F.col("body").alias("reply")
    )


def publish_mailing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the campaign mailing to the campaigns active in the dialer's catalog."""
    t, rules = _ctx(spark, base_dir)
    return publishing.publish_mailing(
        publishing.mailing_contacts(mailing.campaign_mailing(t, rules).rows),
        dialer.campaign_catalog(t.dialer_replies),
        t.campaigns,
        delivery.recorded(t.delivery_replies),
        f"{fresh_folder(spark, 'publish')}/receipts",
        rules.run_date_text,
        batch_size=RECORDED_BATCH,
    )


# --- files and lake --------------------------------------------------------------


def mailing_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return manifest.manifests(
        mailing.campaign_mailing(t, rules).people(), mailing.negotiator_mailing(t, rules).people(), rules.run_date_text
    )


@dataclasses.dataclass(frozen=True)
class WrittenMailing:
    """What one run of a mailing job wrote: its rows, its manifest and the paths of its files."""

    rows: DataFrame
    files: DataFrame
    paths: list[str]


def _publish(run: mailing.MailingRun, folder: mailing_csv.MailingFolder, job: str, run_date: str) -> WrittenMailing:
    # The rows are stored once so that the manifest and the files see the same
    # computation, and a lost executor does not recompute the whole mailing.
    rows = stored(run.rows, "mailing-rows")
    files = stored(manifest.mailing_manifest(rows, job, run_date), "mailing-manifest")
    return WrittenMailing(rows, files, folder.publish(rows, files, list(run.group_keys), run_date))


def _write_job(spark: SparkSession, base_dir: str, negotiator: bool, folder: str | None = None) -> WrittenMailing:
    t, rules = _ctx(spark, base_dir)
    run = mailing.negotiator_mailing(t, rules) if negotiator else mailing.campaign_mailing(t, rules)
    job = manifest.NEGOTIATOR_JOB if negotiator else manifest.CAMPAIGN_JOB
    root = folder or f"{fresh_folder(spark, 'mailings')}/mailings"
    return _publish(run, mailing_csv.MailingFolder(spark, f"{root}/{job}"), job, rules.run_date_text)


def rerun_mailing_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write both mailings as known at midnight, then again with all outcomes; tell each file's fate.

    The rerun withdraws the files of groups whose debtors may no longer be called.
    """
    t, rules = _ctx(spark, base_dir)
    early = Tables(spark, base_dir)
    early.outcomes = t.outcomes.where(F.col("recorded_at") < at(datetime.combine(rules.run_date, time())))
    root = folder or f"{fresh_folder(spark, 'mailings')}/mailings"
    first, second = [], []
    for job, plan in ((manifest.CAMPAIGN_JOB, mailing.campaign_mailing), (manifest.NEGOTIATOR_JOB, mailing.negotiator_mailing)):
        files = mailing_csv.MailingFolder(spark, f"{root}/{job}")
        first.append(_publish(plan(early, rules), files, job, rules.run_date_text).files)
        second.append(_publish(plan(t, rules), files, job, rules.run_date_text).files)
    return manifest.file_fates(first[0].unionByName(first[1]), second[0].unionByName(second[1]))


def write_by_campaign(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the campaign mailing files into ``{folder}/campanhas`` (by default a fresh
    ``mailings`` folder under the shared root); a same-day rerun replaces its files."""
    written = _write_job(spark, base_dir, negotiator=False, folder=folder)
    return mailing_csv.written_report(spark, written.files, written.paths).select("campaign", "file_name", "data_rows", "header")


def write_by_negotiator(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the negotiator mailing files into ``{folder}/negociadores`` (by default a
    fresh ``mailings`` folder under the shared root); a same-day rerun replaces its files."""
    written = _write_job(spark, base_dir, negotiator=True, folder=folder)
    return mailing_csv.written_report(spark, written.files, written.paths).select("negotiator", "campaign", "file_name", "data_rows", "header")


def read_mailing_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the campaign mailing files, then read them back as upload contacts."""
    folder = fresh_folder(spark, "mailings")
    _write_job(spark, base_dir, negotiator=False, folder=folder)
    return mailing_csv_source.read_mailing_csv(spark, f"{folder}/{manifest.CAMPAIGN_JOB}")


def scan_tables(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Snapshot the operational tables into ``lake_dir`` (default: a fresh folder)."""
    return lake.snapshot_tables(spark, base_dir, lake_dir or f"{fresh_folder(spark, 'lake')}/snapshots")


def scan_outcomes(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Load the outcome log into ``log_dir`` (default: a fresh folder); reruns add only new events."""
    target = log_dir or f"{fresh_folder(spark, 'lake')}/outcome_log"
    return lake.load_outcome_log(spark, table_path(base_dir, "outcomes"), target)


def mailing_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    t, rules = _ctx(spark, base_dir)
    return sampling.sample_per_group(mailing.campaign_mailing(t, rules).rows, "campanha", fraction, seed)


# --- graphs ----------------------------------------------------------------------


def phone_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return components.phone_clusters(t.contacts)


def person_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _ctx(spark, base_dir)
    return components.person_identity_clusters(t.persons, t.contacts)


# --- streams ---------------------------------------------------------------------


def _outcome_source(base_dir: str) -> str:
    """Glob over the outcome log: a single file or a folder of files."""
    return f"{table_path(base_dir, 'outcomes')}*"


def _stream_run(spark: SparkSession, purpose: str) -> outcome_streams.StreamRun:
    outcome_streams.prefer_disk_state(spark)
    root = fresh_folder(spark, purpose)
    return outcome_streams.StreamRun(output=f"{root}/table", checkpoint=f"{root}/checkpoint")


def stream_outcome_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_streams.ingest_outcomes(spark, _outcome_source(base_dir), _stream_run(spark, "outcome-ingest"))


def stream_suppression_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rules = _ctx(spark, base_dir)
    run = _stream_run(spark, "suppression-keys")
    return outcome_streams.maintain_suppression_keys(spark, _outcome_source(base_dir), run, rules)


def stream_hourly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _stream_run(spark, "hourly-outcomes")
    return outcome_streams.hourly_outcome_counts(spark, _outcome_source(base_dir), run)


# --- learned ordering ------------------------------------------------------------


def blocking_outcome_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each debtor's next call ends in a blocking outcome."""
    t, rules = _ctx(spark, base_dir)
    scores, _ = propensity.blocking_outcome_propensity(t.call_history, t.installments, rules)
    return scores
