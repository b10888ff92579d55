"""Publishing call lists to the dialer: pick campaigns, create lists, upload
contacts in bounded batches, set list weights, and classify every reply.

Each step is a Spark job over the previous step's receipts; all receipts go
to one folder, keyed by content, so rerunning a stopped publication resumes
without resending anything already answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.operators import contacts as contact_ops
from calllists.operators import delivery, dialer
from calllists.workspace import stored


def mailing_contacts(rows: DataFrame) -> DataFrame:
    """Mailing rows as upload contacts, with the ``campaign_name`` that they are listed under."""
    phone_cols = [c for c in rows.columns if c.startswith("telefone_")]
    phones = F.filter(F.array(*[F.col(c) for c in phone_cols]), lambda p: p != F.lit(""))
    return rows.select(
        F.col("campanha").alias("campaign_name"),
        F.col("cod").alias("external_id"),
        F.col("nome_razao_social").alias("name"),
        F.col("cpfcnpj_cliente").alias("document"),
        F.lit(None).cast("string").alias("email"),
        phones.alias("phones"),
        F.lit(None).cast("map<string,string>").alias("extra"),
    )


def upload_strictly(
    contacts: DataFrame, transport: delivery.Transport, receipts_dir: str, batch_size: int = 500
) -> DataFrame:
    """Upload ``contacts`` to their dialer lists, all of them or none; return the receipts.

    One contact with too many phones ends the upload with ``RefusedListError`` before
    anything is sent. To send the other lists, leave the refused ones out first.
    """
    whole = contact_ops.require_accepted(stored(contacts, "strict-upload"))
    batches = stored(contact_ops.contact_batches_json(whole, batch_size), "strict-batches")
    return delivery.delivered(delivery.deliver(batches, "upload_contacts", transport, receipts_dir))


def publication_targets(
    contacts: DataFrame, catalog: DataFrame, campaigns: DataFrame, needle: str = "", only_active: bool = True
) -> DataFrame:
    """The one dialer campaign (campaign_id, campaign_name) that takes each mailing.

    A mailing gathers the debtors of all campaigns of one name. It goes to the smallest
    id among those that the dialer's catalog offers, so nobody is called twice because
    two campaigns are named alike.
    """
    offered = dialer.filter_campaigns(catalog, needle, only_active).select("campaign_id").distinct()
    named = campaigns.join(offered, "campaign_id", "left_semi").groupBy(F.col("name").alias("campaign_name"))
    targets = named.agg(F.min("campaign_id").alias("campaign_id"))
    return targets.join(contacts.select("campaign_name").distinct(), "campaign_name", "left_semi")


def publish_mailing(
    contacts: DataFrame,
    catalog: DataFrame,
    campaigns: DataFrame,
    transport: delivery.Transport,
    receipts_dir: str,
    run_date: str,
    needle: str = "",
    only_active: bool = True,
    weight: int = 1,
    batch_size: int = 500,
) -> DataFrame:
    """Publish ``contacts`` (upload-contact columns plus ``campaign_name``) to the dialer.

    Returns one row per published mailing: its campaign, the new list id, the
    create-list outcome, batches and contacts sent, batches not accepted, and the
    weight outcome. Without a new list nothing is uploaded or weighed.
    """
    # Each step reads the previous one's stored output: plans stay small, and a
    # lost executor redoes one step, not the whole publication.
    contacts = stored(contacts, "publish-contacts")
    targets = stored(publication_targets(contacts, catalog, campaigns, needle, only_active), "publish-targets")
    creations = stored(dialer.create_list_requests(targets, run_date), "publish-creations")
    created = delivery.delivered(delivery.deliver(creations, "create_list", transport, receipts_dir))
    found = dialer.extract_list_id(delivery.receipts_as_replies(created)).where(F.col("list_id").isNotNull())
    lists = stored(found.select("campaign_id", "list_id").join(targets, "campaign_id"), "publish-lists")

    to_upload = contacts.join(lists.select("campaign_name", F.col("list_id").alias("mailing_id")), "campaign_name")
    bodies = contact_ops.contact_batches_json(to_upload.drop("campaign_name"), batch_size)
    batches = stored(bodies.join(lists.select("campaign_id", F.col("list_id").alias("mailing_id")), "mailing_id"), "publish-batches")
    uploaded = delivery.delivered(delivery.deliver(batches, "upload_contacts", transport, receipts_dir))
    weighing = stored(dialer.weight_requests(lists, weight), "publish-weights")
    weighed = delivery.delivered(delivery.deliver(weighing, "set_weight", transport, receipts_dir))

    uploads = (
        batches.select("campaign_id", "batch_key", "contacts")
        .join(uploaded.select("batch_key", "outcome"), "batch_key")
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("contacts").alias("contacts"),
            F.count_if(F.col("outcome") != "ok").alias("batches_failed"),
        )
    )
    return (
        targets.join(created.select("campaign_id", F.col("outcome").alias("create_outcome")), "campaign_id", "left")
        .join(lists.select("campaign_id", "list_id"), "campaign_id", "left")
        .join(uploads, "campaign_id", "left")
        .join(weighed.select("campaign_id", F.col("outcome").alias("weight_outcome")), "campaign_id", "left")
        .select("campaign_id", "campaign_name", "list_id", "create_outcome", "batches", "contacts", "batches_failed", "weight_outcome")
        .fillna(0, ["batches", "contacts", "batches_failed"])
    )
