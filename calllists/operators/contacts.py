"""Upload contacts: validation, the JSON object per contact, bounded upload bodies.

A contact with more than 20 phones is kept apart in a rejects frame instead of
failing the whole upload; NULL phones are dropped and nothing else is cleaned. In
strict mode such a contact refuses its whole list, so a list is sent whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.operators.sequence import number_within
from calllists.rules import PHONE_SLOTS

CONTACT_COLUMNS = ["mailing_id", "external_id", "name", "document", "email", "phones", "extra"]
BASE_FIELDS = ["name", "document", "email", "external_id"]


def validate_contacts(contacts: DataFrame, max_phones: int = PHONE_SLOTS) -> DataFrame:
    """Contacts with at most ``max_phones`` entries (NULLs counted), NULL phones then dropped."""
    return contacts.where(F.size("phones") <= max_phones).select(
        *[F.filter("phones", lambda p: p.isNotNull()).alias("phones") if c == "phones" else F.col(c) for c in CONTACT_COLUMNS]
    )


def rejected_contacts(contacts: DataFrame, max_phones: int = PHONE_SLOTS) -> DataFrame:
    """Contacts carrying more than ``max_phones`` entries, with the count and reason."""
    return contacts.where(F.size("phones") > max_phones).select(
        "mailing_id",
        "external_id",
        "name",
        "document",
        F.size("phones").cast("int").alias("phone_count"),
        F.lit("too_many_phones").alias("reason"),
    )


class RefusedListError(ValueError):
    """A strict upload holds lists that may not be sent."""


#: Refused lists that an error names; it counts all of them.
NAMED_LISTS = 20


def strict_upload_lists(contacts: DataFrame, max_phones: int = PHONE_SLOTS) -> DataFrame:
    """Per dialer list: its contacts, those with too many phones, and what a strict upload sends."""
    lists = contacts.groupBy("mailing_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.size("phones") > max_phones).alias("too_many")
    )
    accepted = F.col("too_many") == 0
    return lists.withColumn("accepted", accepted).withColumn("sent", F.when(accepted, F.col("contacts")).otherwise(F.lit(0)))


def require_accepted(contacts: DataFrame, max_phones: int = PHONE_SLOTS) -> DataFrame:
    """``contacts``, all of them, or ``RefusedListError`` with the lists that a strict upload refuses."""
    refused = strict_upload_lists(contacts, max_phones).where(~F.col("accepted"))
    named = refused.orderBy("mailing_id").limit(NAMED_LISTS).collect()
    if named:
        lists = "; ".join(f"list {r.mailing_id}: {r.too_many} of {r.contacts} contacts" for r in named)
        raise RefusedListError(f"{refused.count()} lists refused for more than {max_phones} phones in a contact: {lists}")
    return contacts


def contact_object(
    name: str = "name",
    document: str = "document",
    email: str = "email",
    external_id: str = "external_id",
    phones: str = "phones",
    extra: str = "extra",
):
    """JSON text of a contact: base fields, ``extra`` entries replacing same-named
    base fields, then every null-valued top-level key removed; ``phones`` stays
    even when empty unless ``extra`` overrides it."""
    x = F.coalesce(F.col(extra), F.create_map().cast("map<string,string>"))
    base = F.map_from_arrays(
        F.array(*[F.lit(k) for k in BASE_FIELDS]),
        F.array(F.col(name), F.col(document), F.col(email), F.col(external_id)),
    )
    merged = F.map_concat(F.map_filter(base, lambda k, v: ~F.map_contains_key(x, k)), x)
    present = F.map_filter(merged, lambda k, v: v.isNotNull())
    text = F.to_json(present)
    phones_json = F.to_json(F.coalesce(F.col(phones), F.array().cast("array<string>")))
    with_phones = F.when(
        F.size(present) > 0,
        F.concat(F.lit('{"phones":'), phones_json, F.lit(","), text.substr(F.lit(2), F.length(text))),
    ).otherwise(F.concat(F.lit('{"phones":'), phones_json, F.lit("}")))
    return F.when(F.map_contains_key(x, "phones"), text).otherwise(with_phones)


def contact_json(contacts: DataFrame) -> DataFrame:
    """One JSON object per valid contact."""
    return validate_contacts(contacts).select("mailing_id", "external_id", contact_object().alias("contact_json"))


def contact_batches_in_order(contacts: DataFrame, order: list[str], size: int = 500) -> DataFrame:
    """As ``contact_batches_json``, but the contacts of a list stay in the order of the columns ``order``."""
    valid = contacts.where(F.size("phones") <= PHONE_SLOTS).withColumn("phones", F.filter("phones", lambda p: p.isNotNull()))
    return _batches(valid.select("mailing_id", contact_object().alias("contact_json"), *order), "contact_json", size, order)


def _batches(items: DataFrame, item: str, size: int, order: list[str] | None = None) -> DataFrame:
    """Group ``item`` texts per mailing into batches of ``size``, by ``order`` or a content-derived order."""
    by = [F.col(c) for c in order or []] + [F.sha2(F.col(item), 256), F.col(item)]
    numbered = number_within(items.select("mailing_id", item, *(order or [])), "mailing_id", by).withColumn(
        "batch_no", F.ceil(F.col("seq") / F.lit(size)).cast("int")
    )
    grouped = numbered.groupBy("mailing_id", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("contacts"),
        F.array_sort(F.collect_list(F.struct("seq", item))).alias("_items"),
    )
    body = F.concat(
        F.lit('{"mailing_id":'),
        F.col("mailing_id").cast("string"),
        F.lit(',"data":['),
        F.array_join(F.transform("_items", lambda i: i[item]), ","),
        F.lit("]}"),
    )
    return grouped.select(
        "mailing_id", "batch_no", "contacts", F.sha2(body, 256).alias("batch_key"), body.alias("body")
    )


def contact_batches_json(contacts: DataFrame, size: int = 500) -> DataFrame:
    """Upload bodies of at most ``size`` valid contacts per dialer list.

    Batches are numbered in the order of each contact's SHA-256, so the same
    contacts give the same batches and keys on every run; the key is the
    SHA-256 of the body.
    """
    return _batches(contact_json(contacts), "contact_json", size)


def positional_row():
    """A contact as a JSON array: external id, name, document, email, then its phones."""
    head = F.array(F.col("external_id"), F.col("name"), F.col("document"), F.col("email"))
    return F.to_json(F.concat(head, F.coalesce(F.col("phones"), F.array().cast("array<string>"))))


def contact_batches_array(contacts: DataFrame, size: int = 500) -> DataFrame:
    """Unvalidated upload bodies of positional rows per dialer list (no phone limit)."""
    return _batches(contacts.select("mailing_id", positional_row().alias("row")), "row", size)
