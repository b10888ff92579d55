"""Phone book: usable rows, classes, ranks, identity merge and cleaned lists.

Phones are carried as ranked long-form rows and, per mailing line, as an
array. No schema depends on the data except the explicit wide ``pivot_phones``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calllists.functions.phones import (
    PRIMARY,
    SECONDARY,
    class_order,
    clean_phone,
    compose_phone,
    is_usable_phone,
    is_usable_phone_strict,
    phone_class,
    phone_class_strict,
)
from calllists.operators.sequence import rank_within
from calllists.rules import Rules

CONTACT_COLUMNS = ["contact_id", "person_id", "area_code", "number", "is_inactive", "is_primary", "updated_at"]


def usable_phones(contacts: DataFrame) -> DataFrame:
    """Rows that may be dialed, unchanged; nothing is cleaned or validated."""
    return contacts.select(*CONTACT_COLUMNS).where(is_usable_phone())


def classified_phones(contacts: DataFrame) -> DataFrame:
    """Usable rows in the primary or secondary class, with the raw dialable string."""
    return (
        contacts.where(is_usable_phone())
        .select(
            "contact_id",
            "person_id",
            phone_class().alias("phone_class"),
            compose_phone().alias("phone"),
            "number",
            "area_code",
        )
        .where(F.col("phone_class").isNotNull())
    )


def phone_classes(contacts: DataFrame) -> DataFrame:
    return classified_phones(contacts).select("contact_id", "person_id", "phone_class", "phone")


def usable_phones_strict(contacts: DataFrame) -> DataFrame:
    """The width probe's filter: NULL inactive or primary flags fail."""
    return (
        contacts.where(is_usable_phone_strict())
        .select("contact_id", "person_id", phone_class_strict().alias("phone_class"))
        .where(F.col("phone_class").isNotNull())
    )


#: Beginning of a number that decides which task ranks it.
SECTION_CHARS = 4


def rank_phones(contacts: DataFrame) -> DataFrame:
    """Slot of each usable phone within (person, class): raw number as text,
    then area code (NULL first), then contact id, so ranks are gapless and unique.

    Numbers are ranked among those with the same first digits, so one person with
    most of the phone book is ranked by many tasks.
    """
    order = [F.col("number").asc(), F.col("area_code").asc_nulls_first(), F.col("contact_id").asc()]
    section = F.substring("number", 1, SECTION_CHARS)
    ranked = rank_within(classified_phones(contacts), ["person_id", "phone_class"], order, section, "phone_rank")
    return ranked.select("contact_id", "person_id", "phone_class", "phone", F.col("phone_rank").cast("int").alias("phone_rank"))


def max_phone_count(contacts: DataFrame) -> DataFrame:
    """Longest list per class over all persons, normal and strict; 0 for an empty class."""
    normal = is_usable_phone()
    strict = is_usable_phone_strict()
    cls = phone_class()
    strict_cls = phone_class_strict()

    def counted(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_person = contacts.groupBy("person_id").agg(
        counted(normal & (cls == PRIMARY)).alias("p"),
        counted(normal & (cls == SECONDARY)).alias("s"),
        counted(strict & (strict_cls == PRIMARY)).alias("sp"),
        counted(strict & (strict_cls == SECONDARY)).alias("ss"),
    )
    widest = per_person.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("int").alias(c) for c in ["p", "s", "sp", "ss"]])
    return widest.select(
        F.inline(
            F.array(
                F.struct(F.lit(PRIMARY).alias("phone_class"), F.col("p").alias("width"), F.col("sp").alias("strict_width")),
                F.struct(F.lit(SECONDARY).alias("phone_class"), F.col("s").alias("width"), F.col("ss").alias("strict_width")),
            )
        )
    )


def pivot_phones(contacts: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Wide form: one column per class and slot, as many as the longest list.

    ``widths`` maps class to column count; by default it is measured with
    ``max_phone_count`` (one small aggregate collected to name the columns).
    Each person's phones are gathered into one ordered list per class, and the
    columns are read from it by position, so a phone is handled once, however
    many columns there are.
    """
    if widths is None:
        widths = {r["phone_class"]: r["width"] for r in max_phone_count(contacts).collect()}
    prefix = {PRIMARY: "telefone_principal", SECONDARY: "telefone_nao_principal"}

    def in_order(cls):
        slots = F.sort_array(F.collect_list(F.when(F.col("phone_class") == cls, F.struct("phone_rank", "phone"))))
        return slots["phone"].alias(cls)

    lists = rank_phones(contacts).groupBy("person_id").agg(*[in_order(c) for c in prefix])
    columns = [f"get({c}, {i}) AS {name}{i + 1}" for c, name in prefix.items() for i in range(widths.get(c, 0))]
    return lists.selectExpr("person_id", *columns)


def identity_slots(positions: DataFrame, ranked: DataFrame, keys: list[str]) -> DataFrame:
    """(identity, class, rank) -> greatest raw phone among the identity's debtors.

    Debtors without phones keep one row with NULL class so that every identity
    is represented; ``merge_by_identity`` drops those rows. The ``max`` is
    combined map-side, so a hot identity is reduced before its shuffle.
    """
    members = positions.select(*keys, "debtor_id").distinct()
    phones = ranked.select(F.col("person_id").alias("debtor_id"), "phone_class", "phone_rank", "phone")
    return (
        members.join(phones, "debtor_id", "left")
        .groupBy(*keys, "phone_class", "phone_rank")
        .agg(F.max("phone").alias("phone"))
    )


def merge_by_identity(positions: DataFrame, ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Phone slots per identity, merging debtor ids that share the identity."""
    return identity_slots(positions, ranked, keys).where(F.col("phone_class").isNotNull())


# A hot identity's slots are spread over this many tasks when picking its first phones.
LIST_SALTS = 16


def identity_phone_lists(positions: DataFrame, ranked: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    """One row per identity: up to ``phone_slots`` cleaned phones and the full valid count.

    Order is primary ranks then secondary ranks; empty cleanings are dropped,
    duplicates kept, and the cap applies only after cleaning. The first phones
    are picked in two stages: per (identity, salt) a window keeps the first
    ``phone_slots`` valid slots, then each identity merges at most
    ``phone_slots * LIST_SALTS`` candidates. The global first phones are always
    among the per-salt first phones, so the result is exact, and a hot identity
    is sorted by ``LIST_SALTS`` tasks, never one.
    """
    slots = identity_slots(positions, ranked, keys).withColumn(
        "clean", clean_phone(F.col("phone"), rules.min_phone_digits)
    )
    valid = F.col("clean") != F.lit("")
    salted = slots.withColumn("_salt", F.pmod(F.coalesce(F.col("phone_rank"), F.lit(0)), F.lit(LIST_SALTS)))
    order = [F.when(valid, F.lit(0)).otherwise(F.lit(1)), class_order("phone_class"), F.col("phone_rank")]
    part = Window.partitionBy(*keys, "_salt")
    numbered = salted.withColumn("_n", F.row_number().over(part.orderBy(*order))).withColumn(
        "_valid_in_salt", F.sum(valid.cast("int")).over(part)
    )
    picked = numbered.where(F.col("_n") <= rules.phone_slots)
    item = F.when(valid, F.struct(class_order("phone_class").alias("c"), F.col("phone_rank").alias("r"), F.col("clean")))
    return picked.groupBy(*keys).agg(
        F.transform(F.slice(F.array_sort(F.collect_list(item)), 1, rules.phone_slots), lambda s: s["clean"]).alias(
            "phones"
        ),
        F.sum(F.when(F.col("_n") == 1, F.col("_valid_in_salt"))).cast("int").alias("valid_phones"),
    )


def clean_phones(contacts: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Every phone-book row with its raw dialable string and its cleaned number."""
    digits = rules.min_phone_digits if rules else 10
    phone = compose_phone()
    return contacts.select(
        "contact_id", "person_id", phone.alias("phone"), clean_phone(phone, digits).alias("clean_phone")
    )


def valid_phone_rows(contacts: DataFrame) -> DataFrame:
    """Usable, classified rows whose cleaned number is not empty."""
    clean = clean_phone(compose_phone())
    return (
        contacts.where(is_usable_phone() & phone_class().isNotNull())
        .select("contact_id", "person_id", clean.alias("clean_phone"))
        .where(F.col("clean_phone") != F.lit(""))
    )


def phone_quality_report(contacts: DataFrame) -> DataFrame:
    """Per person: rows, usable rows, valid rows and distinct valid numbers."""
    usable = is_usable_phone()
    clean = clean_phone(compose_phone())
    valid = usable & phone_class().isNotNull() & (clean != F.lit(""))
    return contacts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, F.lit(1))).alias("usable"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count_distinct(F.when(valid, clean)).alias("distinct_valid"),
    )


def shared_phone_numbers(contacts: DataFrame) -> DataFrame:
    """Clean numbers held by at least two distinct persons."""
    rows = valid_phone_rows(contacts)
    per_person = rows.groupBy("clean_phone", "person_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_person.groupBy("clean_phone")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.array_sort(F.collect_list("person_id")).alias("person_ids"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("persons") >= 2)
    )


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """The same clean number entered more than once for one person."""
    return (
        valid_phone_rows(contacts)
        .groupBy("person_id", "clean_phone")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("contact_id").alias("keep_id"),
            F.array_sort(F.collect_list("contact_id")).alias("contact_ids"),
        )
        .where(F.col("rows") >= 2)
    )


def strict_width_cutoff(contacts: DataFrame) -> DataFrame:
    """(person, class) lists longer than the strict probe's width for that class.

    The negotiator job sizes its wide layout with the strict filter but fills it
    from the normal one, so ranks above the strict width are cut off.
    ``phones`` is the person's list length, ``cut`` how many slots are lost.
    """
    widths = max_phone_count(contacts).select("phone_class", "strict_width")
    lengths = classified_phones(contacts).groupBy("person_id", "phone_class").agg(F.count(F.lit(1)).alias("phones"))
    return (
        lengths.join(widths, "phone_class", "inner")
        .where(F.col("phones") > F.col("strict_width"))
        .select("person_id", "phone_class", "phones", (F.col("phones") - F.col("strict_width")).alias("cut"))
    )


def attach_phones(positions: DataFrame, ranked: DataFrame) -> DataFrame:
    """Long form of the phone join: every position with each of its debtor's ranked
    phones; a debtor without phones keeps one row with NULL phone columns."""
    phones = ranked.select(F.col("person_id").alias("debtor_id"), "phone_class", "phone_rank", "phone")
    return positions.join(phones, "debtor_id", "left").select(*positions.columns, "phone_class", "phone_rank", "phone")
