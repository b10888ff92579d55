"""Personal data in texts: patterns propose spans, check digits confirm them,
and words shortly before a span (after any earlier match of its kind) raise its
score.

All of it is column expressions. Positions are code points, ends exclusive.
Matches of one kind do not overlap; those of different kinds may.

Patterns use possessive repeats and begin only where a run of their characters
begins, so one long run costs one pass and no call stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
#: Score of a confirmed span, what a context word adds, and what a span needs to be reported.
CONFIRMED, CONTEXT, REPORTED = 0.5, 0.3, 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    def value(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 1, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(c.cast("int"))

    return F.aggregate(F.transform(_characters(F.reverse(digits)), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number without blanks has right IBAN check digits."""
    turned = _characters(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)))

    def append(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(turned, F.lit(0), append) == 1


def _card(least: int, most: int) -> Callable[[Column], Column]:
    def confirm(match: Column) -> Column:
        digits = _digits(match)
        return F.when(F.length(digits).between(least, most), luhn(digits)).otherwise(False)

    return confirm


def _address(match: Column) -> Column:
    return F.forall(F.split(match, "\\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")) <= 3) & F.forall(
        F.split(match, "\\."), lambda x: F.coalesce(F.substring(F.regexp_replace(x, "^0+", ""), 1, 4).try_cast("int"), F.lit(0)) <= 255
    )


def _account(match: Column) -> Column:
    account = F.replace(match, F.lit(" "), F.lit(""))
    return F.when(F.length(account).between(15, 34), mod_97(account)).otherwise(False)


#: Characters of an IBAN by country.
ACCOUNT_SIZES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])" for size, countries in ACCOUNT_SIZES.items())


@dataclass(frozen=True)
class Kind:
    """What to look for. ``hint`` is a cheap condition that all matches meet."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    hint: Callable[[Column], Column]
    context: str
    score: float = CONFIRMED


BASE_KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: m.isNotNull(),
        lambda t: F.contains(t, F.lit("@")),
        "mail|contact",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address, lambda t: t.rlike("[0-9]\\.[0-9]"), "address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card(16, 19), lambda t: t.rlike("[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), "card|visa|credit"),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15),
        lambda t: F.contains(t, F.lit("+")),
        "phone|call|tel|mobile",
    ),
]
#: What a secret is assigned to.
SECRET_NAMES = "password|passwd|passwort|passphrase|contraseña|mot de passe|token|secret|api[ _-]?key|access[ _-]?key|private[ _-]?key"
#: Found beyond the base kinds: account numbers, and secrets that give access to something. Shorter card numbers need a context word, since one in ten numbers passes the check.
MORE_KINDS = [
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{_ACCOUNTS})",
        _account,
        lambda t: t.rlike("[A-Z]{2}[0-9]{2}"),
        "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "short_card",
        r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
        _card(13, 15),
        lambda t: t.rlike("(?i)card|visa|amex|credit"),
        "card|visa|amex|credit",
        REPORTED - CONTEXT,
    ),
    Kind(
        "secret",
        rf"(?i)(?<![a-z])(?:{SECRET_NAMES})[\"']?\s*+[:=]\s*+(?:\"[^\"\n]{{6,}}\"|'[^'\n]{{6,}}'|[^\s\"',;]{{6,}})",
        # An unquoted word without a digit is ordinary text more often than a secret.
        lambda m: m.rlike("[0-9]|[\"'][^\"']+[\"']$"),
        lambda t: t.rlike(f"(?i)(?:{SECRET_NAMES})"),
        "login|user|auth",
    ),
    Kind(
        "access_key",
        r"(?<![A-Za-z0-9_-])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++)",
        lambda m: m.isNotNull(),
        lambda t: t.rlike("AKIA|gh[pousr]_|eyJ"),
        "key|auth",
    ),
    Kind(
        "private_key",
        r"-----BEGIN [A-Z0-9 ]*KEY-----[\s\S]*?(?:-----END [A-Z0-9 ]*+-----|\z)",
        lambda m: F.contains(m, F.lit("PRIVATE KEY-----")),
        lambda t: F.contains(t, F.lit("PRIVATE KEY-----")),
        "key|auth",
    ),
]


def _spans(text: Column, kind: Kind) -> Column:
    """(kind, start, end, score) of all confirmed matches, by start."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # What stands before each match; the piece after the last one is left over.
    before = F.split(text, kind.pattern)

    def step(gap: Column, match: Column) -> Column:
        near = F.lower(F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.context)
        score = F.when(kind.confirm(match), F.lit(kind.score) + F.when(near, CONTEXT).otherwise(0.0)).otherwise(0.0)
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), score.alias("score"))

    steps = F.zip_with(before, matches, step)
    none = F.array().cast("array<struct<kind: string, start: int, end: int, score: double>>")

    def place(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), step["score"].alias("score"))
        spans = F.when(step["score"] >= REPORTED, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda seen: seen["spans"])
    return F.when(kind.hint(text), found).otherwise(none)


def personal_spans(text: str) -> Column:
    """All spans of a text column, by kind and then start. Null texts have none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.concat(*[_spans(whole, kind) for kind in BASE_KINDS + MORE_KINDS])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long")


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document (doc_id, text), one row each.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts
    and a digest of the base kinds, and all spans as kind:start:end.
    """
    found = documents.select("doc_id", personal_spans("text").alias("found"))
    names = [kind.name for kind in BASE_KINDS]
    counts = [_count(F.col("found"), n).alias(f"n_{n}") for n in names]
    base = F.filter("found", lambda s: s["kind"].isin(names))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def put(seen: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        kept = F.when(s["start"] >= seen["at"], F.concat(seen["text"], piece)).otherwise(seen["text"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), kept.alias("text"))

    whole = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), put, lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents``, all rows and columns, with personal data in ``text`` masked."""
    rows = documents.select(F.struct("*").alias("row"), "text").withColumn("spans", personal_spans("text"))
    columns = [masked(F.col("text"), F.col("spans")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return rows.select(*columns)
