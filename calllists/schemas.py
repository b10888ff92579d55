"""Declared schemas of the operational tables and of the mailing layout."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PERSONS = _struct(
    ("person_id", LongType()),
    ("kind", StringType()),
    ("name", StringType()),
    ("document", StringType()),
    ("created_at", TimestampNTZType()),
)

INSTALLMENTS = _struct(
    ("installment_id", LongType()),
    ("debtor_id", LongType()),
    ("creditor_id", LongType()),
    ("campaign_id", LongType()),
    ("status", IntegerType()),
    ("origin", StringType()),
    ("due_at", TimestampNTZType()),
)

CONTACTS = _struct(
    ("contact_id", LongType()),
    ("person_id", LongType()),
    ("area_code", StringType()),
    ("number", StringType()),
    ("is_inactive", IntegerType()),
    ("is_primary", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

ASSIGNMENTS = _struct(
    ("assignment_id", LongType()),
    ("person_id", LongType()),
    ("campaign_id", LongType()),
    ("operator_id", LongType()),
    ("assigned_at", TimestampNTZType()),
)

CAMPAIGNS = _struct(
    ("campaign_id", LongType()),
    ("name", StringType()),
    ("active", BooleanType()),
    ("created_at", TimestampNTZType()),
)

OPERATORS = _struct(
    ("operator_id", LongType()),
    ("name", StringType()),
    ("team", StringType()),
)

OUTCOMES = _struct(
    ("event_id", LongType()),
    ("document", StringType()),
    ("outcome_id", LongType()),
    ("occurred_at", TimestampNTZType()),
    ("recorded_at", TimestampNTZType()),
    ("operator_id", LongType()),
    ("phone", StringType()),
)

UPLOAD_CONTACTS = _struct(
    ("mailing_id", LongType()),
    ("external_id", StringType()),
    ("name", StringType()),
    ("document", StringType()),
    ("email", StringType()),
    ("phones", ArrayType(StringType(), True)),
    ("extra", MapType(StringType(), StringType(), True)),
)

DIALER_REPLIES = _struct(
    ("reply_id", LongType()),
    ("kind", StringType()),
    ("request_key", StringType()),
    ("mailing_id", LongType()),
    ("campaign_id", LongType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("received_at", TimestampNTZType()),
)

DELIVERY_REPLIES = _struct(
    ("answer_id", LongType()),
    ("kind", StringType()),
    ("campaign_id", LongType()),
    ("mailing_id", LongType()),
    ("batch_no", LongType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

CALL_HISTORY = _struct(
    ("attempt_id", LongType()),
    ("debtor_id", LongType()),
    ("attempted_at", TimestampNTZType()),
    ("channel", StringType()),
    ("outcome_id", LongType()),
    ("operator_id", LongType()),
)

TABLES: dict[str, StructType] = {
    "persons": PERSONS,
    "installments": INSTALLMENTS,
    "contacts": CONTACTS,
    "assignments": ASSIGNMENTS,
    "campaigns": CAMPAIGNS,
    "operators": OPERATORS,
    "outcomes": OUTCOMES,
    "upload_contacts": UPLOAD_CONTACTS,
    "dialer_replies": DIALER_REPLIES,
    "delivery_replies": DELIVERY_REPLIES,
    "call_history": CALL_HISTORY,
}

# Header labels of a mailing file, in file order: the formatted document twice
# (as code and as document), the name, the campaign and twenty phone slots.
MAILING_LABELS = (
    ["COD", "CPFCNPJ CLIENTE", "NOME / RAZAO SOCIAL", "CAMPANHA"]
    + [f"TELEFONE_{i}" for i in range(1, 21)]
)

# The same 24 columns as DataFrame column names.
MAILING_COLUMNS = (
    ["cod", "cpfcnpj_cliente", "nome_razao_social", "campanha"]
    + [f"telefone_{i}" for i in range(1, 21)]
)
