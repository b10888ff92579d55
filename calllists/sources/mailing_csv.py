"""Mailing CSV files read back as upload contacts.

Every field is read as text, honouring quotes, doubled quotes and line breaks
inside quotes; the byte-order mark does not become part of the first column's
name. A path that does not exist is an error, never an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from calllists.schemas import MAILING_LABELS

# Contact field -> mailing CSV column; 'phones' gathers the non-empty phone columns in order.
DEFAULT_COLUMN_MAP = {
    "external_id": "COD",
    "document": "CPFCNPJ CLIENTE",
    "name": "NOME / RAZAO SOCIAL",
    "campaign": "CAMPANHA",
    "phones": [f"TELEFONE_{i}" for i in range(1, 21)],
}

MAILING_FILE_SCHEMA = StructType([StructField(label, StringType(), True) for label in MAILING_LABELS])


def read_mailing_csv(spark: SparkSession, path: str | list[str], column_map: dict | None = None) -> DataFrame:
    """Rows of mailing files as (file_name, external_id, document, name, campaign, phones)."""
    cmap = {**DEFAULT_COLUMN_MAP, **(column_map or {})}
    raw = (
        spark.read.schema(MAILING_FILE_SCHEMA)
        .options(sep=";", header="true", quote='"', escape='"', multiLine="true", encoding="UTF-8")
        .option("enforceSchema", "true")
        .csv(path)
    )
    phone_cols = cmap["phones"] if isinstance(cmap["phones"], list) else [cmap["phones"]]
    phones = F.filter(F.array(*[F.col(f"`{c}`") for c in phone_cols]), lambda p: p.isNotNull() & (p != F.lit("")))
    # The file name comes percent-encoded from the file's URI; a literal '+' is
    # protected so that decoding does not turn it into a space.
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        file_name.alias("file_name"),
        *[F.col(f"`{cmap[f]}`").alias(f) for f in ("external_id", "document", "name", "campaign")],
        phones.alias("phones"),
    )
