"""Declared-schema readers for the operational tables.

Tables are Parquet datasets named after the table under one base folder
(``{base}/{name}.parquet``). Each is read with its declared schema, so only the
columns a plan uses are scanned and filters reach the Parquet reader.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from calllists import schemas
from calllists.storage import file_system

#: Footers that one task reads at least, and files that Spark's reader opens at the same time.
FOOTERS_PER_TASK, FOOTER_THREADS = 50, 16


class SchemaDriftError(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaDriftError`` if a declared column is missing or typed differently."""
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDriftError(f"{name}: " + "; ".join(problems))


def stored_schemas(spark: SparkSession, files: list[str]) -> dict[str, StructType]:
    """The distinct schemas of Parquet ``files``, each under the name of one file that has it.

    The tasks of one job read the files' footers. Stores that Arrow cannot open are left to
    Spark's own reader, file by file.
    """
    try:
        file_system(files[0])
    except (pa.ArrowException, OSError):
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            return dict(zip(files, pool.map(lambda file: spark.read.parquet(file).schema, files)))

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch["file"].to_pylist():
                store, path = file_system(file)
                with store.open_input_file(path) as stream:
                    found.append(from_arrow_schema(pq.read_schema(stream), prefer_timestamp_ntz=True).json())
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(found, pa.string())], ["file", "schema"])

    listed = spark.createDataFrame([(file,) for file in files], "file string")
    tasks = min(-(-len(files) // FOOTERS_PER_TASK), spark.sparkContext.defaultParallelism * 4)
    footers = listed.repartition(tasks).mapInArrow(read_footers, "file string, schema string")
    return {r.file: StructType.fromJson(json.loads(r.schema)) for r in footers.groupBy("schema").agg(F.min("file").alias("file")).collect()}


def read_checked(spark: SparkSession, path: str, declared: StructType, name: str) -> DataFrame:
    """Read a Parquet dataset after checking the schema of each of its files against ``declared``.

    Only footers are read for the check; values are then read with the declared schema
    and never cast.
    """
    df = spark.read.schema(declared).parquet(path)
    files = [unquote(file) for file in df.inputFiles()]
    for file, found in sorted(stored_schemas(spark, files).items()) if files else []:
        check_schema(found, declared, f"{name} ({file.rsplit('/', 1)[-1]})")
    return df


class Tables:
    """Lazily read operational tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def installments(self) -> DataFrame:
        return self.read("installments")

    @cached_property
    def persons(self) -> DataFrame:
        return self.read("persons")

    @cached_property
    def contacts(self) -> DataFrame:
        return self.read("contacts")

    @cached_property
    def assignments(self) -> DataFrame:
        return self.read("assignments")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.read("campaigns")

    @cached_property
    def operators(self) -> DataFrame:
        return self.read("operators")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.read("outcomes")

    @cached_property
    def upload_contacts(self) -> DataFrame:
        return self.read("upload_contacts")

    @cached_property
    def dialer_replies(self) -> DataFrame:
        return self.read("dialer_replies")

    @cached_property
    def delivery_replies(self) -> DataFrame:
        return self.read("delivery_replies")

    @cached_property
    def call_history(self) -> DataFrame:
        return self.read("call_history")
