"""Mailing CSV files: one named file per group, in the dialer's import layout.

Layout: ';' separator, a header row, UTF-8 with a byte-order mark, minimal
quoting (a field holding ';', '"', CR or LF is quoted and inner quotes are
doubled), and NULL or '' written as nothing.

Spark formats each row as a line of that layout, with the options below. The rows
of all files are range-partitioned by file and content, so a large group is sorted
and written by many tasks, and a small group shares a task with others; tasks only
append lines to files. A group that spans several tasks lies in ordered part files,
which tasks then join into one. Files are written under a staging folder and then
renamed to their final names with an atomic overwrite, which replaces a same-day
rerun's file in place. Only the staging folder made by this call is removed afterwards.

``MailingFolder`` keeps a folder in step with the latest of several runs.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calllists.schemas import MAILING_COLUMNS, MAILING_LABELS
from calllists.storage import file_system

BOM = "\ufeff"

# Files are moved into place and their headers read back by this many driver
# threads; both are one metadata-sized call per file.
FILE_THREADS = 16

#: Mailing rows that one task sorts and writes, about.
TASK_ROWS = 1_000_000
#: Bytes copied at a time when part files are joined.
COPY_BYTES = 8_000_000
#: Folder beside the mailing files with one record for each run that published there.
RECORDS = "_published"

LINE_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_line() -> str:
    return BOM + ";".join(MAILING_LABELS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class _Mover:
    """Moves files into place, atomically replacing an existing target."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm, folder_path, self.fs = _fs(spark, folder)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder_path.toUri(), conf)
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        self.overwrite = spark.sparkContext._gateway.new_array(rename, 1)
        self.overwrite[0] = rename.OVERWRITE

    def move(self, src: str, dst: str) -> None:
        src_path, dst_path = (self.jvm.org.apache.hadoop.fs.Path(p) for p in (src, dst))
        if self.fs.exists(dst_path):
            self.context.rename(src_path, dst_path, self.overwrite)
        elif not self.fs.rename(src_path, dst_path):
            raise OSError(f"could not move {src} to {dst}")


def _write_parts(lines: DataFrame, staging: str) -> dict[int, list[str]]:
    """Write the ordered ``lines`` (file_no, part, line) of each task; return the part files by file number.

    Every part begins with the header line. Each attempt of a task writes files of its
    own, and those returned are complete.
    """
    header = f"{header_line()}\n".encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(staging)
        written, out = [], None
        for batch in batches:
            numbers = batch["file_no"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)] if len(numbers) else [0]
            for first, last in zip(cuts, cuts[1:]):
                number = int(numbers[first])
                if not written or written[-1][0] != number:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.csv"
                    written.append((number, batch["part"][first].as_py(), f"{staging}/{name}"))
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(header)
                out.write("".join(f"{line}\n" for line in batch["line"][first:last].to_pylist()).encode())
        if out is not None:
            out.close()
        columns = zip(*written) if written else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string()))], ["file_no", "part", "path"]
        )

    found = defaultdict(list)
    for row in sorted(lines.mapInArrow(write, "file_no int, part int, path string").collect()):
        found[row.file_no].append(row.path)
    return found


def _join_parts(spark: SparkSession, staging: str, parts: dict[int, list[str]]) -> dict[int, str]:
    """Join the ordered part files of each file number in tasks; return the joined files.

    Every part begins with the header line, which is copied once. Each attempt of a task
    writes a file of its own, and the one returned is complete.
    """
    header = len(f"{header_line()}\n".encode())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = []
            for sources in batch["parts"].to_pylist():
                target = f"{staging}/joined-{uuid.uuid4().hex}.csv"
                store, inner = file_system(target)
                with store.open_output_stream(inner, compression=None) as out:
                    for i, source in enumerate(sources):
                        with store.open_input_stream(file_system(source)[1], compression=None) as part:
                            part.read(header) if i else None
                            while piece := part.read(COPY_BYTES):
                                out.write(piece)
                joined.append(target)
            yield pa.RecordBatch.from_arrays([batch["file_no"], pa.array(joined, pa.string())], ["file_no", "path"])

    if not parts:
        return {}
    work = spark.createDataFrame(list(parts.items()), "file_no int, parts array<string>").repartition(len(parts), "file_no")
    return {r.file_no: r.path for r in work.mapInArrow(join, "file_no int, path string").collect()}


def write_mailing_files(
    rows: DataFrame, manifest: DataFrame, folder: str, keys: list[str], task_rows: int = TASK_ROWS
) -> list[str]:
    """Write ``rows`` as one CSV file per manifest row into ``folder``; return the paths written.

    ``manifest`` maps each group (``keys`` of ``rows``, named as in the
    manifest) to its file name; it has one row per file, so it is collected to
    name the files.
    """
    spark = rows.sparkSession
    names = {"campanha": "campaign", "negociador": "negotiator"}
    files = manifest.select(*[F.col(names[k]).alias(k) for k in keys], "file_name", "rows").collect()
    if not files:
        return []
    numbered = spark.createDataFrame(
        [(*[r[k] for k in keys], i) for i, r in enumerate(files)],
        ", ".join(f"{k} string" for k in keys) + ", _file_no int",
    )
    labelled = rows.join(F.broadcast(numbered), [rows[k].eqNullSafe(numbered[k]) for k in keys], "inner")
    line = F.to_csv(F.struct(*[rows[c] for c in MAILING_COLUMNS]), LINE_OPTIONS)
    folder = folder.rstrip("/")
    staging = f"{folder}/.staging-{uuid.uuid4().hex}"
    jvm, staging_path, fs = _fs(spark, staging)
    fs.mkdirs(staging_path)
    # An explicit task count: left to itself, adaptive execution would merge the
    # small partitions of small mailings into one task writing every file.
    tasks = max(min(len(files), spark.sparkContext.defaultParallelism * 4), -(-sum(r["rows"] for r in files) // task_rows))
    order = ["_file_no", *MAILING_COLUMNS]
    ordered = labelled.select("_file_no", *[rows[c] for c in MAILING_COLUMNS], line.alias("line")).repartitionByRange(tasks, *order)
    lines = ordered.sortWithinPartitions(*order).select(F.col("_file_no").alias("file_no"), F.spark_partition_id().alias("part"), "line")
    found = _write_parts(lines, staging)
    joined = _join_parts(spark, staging, {n: parts for n, parts in found.items() if len(parts) > 1})
    moves = [(joined.get(n, parts[0]), f"{folder}/{files[n]['file_name']}") for n, parts in sorted(found.items())]
    mover = _Mover(spark, folder)
    with ThreadPoolExecutor(FILE_THREADS) as pool:
        list(pool.map(lambda m: mover.move(*m), moves))
    fs.delete(staging_path, True)
    return [dst for _, dst in moves]


class MailingFolder:
    """A folder of mailing files that follows the latest run.

    Each run is recorded once all its files are in place. Then the files that earlier runs
    of this object wrote, and the latest did not, are withdrawn, as their debtors may no
    longer be called. Files of other days and of other processes are never removed;
    ``left_over`` names those that an earlier process published and nobody has withdrawn.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()

    def publish(self, rows: DataFrame, manifest: DataFrame, keys: list[str], run_date: str) -> list[str]:
        """Write the files of one run and withdraw what it replaces; return the paths written."""
        paths = write_mailing_files(rows, manifest, self.path, keys)
        self._record(run_date, sorted(p.rsplit("/", 1)[-1] for p in paths))
        jvm, _, fs = _fs(self.spark, self.path)
        for gone in sorted(self._written - set(paths)):
            fs.delete(jvm.org.apache.hadoop.fs.Path(gone), False)
        self._written = set(paths)
        return paths

    def _record(self, run_date: str, names: list[str]) -> None:
        moment = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        jvm, path, fs = _fs(self.spark, f"{self.path}/{RECORDS}/{run_date}-{moment}-{uuid.uuid4().hex[:8]}.json")
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(names, ensure_ascii=False).encode())
        finally:
            stream.close()

    def left_over(self, run_date: str) -> list[str]:
        """Files of earlier runs of ``run_date`` that its latest run did not write and that still exist."""
        jvm, _, fs = _fs(self.spark, self.path)
        hadoop_path = jvm.org.apache.hadoop.fs.Path
        records = sorted(s.getPath().toString() for s in fs.globStatus(hadoop_path(f"{self.path}/{RECORDS}/{run_date}-*.json")) or [])
        runs = [set(json.loads(first_line(self.spark, record))) for record in records]
        stale = set().union(*runs[:-1]) - runs[-1] if runs else set()
        return [f"{self.path}/{name}" for name in sorted(stale) if fs.exists(hadoop_path(f"{self.path}/{name}"))]


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a file, without its line end (reads a few hundred bytes)."""
    jvm, p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def written_report(spark: SparkSession, manifest: DataFrame, paths: list[str]) -> DataFrame:
    """Manifest rows of the files written, with ``data_rows`` and each file's header line.

    ``data_rows`` is the number of records written to the file (its manifest
    count); the header is read back from the file itself.
    """
    with ThreadPoolExecutor(FILE_THREADS) as pool:
        lines = list(pool.map(lambda p: first_line(spark, p), paths))
    headers = [(path.rsplit("/", 1)[-1], line) for path, line in zip(paths, lines)]
    read = spark.createDataFrame(headers, "file_name string, header string")
    return manifest.join(read, "file_name", "inner").withColumnRenamed("rows", "data_rows")
