"""Mailing files: layout bytes, names, reruns and reading back.

The rows below are made up for the test; they carry the awkward values a real
mailing can hold (quotes, separators, line breaks, outer spaces, NULLs).
"""

from __future__ import annotations

import io
import os

import pandas as pd
import pytest
from table_checks import data_dir

from calllists.operators import manifest
from calllists.plans import jobs
from calllists.schemas import MAILING_COLUMNS, MAILING_LABELS
from calllists.sinks import mailing_csv
from calllists.sources.mailing_csv import read_mailing_csv

ODD_NAMES = [
    'Ana "Jr" Souza',
    "Loja; Filial",
    "Linha\nquebrada",
    "Carro\r\nvolta",
    "  espaços  ",
    "tab\there",
    "",
    None,
    "José",
    "José",
]


def _rows(spark):
    rows = []
    for i, name in enumerate(ODD_NAMES):
        campaign = "Cobrança A/B" if i % 3 == 0 else ("Cobrança A:B" if i % 3 == 1 else "Varejo")
        doc = None if i == 7 else f"{i:03d}.000.000-0{i % 10}"
        phones = [f"1199999{i:04d}"] * (i % 3) + [""] * (20 - i % 3)
        rows.append((doc, doc, name, campaign, *phones))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MAILING_COLUMNS))


def _write(spark, tmp_path, rows):
    files = manifest.mailing_manifest(rows, manifest.CAMPAIGN_JOB, "2025-01-31")
    folder = str(tmp_path / "mailings" / "campanhas")
    return files, mailing_csv.write_mailing_files(rows, files, folder, ["campanha"])


def test_files_match_pandas_layout_byte_for_byte(spark, tmp_path):
    rows = _rows(spark)
    _, paths = _write(spark, tmp_path, rows)
    assert len(paths) == 3
    for path in paths:
        raw = open(path, "rb").read()
        assert raw.startswith("\ufeff".encode() + ";".join(MAILING_LABELS).encode() + b"\n")
        parsed = pd.read_csv(io.BytesIO(raw), sep=";", dtype=str, keep_default_na=False, encoding="utf-8-sig")
        again = io.BytesIO()
        parsed.to_csv(again, index=False, sep=";", encoding="utf-8-sig")
        assert again.getvalue() == raw


def test_parsing_a_file_gives_back_its_rows(spark, tmp_path):
    rows = _rows(spark)
    files, paths = _write(spark, tmp_path, rows)
    by_name = {r.file_name: r.campaign for r in files.collect()}
    for path in paths:
        campaign = by_name[os.path.basename(path)]
        parsed = pd.read_csv(path, sep=";", dtype=str, keep_default_na=False, encoding="utf-8-sig")
        got = sorted(map(tuple, parsed.values.tolist()))
        want = sorted(
            tuple("" if v is None else v for v in r) for r in rows.where(rows.campanha == campaign).collect()
        )
        assert got == want


def test_colliding_names_get_distinct_files(spark, tmp_path):
    files, paths = _write(spark, tmp_path, _rows(spark))
    names = {r.campaign: r.file_name for r in files.collect()}
    assert names["Cobrança A/B"] == "Mailing Cobrança A-B - 2025-01-31.csv"
    assert names["Cobrança A:B"] == "Mailing Cobrança A-B - 2025-01-31 (2).csv"
    assert len(set(os.path.basename(p) for p in paths)) == 3


def test_same_day_rerun_replaces_files(spark, tmp_path):
    rows = _rows(spark)
    _, first = _write(spark, tmp_path, rows)
    fewer = rows.where(rows.nome_razao_social.isNotNull())
    _, second = _write(spark, tmp_path, fewer)
    assert sorted(first) == sorted(second)
    total = sum(len(pd.read_csv(p, sep=";", dtype=str, encoding="utf-8-sig")) for p in second)
    assert total == fewer.count()
    assert not [n for n in os.listdir(tmp_path / "mailings" / "campanhas") if n.startswith(".staging")]


def test_read_back_maps_columns_and_drops_empty_phones(spark, tmp_path):
    rows = _rows(spark)
    _write(spark, tmp_path, rows)
    read = read_mailing_csv(spark, str(tmp_path / "mailings" / "campanhas"))
    assert read.count() == rows.count()
    got = {(r.external_id, r.name): r.phones for r in read.collect()}
    assert got[("000.000.000-00", 'Ana "Jr" Souza')] is not None
    assert got[("001.000.000-01", "Loja; Filial")] == ["11999990001"]
    assert got[("002.000.000-02", "Linha\nquebrada")] == ["11999990002", "11999990002"]
    assert (None, "José") not in got


def test_reading_a_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_mailing_csv(spark, str(tmp_path / "nowhere")).collect()


def test_write_job_reports_every_file(spark):
    report = jobs.write_by_campaign(spark, data_dir("sf0.001"))
    rows = jobs.campaign_mailing(spark, data_dir("sf0.001"))
    got = report.collect()
    assert sum(r.data_rows for r in got) == rows.count()
    assert {r.header for r in got} == {"\ufeff" + ";".join(MAILING_LABELS)}
    assert len({r.file_name for r in got}) == len(got)


def test_negotiator_mailing_writes_one_file_a_group(spark, tmp_path):
    rows = jobs.negotiator_mailing(spark, data_dir("sf0.001"), str(tmp_path))
    groups = rows.select("negociador", "campanha").distinct().count()
    assert len([n for n in os.listdir(tmp_path / "negociadores") if n.endswith(".csv") and not n.startswith(".")]) == groups > 0


def test_many_tasks_write_the_same_bytes_as_one(spark, tmp_path):
    rows = _rows(spark)
    for _ in range(4):
        rows = rows.union(rows)
    files = manifest.mailing_manifest(rows, manifest.CAMPAIGN_JOB, "2025-01-31")
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    paths = mailing_csv.write_mailing_files(rows, files, one, ["campanha"])
    again = mailing_csv.write_mailing_files(rows, files, many, ["campanha"], task_rows=10)
    assert [os.path.basename(p) for p in paths] == [os.path.basename(p) for p in again] and len(paths) == 3
    for a, b in zip(paths, again):
        assert open(a, "rb").read() == open(b, "rb").read()
    assert read_mailing_csv(spark, many).count() == rows.count()


def test_a_rerun_withdraws_only_its_own_earlier_files(spark, tmp_path):
    rows, day = _rows(spark), "2025-01-31"
    folder = mailing_csv.MailingFolder(spark, str(tmp_path / "campanhas"))

    def publish(part, target=folder):
        target.publish(part, manifest.mailing_manifest(part, manifest.CAMPAIGN_JOB, day), ["campanha"], day)
        return {n for n in os.listdir(tmp_path / "campanhas") if n.endswith(".csv")}

    first = publish(rows)
    (tmp_path / "campanhas" / "Mailing Varejo - 2025-01-30.csv").write_text("another day")
    fewer = rows.where("campanha <> 'Varejo'")
    second = publish(fewer)
    assert first - second == {"Mailing Varejo - 2025-01-31.csv"}
    assert second - first == {"Mailing Varejo - 2025-01-30.csv"}
    assert publish(fewer) == second

    # Another process removes nothing that it has not written, but names what is out of date.
    other = mailing_csv.MailingFolder(spark, folder.path)
    assert publish(rows.where("campanha = 'Varejo'"), other) == second | first
    assert {os.path.basename(p) for p in other.left_over(day)} == first - {"Mailing Varejo - 2025-01-31.csv"}
    assert other.left_over("2025-01-30") == []


def test_a_rerun_leaves_no_file_of_a_group_that_has_gone(spark, tmp_path):
    fates = jobs.rerun_mailing_files(spark, data_dir("sf0.01"), str(tmp_path)).collect()
    assert {f.state for f in fates} == {"replaced", "withdrawn"}
    for job in ("campanhas", "negociadores"):
        now = [f for f in fates if f.job == job and f.state != "withdrawn"]
        assert len([n for n in os.listdir(tmp_path / job) if n.endswith(".csv")]) == len(now)
        assert read_mailing_csv(spark, str(tmp_path / job)).count() == sum(f.rows_after for f in now)
