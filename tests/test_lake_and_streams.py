"""Lake loads and outcome streams: schema checks, idempotent reruns, restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from table_checks import data_dir
from pyspark.sql import functions as F

from calllists import schemas
from calllists.operators import suppression
from calllists.rules import Rules
from calllists.sources import lake
from calllists.sources.tables import SchemaDriftError, read_checked, table_path
from calllists.streaming import outcomes as streams


def test_snapshot_counts_every_row(spark, tmp_path):
    counts = {r.table_name: r.rows for r in lake.snapshot_tables(spark, data_dir("odd"), str(tmp_path)).collect()}
    for name, n in counts.items():
        assert n == pq.ParquetFile(table_path(data_dir("odd"), name)).metadata.num_rows


def test_snapshot_rejects_a_mistyped_column(spark, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    table = pq.read_table(table_path(data_dir("sf0.001"), "campaigns"))
    pq.write_table(table.set_column(0, "campaign_id", table.column("campaign_id").cast("int32")), base / "campaigns.parquet")
    with pytest.raises(SchemaDriftError, match="campaign_id"):
        lake.snapshot_tables(spark, str(base), str(tmp_path / "lake"), ["campaigns"])


def test_snapshot_rejects_a_missing_column(spark, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    table = pq.read_table(table_path(data_dir("sf0.001"), "operators"))
    pq.write_table(table.drop(["team"]), base / "operators.parquet")
    with pytest.raises(SchemaDriftError, match="team"):
        lake.snapshot_tables(spark, str(base), str(tmp_path / "lake"), ["operators"])


def _split_log(tmp_path, parts=3, scale="odd"):
    """An outcome log cut into ``parts`` files, keeping its row order."""
    table = pq.read_table(table_path(data_dir(scale), "outcomes"))
    folder = tmp_path / "incoming"
    folder.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return folder, table


def test_outcome_log_load_is_idempotent(spark, tmp_path):
    source = table_path(data_dir("odd"), "outcomes")
    target = str(tmp_path / "log")
    first = lake.load_outcome_log(spark, source, target).count()
    second = lake.load_outcome_log(spark, source, target)
    distinct = spark.read.parquet(source).select("event_id").distinct().count()
    assert first == distinct == second.count() == second.select("event_id").distinct().count()


def test_outcome_log_load_resumes_after_a_stop_before_the_first_commit(spark, tmp_path):
    source = table_path(data_dir("sf0.001"), "outcomes")
    (tmp_path / "log" / "_temporary").mkdir(parents=True)
    loaded = lake.load_outcome_log(spark, source, str(tmp_path / "log"))
    assert loaded.count() == spark.read.parquet(source).select("event_id").distinct().count()


def test_ingest_stream_restarts_without_repeats(spark, tmp_path):
    folder, table = _split_log(tmp_path)
    staged = tmp_path / "arrived"
    staged.mkdir()
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    files = sorted(folder.iterdir())
    for f in files:
        (staged / f.name).write_bytes(f.read_bytes())
        result = streams.ingest_outcomes(spark, str(staged), run)
    assert result.count() == len(set(table.column("event_id").to_pylist()))
    assert result.select("event_id").distinct().count() == result.count()


def _keys(df):
    return sorted((r.document_key is None, r.document_key or "") for r in df.collect())


def test_suppression_stream_equals_batch_keys(spark, tmp_path):
    folder, _ = _split_log(tmp_path)
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    rules = Rules()
    got = streams.maintain_suppression_keys(spark, str(folder), run, rules)
    again = streams.maintain_suppression_keys(spark, str(folder), run, rules)
    want = suppression.suppression_keys(spark.read.schema(schemas.OUTCOMES).parquet(str(folder)), rules)
    assert _keys(got) == _keys(want) == _keys(again)


def test_hourly_stream_counts_each_event_once_per_closed_rule(spark, tmp_path):
    # The sf0.01 log is in arrival (recorded_at) order, as a live log arrives.
    folder, _ = _split_log(tmp_path, scale="sf0.01")
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    got = streams.hourly_outcome_counts(spark, str(folder), run)
    events = spark.read.schema(schemas.OUTCOMES).parquet(str(folder)).dropDuplicates(["event_id"])
    counted = streams.counted_events(events)
    want = counted.groupBy("window_start", "outcome_id").agg(F.count(F.lit(1)).alias("events"))
    assert sorted(got.collect()) == sorted(want.collect())
    restarted = streams.hourly_outcome_counts(spark, str(folder), run)
    assert sorted(restarted.collect()) == sorted(want.collect())


def _hourly(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_counts_do_not_depend_on_the_order_of_rows_and_files(spark, tmp_path):
    table = pq.read_table(table_path(data_dir("sf0.01"), "outcomes"))
    events = spark.read.schema(schemas.OUTCOMES).parquet(table_path(data_dir("sf0.01"), "outcomes")).dropDuplicates(["event_id"])
    want = _hourly(streams.counted_events(events).groupBy("window_start", "outcome_id").count())

    # The newest rows lie in the file that is written first.
    folder = tmp_path / "log"
    folder.mkdir()
    newest_first = table.sort_by([("recorded_at", "descending")])
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(newest_first.slice(i * step, step), folder / f"part-{i}.parquet")
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    assert _hourly(streams.hourly_outcome_counts(spark, str(folder), run, arrival_events=table.num_rows // 3)) == want
    closed = spark.read.parquet(run.output).count()
    assert 0 < closed <= len(want)
    assert _hourly(streams.hourly_outcome_counts(spark, str(folder), run)) == want
    assert spark.read.parquet(run.output).count() == closed


def test_hourly_counts_go_on_when_the_log_grows(spark, tmp_path):
    table = pq.read_table(table_path(data_dir("sf0.01"), "outcomes")).sort_by("recorded_at")
    folder = tmp_path / "log"
    folder.mkdir()
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    half = table.num_rows // 2
    for name, part in (("z", table.slice(0, half)), ("a", table.slice(half))):
        pq.write_table(part, folder / f"{name}.parquet")
        got = streams.hourly_outcome_counts(spark, str(folder), run)
    events = spark.read.schema(schemas.OUTCOMES).parquet(str(folder)).dropDuplicates(["event_id"])
    assert _hourly(got) == _hourly(streams.counted_events(events).groupBy("window_start", "outcome_id").count())


def test_continuous_stream_picks_up_new_files(spark, tmp_path):
    folder, table = _split_log(tmp_path, scale="sf0.01")
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    files = sorted(folder.iterdir())
    (arriving / files[0].name).write_bytes(files[0].read_bytes())
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    query = streams.start(streams.event_stream(spark, str(arriving)), run, every="1 second")
    try:
        query.processAllAvailable()
        for f in files[1:]:
            (arriving / f.name).write_bytes(f.read_bytes())
        query.processAllAvailable()
    finally:
        query.stop()
    out = spark.read.schema(schemas.OUTCOMES).parquet(run.output)
    assert out.count() == out.select("event_id").distinct().count() == len(set(table.column("event_id").to_pylist()))


def test_many_files_are_checked_by_one_job(spark, tmp_path):
    good = pq.read_table(table_path(data_dir("sf0.001"), "operators"))
    for i in range(120):
        pq.write_table(good, tmp_path / f"part-{i:03d}.parquet")
    spark.sparkContext.setJobGroup("footers", "schema check")
    try:
        assert read_checked(spark, str(tmp_path), schemas.OPERATORS, "operators").count() == 120 * good.num_rows
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("footers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 12
    pq.write_table(good.drop_columns(["team"]), tmp_path / "part-077.parquet")
    with pytest.raises(SchemaDriftError, match="part-077.*missing column team"):
        read_checked(spark, str(tmp_path), schemas.OPERATORS, "operators")


@pytest.mark.parametrize("bad_file", [0, 2])
@pytest.mark.parametrize("change", ["missing", "mistyped"])
def test_one_drifted_file_among_several_is_an_error(spark, tmp_path, change, bad_file):
    good = pq.read_table(table_path(data_dir("sf0.001"), "operators"))
    mistyped = good.set_column(0, "operator_id", good.column("operator_id").cast("int32"))
    bad = good.drop_columns(["team"]) if change == "missing" else mistyped
    for i in range(3):
        pq.write_table(bad if i == bad_file else good, tmp_path / f"part {i}.parquet")
    with pytest.raises(SchemaDriftError, match=f"part {bad_file}"):
        read_checked(spark, str(tmp_path), schemas.OPERATORS, "operators")
