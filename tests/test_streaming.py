"""Streaming jobs: a run stopped midway and restarted from its checkpoint ends at the batch result."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from taxonspark.schemas import SCHEMAS
from taxonspark.sources.tables import read_table
from taxonspark.streaming import cultivation as streams


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def split_dataset(spark, odd_dir, tmp_path):
    """A dataset whose records and readings arrive as two files each; the second is added later."""
    folder = tmp_path / "stream-input"
    parts = {}
    for name in ("cultivation_records", "environments"):
        df = read_table(spark, odd_dir, name).withColumn("_half", F.abs(F.hash("id")) % 2)
        target = folder / f"{name}.parquet"
        df.where("_half = 0").drop("_half").coalesce(1).write.parquet(str(target / "first"))
        parts[name] = (df.where("_half = 1").drop("_half"), target)
    return folder, parts


def _add_second_half(parts):
    for name, (df, target) in parts.items():
        df.coalesce(1).write.parquet(str(target / "second"))


def _flatten(folder: Path):
    # The file source reads the files directly under the table folder.
    for table in folder.iterdir():
        for sub in list(table.iterdir()):
            if sub.is_dir():
                for f in sub.iterdir():
                    if f.suffix == ".parquet":
                        f.rename(table / f"{sub.name}-{f.name}")


def test_daily_counts_and_hourly_windows_count_late_rows_once(spark, odd_dir, split_dataset, tmp_path):
    folder, parts = split_dataset
    _flatten(folder)
    daily_out, hourly_out = str(tmp_path / "daily"), str(tmp_path / "hourly")
    streams.stream_daily_stage_counts(spark, str(folder), daily_out)
    streams.stream_hourly_environment(spark, str(folder), hourly_out)
    _add_second_half(parts)
    _flatten(folder)
    daily = streams.stream_daily_stage_counts(spark, str(folder), daily_out)
    hourly = streams.stream_hourly_environment(spark, str(folder), hourly_out)
    records = read_table(spark, odd_dir, "cultivation_records")
    assert daily.agg(F.sum("records")).first()[0] == records.where(
        F.col("growth_stage").isin("Seed", "Germination", "Seedling", "Vegetative", "Flowering", "Harvest", "Drying", "Curing")
    ).count()
    assert hourly.agg(F.sum("readings")).first()[0] == read_table(spark, odd_dir, "environments").count()


def test_insert_stream_withdraws_rows_when_a_conflicting_version_arrives(spark, tmp_path):
    # Made-up records: the same id arrives in two versions, in two separate files.
    folder = tmp_path / "conflict"
    table = folder / "cultivation_records.parquet"
    uid = "0f8fad5b-d9cb-469f-a165-70867728950e"
    row = (uid, "7c9e6679-7425-40de-944b-e07fc1f90ae7", "Seed", None, "first", [], None, "ann")
    schema = SCHEMAS["cultivation_records"]
    import datetime as dt

    ts = dt.datetime(2024, 1, 1)
    spark.createDataFrame([row[:6] + (ts,) + row[7:]], schema).coalesce(1).write.parquet(str(table / "a"))
    _flatten(folder)
    out = str(tmp_path / "insert-out")
    first = {r["outcome"]: r["rows"] for r in streams.stream_insert_cultivation(spark, str(folder), out).collect()}
    assert first == {"inserted": 1}
    other = (uid.upper(),) + row[1:4] + ("second",) + row[5:6] + (ts,) + row[7:]
    spark.createDataFrame([other], schema).coalesce(1).write.parquet(str(table / "b"))
    _flatten(folder)
    second = {r["outcome"]: r["rows"] for r in streams.stream_insert_cultivation(spark, str(folder), out).collect()}
    assert second == {"duplicate_id": 2}
    latest = max(Path(out, "snapshots").glob("version=*"), key=lambda p: int(p.name.split("=")[1]))
    (latest,) = latest.glob("attempt=*")
    assert spark.read.parquet(str(latest / "cultivation_records.parquet")).count() == 0
    assert spark.read.parquet(str(latest / "quarantine")).count() == 2


def test_a_replayed_micro_batch_counts_once(spark, odd_dir, tmp_path):
    folder = tmp_path / "replay-input"
    read_table(spark, odd_dir, "cultivation_records").coalesce(2).write.parquet(str(folder / "cultivation_records.parquet"))
    out = str(tmp_path / "replay")
    before = streams.stream_daily_stage_counts(spark, str(folder), out)
    want = {(r["day"], r["growth_stage"]): (r["records"], r["species"]) for r in before.collect()}
    # A second attempt at batch 0, as a replay after a failure would write it.
    first = next(Path(out, "updates", "batch_id=0").iterdir())
    spark.read.parquet(str(first)).write.parquet(f"{out}/updates/batch_id=0/attempt=replayed")
    again = streams.stream_daily_stage_counts(spark, str(folder), out)
    assert {(r["day"], r["growth_stage"]): (r["records"], r["species"]) for r in again.collect()} == want


@pytest.mark.parametrize("stop_at", ["/seen/", "/status/", "/snapshots/"])
def test_insert_stream_survives_a_stop_at_any_write(spark, tmp_path, monkeypatch, stop_at):
    # Made-up records: two differ only in their photo lists, and one has its ids in braces.
    when, uids = dt.datetime(2024, 1, 1), [f"00000000-0000-4000-8000-{n:012x}" for n in range(3)]
    given = [(uids[0], []), (uids[0], [None]), ("{" + uids[1].upper() + "}", [])]
    rows = [(i, "{" + uids[2] + "}", "Seed", None, None, photos, when, "ann") for i, photos in given]
    folder, out = tmp_path / "given", str(tmp_path / "out")
    table = spark.createDataFrame(rows, SCHEMAS["cultivation_records"]).coalesce(1)
    table.write.parquet(str(folder / "cultivation_records.parquet"))
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        if stop_at in path:
            Path(path, "_temporary").mkdir(parents=True)  # what a write leaves behind when it is cut short
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_insert_cultivation(spark, str(folder), out)
    monkeypatch.undo()
    for _ in range(2):
        found = {r["outcome"]: r["rows"] for r in streams.stream_insert_cultivation(spark, str(folder), out).collect()}
        assert found == {"duplicate_id": 2, "inserted": 1}
    (accepted,) = [p for p in Path(out, "snapshots").glob("version=*/attempt=*/cultivation_records.parquet") if (p / "_SUCCESS").exists()]
    assert [(r["id"], r["species_id"]) for r in spark.read.parquet(str(accepted)).collect()] == [(uids[1], uids[2])]


def test_insert_stream_over_three_arrivals_keeps_keys_of_seen_rows(spark, tmp_path):
    # Made-up records: repeated rows, a null id, a malformed id, and versions of one id that arrive apart.
    when, uids = dt.datetime(2024, 1, 1), [f"00000000-0000-4000-8000-{n:012x}" for n in range(5)]
    row = lambda i, notes=None, species=uids[4]: (i, species, "Seed", None, notes, [], when, "ann")
    arrivals = [
        [row(uids[0]), row(uids[0]), row(uids[1]), row(None), row("x")],
        [row(uids[1]), row(None), row("x"), row(uids[2])],
        [row(uids[0].upper(), "other"), row(uids[2], "rejected", None), row(None, "other")],
    ]
    outcomes = [
        {"inserted": 2, "missing_required": 1, "invalid_id": 1},
        {"inserted": 3, "missing_required": 1, "invalid_id": 1},
        {"inserted": 2, "duplicate_id": 2, "missing_required": 3, "invalid_id": 1},
    ]
    folder, out = tmp_path / "arrivals", str(tmp_path / "out")
    for n, (rows, want) in enumerate(zip(arrivals, outcomes, strict=True)):
        spark.createDataFrame(rows, SCHEMAS["cultivation_records"]).coalesce(1).write.parquet(str(folder / "cultivation_records.parquet" / f"part{n}"))
        _flatten(folder)
        found = streams.stream_insert_cultivation(spark, str(folder), out)
        assert {r["outcome"]: r["rows"] for r in found.collect()} == want
    # Records are stored with their status only.
    assert set(spark.read.parquet(f"{out}/seen").columns) == {"_h", "_cid", "batch_id", "attempt", "bucket"}
