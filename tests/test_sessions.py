"""Working sessions from records that arrive in several runs, late ones last. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from taxonspark.schemas import CULTIVATION_RECORDS
from taxonspark.streaming.sessions import GAP, tending_sessions


def brute_force(records: list[tuple]) -> set[tuple]:
    out = set()
    for who in {r[0] for r in records if r[0]}:
        mine = sorted((r for r in records if r[0] == who), key=lambda r: r[1])
        runs: list[list] = []
        for r in mine:
            if not runs or r[1] - runs[-1][-1][1] > GAP:
                runs.append([])
            runs[-1].append(r)
        out |= {(who, run[0][1], run[-1][1], len(run), len({r[2] for r in run if r[2]})) for run in runs}
    return out


def test_late_rows_join_sessions_across_restarts(spark, tmp_path):
    rng = random.Random(12)
    start = dt.datetime(2024, 5, 1)
    records = [
        (rng.choice(["ann", "bo", None]), start + dt.timedelta(minutes=10 * rng.randint(0, 900)), rng.choice(["s", "t", "u", None])) for _ in range(400)
    ]
    records += [("cy", start, "s"), ("cy", start + 2 * GAP, "t"), ("cy", start + GAP, "s")]  # the last one joins the other two
    names = CULTIVATION_RECORDS.fieldNames()
    folder, out = tmp_path / "data", str(tmp_path / "out")
    arrived: list[tuple] = []
    for part in (records[:200], records[200:402], records[402:]):
        rows = [{"id": str(len(arrived) + i), "cultivator": c, "recorded_at": t, "species_id": s} for i, (c, t, s) in enumerate(part)]
        frame = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], CULTIVATION_RECORDS)
        frame.coalesce(2).write.mode("append").parquet(str(folder / "cultivation_records.parquet"))
        arrived += part
        got = [tuple(r) for r in tending_sessions(spark, str(folder), out, files_per_trigger=1).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force(arrived)

    # What was stored as new and never withdrawn is the result.
    log = spark.read.parquet(f"{out}/changes").groupBy("cultivator", "started_at", "ended_at", "records", "species")
    standing = log.agg(F.sum(F.when(F.col("withdrawn"), -1).otherwise(1)).alias("n"))
    assert {tuple(r)[:5] for r in standing.where("n > 0").collect()} == brute_force(arrived)
    assert ("cy", start, start, 1, 1) in {tuple(r)[:5] for r in standing.where("n = 0").collect()}
