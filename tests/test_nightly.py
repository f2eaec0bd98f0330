"""The nightly session store: what a run changes, what it leaves alone, and what readers see."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from natlens import schemas
from natlens.operators import nightly

CUTOFF = datetime(2026, 3, 6, 2, 15)


def sessions(spark, *ends: datetime):
    """Session rows made up for the test; each id is the row's position."""
    rows = spark.createDataFrame(list(enumerate(ends)), "id long, end_time timestamp_ntz")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.SUBSCRIBER_SESSIONS.fields])


def files(path) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(path, "sessions").rglob("*.parquet")}


@pytest.fixture
def store(spark, tmp_path):
    old = [CUTOFF - timedelta(hours=1), CUTOFF - timedelta(seconds=1), CUTOFF, CUTOFF, CUTOFF + timedelta(hours=1),
           CUTOFF + timedelta(hours=2)]
    nightly.create_store(sessions(spark, *old), str(tmp_path))
    return str(tmp_path)


def ends(spark, store):
    return sorted(row.end_time for row in nightly.read_store(spark, store).select("end_time").collect())


def test_run_reports_and_stores_the_change(spark, store):
    before = files(store)
    new = sessions(spark, CUTOFF + timedelta(hours=2), CUTOFF + timedelta(days=9), CUTOFF - timedelta(days=1))
    report = nightly.run_nightly(spark, store, new, CUTOFF)
    assert sorted(map(tuple, report.collect())) == [
        ("2026030601", "dropped", 1, 0), ("2026030602", "trimmed", 3, 2), ("2026030604", "extended", 1, 2),
        ("2026031502", "extended", 0, 1)]
    assert ends(spark, store) == [CUTOFF, CUTOFF, CUTOFF + timedelta(hours=1), CUTOFF + timedelta(hours=2),
                                  CUTOFF + timedelta(hours=2), CUTOFF + timedelta(days=9)]
    after = files(store)
    assert before.items() <= after.items()  # earlier files stay as they are
    written = {p.split("end_hour=")[1][:10] for p in after.keys() - before.keys()}
    assert written == {"2026030602", "2026030604", "2026031502"}
    assert sorted(row.end_hour for row in nightly.retired_hours(spark, store).collect()) == ["2026030601", "2026030602"]


def test_run_without_a_change_reports_nothing(spark, store):
    nothing = sessions(spark, CUTOFF).limit(0)
    nightly.run_nightly(spark, store, nothing, CUTOFF)
    assert nightly.run_nightly(spark, store, nothing, CUTOFF).isEmpty()
    assert len(ends(spark, store)) == 4


def test_run_that_retires_everything_leaves_an_empty_store(spark, store):
    report = nightly.run_nightly(spark, store, sessions(spark, CUTOFF).limit(0), CUTOFF + timedelta(days=30))
    assert {row.action for row in report.collect()} == {"dropped"}
    assert ends(spark, store) == []
    again = nightly.run_nightly(spark, store, sessions(spark, CUTOFF + timedelta(days=40)), CUTOFF + timedelta(days=30))
    assert [row.action for row in again.collect()] == ["extended"]


def test_broken_run_leaves_the_store_as_it_was(spark, store):
    # Rows without a list stand for a run that broke off before its end.
    nightly._write_batch(sessions(spark, CUTOFF), store)
    assert len(ends(spark, store)) == 6
