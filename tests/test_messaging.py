"""Change events, bootstrap messages, routing and load validation."""

import json
import os

import pytest
from pyspark.sql import functions as F

from natlens.operators import cdc
from natlens.plans import messaging as M
from natlens.plans import validate as V
from oracle import assert_same_rows, duck

CASES = [
    (M.cdc_classify, M.CDC_CLASSIFY_SQL),
    (M.cdc_cgnat_event, M.CDC_CGNAT_EVENT_SQL),
    (M.cdc_whitelist_event, M.CDC_WHITELIST_EVENT_SQL),
    (M.cdc_snapshot_diff, M.CDC_SNAPSHOT_DIFF_SQL),
    (M.cdc_apply, M.CDC_APPLY_SQL),
    (M.pub_route, M.PUB_ROUTE_SQL),
    (V.table_load_validate, V.TABLE_LOAD_VALIDATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)


def _parsed(df, key_cols):
    return {tuple(r[c] for c in key_cols): json.loads(r.value) for r in df.collect()}


def test_snapshot_diff_applied_to_before_gives_after(spark, sf_mid):
    before = spark.read.parquet(f"{sf_mid}/nat_mappings.parquet")
    after = spark.read.parquet(f"{sf_mid}/nat_mappings_later.parquet")
    diff = cdc.cdc_snapshot_diff(before, after)
    untouched = before.join(diff.select("id"), "id", "left_anti")
    rebuilt = untouched.unionByName(diff.where(F.col("action") != "delete").drop("action"))
    assert sorted(rebuilt.collect()) == sorted(after.select(*rebuilt.columns).collect())


def test_change_envelopes(spark, sf_mid):
    events = {r.change_id: r for r in M.cdc_cgnat_event(spark, sf_mid).collect()}
    wl = {r.change_id: r for r in M.cdc_whitelist_event(spark, sf_mid).collect()}
    published = _parsed(M.cdc_publish(spark, sf_mid), ["change_id"])
    assert len(published) == len(events) + len(wl)
    for (cid,), v in published.items():
        if cid in events:
            e = events[cid]
            assert v == {"table": "cgnat_table", "action": e.action, "data": {
                "ID": e.ID, "PrivateIP": e.PrivateIP, "PublicIP": e.PublicIP, "StartPort": e.StartPort,
                "EndPort": e.EndPort}}
        else:
            e = wl[cid]
            assert v == {"table": "whitelist_table", "action": e.action, "data": {"ID": e.ID, "MSISDN": e.MSISDN}}


def test_change_stream_matches_batch_and_restart_adds_nothing(spark, sf_mid, tmp_path):
    work = str(tmp_path / "w")
    first = M.mapping_change_stream(spark, sf_mid, work_dir=work)
    again = M.mapping_change_stream(spark, sf_mid, work_dir=work)
    batch = M.cdc_publish(spark, sf_mid)
    assert first.count() == batch.count() == again.count()
    assert _parsed(first, ["change_id"]) == _parsed(batch, ["change_id"])


def test_change_stream_starts_after_position(spark, sf_mid, tmp_path):
    out = M.mapping_change_stream(spark, sf_mid, start_after=300, work_dir=str(tmp_path / "w"))
    assert out.agg(F.min("change_id")).first()[0] > 300


def test_bootstrap_messages(spark, sf_mid, tmp_path):
    con = duck(sf_mid)
    out = M.bootstrap_publish(spark, sf_mid, out_dir=str(tmp_path / "b"))
    msgs = _parsed(out, ["topic", "key"])
    n_map = con.execute("SELECT count(*) FROM nat_mappings").fetchone()[0]
    wl = dict(con.execute("SELECT id::VARCHAR, msisdn FROM msisdn_whitelist").fetchall())
    assert len(msgs) == n_map + len(wl)
    for (topic, key), v in msgs.items():
        if topic == "bootstrap.whitelist":
            assert v == {"ID": int(key), "MSISDN": wl[key]}
        else:
            assert set(v) == {"ID", "PrivateIP", "PublicIP", "StartPort", "EndPort"} and v["ID"] == int(key)
    topics = sorted(n for n in os.listdir(tmp_path / "b") if n.startswith("topic="))
    assert topics == ["topic=bootstrap.cgnat", "topic=bootstrap.whitelist"]


def test_unroutable_messages_are_kept(spark, sf_mid, tmp_path):
    flags = M.pub_route(spark, sf_mid, out_dir=str(tmp_path / "r"))
    n_bad = flags.where(~F.col("routed")).count()
    assert spark.read.parquet(str(tmp_path / "r" / "unroutable")).count() == n_bad
    assert spark.read.json(str(tmp_path / "r" / "routed")).count() == flags.count() - n_bad


def test_generic_publish_keeps_null_fields(spark):
    from natlens.operators.publish import to_messages
    # A row made up for the test.
    df = spark.createDataFrame([(1, "a", None)], "id long, name string, note string")
    msg = to_messages(df, "bootstrap.cgnat", key="id", fields={"id": "ID", "name": "Name", "note": "Note"}).first()
    assert (msg.topic, msg.key) == ("bootstrap.cgnat", "1")
    assert json.loads(msg.value) == {"ID": 1, "Name": "a", "Note": None}
