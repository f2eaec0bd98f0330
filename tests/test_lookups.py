"""Lookup jobs agree with their equivalent SQL, including row order."""

import pytest

from natlens.plans import lookups as L
from oracle import assert_same_rows

CASES = [
    (L.cgnat_list, L.CGNAT_LIST_SQL, True),
    (L.cgnat_find_private, L.CGNAT_FIND_PRIVATE_SQL, False),
    (L.cgnat_find_public, L.CGNAT_FIND_PUBLIC_SQL, False),
    (L.cgnat_find_private_stored, L.CGNAT_FIND_PRIVATE_SQL, False),
    (L.cgnat_find_public_stored, L.CGNAT_FIND_PUBLIC_SQL, True),
    (L.whitelist_list, L.WHITELIST_LIST_SQL, True),
    (L.whitelist_check, L.WHITELIST_CHECK_SQL, True),
    (L.whitelist_count, L.WHITELIST_COUNT_SQL, True),
    (L.user_list, L.USER_LIST_SQL, True),
    (L.user_get, L.USER_GET_SQL, True),
    (L.user_filter_type, L.USER_FILTER_TYPE_SQL, True),
    (L.session_list, L.SESSION_LIST_SQL, False),
    (L.session_find_msisdn, L.SESSION_FIND_MSISDN_SQL, False),
    (L.session_range, L.SESSION_RANGE_SQL, False),
    (L.alarm_list, L.ALARM_LIST_SQL, True),
    (L.alarm_severity, L.ALARM_SEVERITY_SQL, True),
    (L.alarm_status, L.ALARM_STATUS_SQL, True),
    (L.alarm_site, L.ALARM_SITE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_lookup_matches_sql(spark, sf_mid, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql, ordered=ordered)


def test_session_order_is_newest_first(spark, sf_mid):
    rows = L.session_find_msisdn(spark, sf_mid).select("end_time", "id").collect()
    keys = [(r.end_time, -r.id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    assert len(rows) > 0


def test_invalid_ip_parameter_fails_before_reading(spark):
    with pytest.raises(ValueError):
        L.cgnat_find_private(spark, "/nonexistent", ip="10.0.0.01")
    with pytest.raises(ValueError):
        L.cgnat_find_public(spark, "/nonexistent", ip="fe80::1%eth0")


def test_ipv6_parameter_gives_no_rows(spark, sf_mid):
    assert L.cgnat_find_private(spark, sf_mid, ip="2001:db8::1").count() == 0


def test_empty_msisdn_is_an_error(spark):
    with pytest.raises(ValueError):
        L.whitelist_check(spark, "/nonexistent", msisdn="")


def test_inverted_range_gives_no_rows(spark, sf_mid):
    start, end = L.DEFAULT_RANGE
    assert L.session_range(spark, sf_mid, start=end, end=start).count() == 0


def test_session_list_is_top_k(spark, sf_mid):
    plan = L.session_list(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
