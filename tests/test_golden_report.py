"""Hand-worked report over 17 made-up sends that exercise every rule of the report.

The inputs are invented for the test: they cover fan-out from repeated
tracking rows, groups split only by hidden keys, both window bounds, every
status class, malformed campaign file names, and lookups with no match or
with a repeated code that no row uses.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import tables, ts
from mailroll.operators.sinks import VersionedTable
from mailroll.plans.params import ReportParams
from mailroll.plans.refresh import refresh_report
from mailroll.plans.report import campaign_report, named_report
from mailroll.schemas import NAMED_REPORT, NAMED_REPORT_COLUMNS, REPORT_COLUMNS

PARAMS = ReportParams(app="MKT", as_of=dt.datetime(2024, 3, 31, 12), days=30)


def send(tx, seq, app, file, when, status, opened, clicked):
    return (tx, seq, app, "t", "m", file, "T", "EMAIL", ts(when), status, opened, clicked)


SENDS = [
    send(1, 1, "MKT", "JC1001_001.shp", "2024-03-10 09:00:00", 3, 2, 1),
    send(2, 1, "MKT", "JC1001_001.shp", "2024-03-10 08:00:00", 3, 0, 0),
    send(3, 6, "MKT", "JC1001_001.shp", "2024-03-10 10:00:00", -9, None, None),
    send(4, 1, "MKT", "JC1001_001.shp", "2024-03-10 11:00:00", -2, None, None),
    send(5, 1, "MKT", "JC1001_001.shp", "2024-03-10 12:00:00", 1, 0, 0),
    send(6, 2, "MKT", "JC1001_001.shp", "2024-03-10 09:30:00", 3, 1, 0),
    send(7, 1, "MKT", "JC1001_001.shp", "2024-03-11 09:00:00", 3, 3, 2),
    send(8, 3, "MKT", "list.csv", "2024-03-01 00:00:00", -1, None, None),
    send(9, 4, "MKT", "JC1003.shp", "2024-03-31 12:00:00", 3, 1, 1),
    send(10, 4, "MKT", "JC1003.shp", "2024-03-31 11:00:00", None, 0, 4),
    send(11, 5, "MKT", "JC_003.shp", "2024-03-15 09:00:00", -9, 0, 0),
    send(12, 5, "MKT", "", "2024-03-15 10:00:00", 3, 0, 0),
    send(13, 1, "MKT", "JC2002_009.shp", "2024-03-20 09:00:00", 3, 0, 0),
    send(14, 1, "MKT", "JC1001_001.shp", "2024-02-29 23:59:59", 3, 1, 1),
    send(15, 1, "MKT", "JC1001_001.shp", "2024-03-31 12:00:01", 3, 1, 1),
    send(16, 1, "OTHER", "JC1001_001.shp", "2024-03-10 09:00:00", 3, 1, 1),
    send(17, 99, "MKT", "JC1001_001.shp", "2024-03-10 09:00:00", 3, 1, 1),
]
TEMPLATES = [
    (1, 100, "Spring", "K1", "C"),
    (2, 101, "Spring", "K1", "C"),
    (3, 102, "Hello", "K9", "X"),
    (4, 103, "Biz", "K2", "B"),
    (5, 104, "All", "", "BC"),
    (6, 100, "Spring", "K1", "C"),
]
OPTINS = [
    (1, "N", "Y", "N", "Y", "", "n", "N"),
    (7, "N", "N", "Y", "Y", "Y", "Y", "Y"),
    (7, "N", "Y", "Y", "N", "N", "N", "Y"),
]
OPTOUTS = [(1, "a@example.com"), (2, None), (7, "b@example.com"), (7, "b@example.com"), (99, "z@example.com")]
CAMPAIGNS = [("1001", "Spring Sale"), ("7777", "Dup A"), ("7777", "Dup B")]
CATEGORIES = [("K1", "Promotions"), ("K2", "Service")]

D = Decimal
# file_name, jcn_no, jcn_cycle, subject, category, sent_date, attempts, delivered, bounced,
# scrubbed, delivery_rate, unique_clicks, total_clicks, unique_opens, total_opens,
# unique_open_rate, unique_click_rate, opt_out, opt_out_rate, 7 declines, lob,
# campaign_name, category_name
EXPECTED = [
    ("JC1001_001.shp", "1001", "001", "Spring", "K1", "2024-03-10 08:00:00", 3, 2, 1, 1, D("66.67"),
     1, 1, 1, 2, D("50.00"), D("100.00"), 1, D("0.50"), 1, 0, 1, 0, 0, 0, 1, "CONSUMER",
     "Spring Sale", "Promotions"),
    ("JC1001_001.shp", "1001", "001", "Spring", "K1", "2024-03-10 09:30:00", 1, 1, 0, 0, D("100.00"),
     0, 0, 1, 1, D("100.00"), D("0.00"), 0, D("0.00"), 0, 0, 0, 0, 0, 0, 0, "CONSUMER",
     "Spring Sale", "Promotions"),
    ("JC1001_001.shp", "1001", "001", "Spring", "K1", "2024-03-11 09:00:00", 4, 4, 0, 0, D("100.00"),
     4, 8, 4, 12, D("100.00"), D("100.00"), 4, D("1.00"), 4, 2, 0, 2, 2, 2, 0, "CONSUMER",
     "Spring Sale", "Promotions"),
    ("list.csv", None, None, "Hello", "K9", "2024-03-01 00:00:00", 0, 0, 0, 1, None,
     0, None, 0, None, None, None, 0, None, 0, 0, 0, 0, 0, 0, 0, None, "list.csv", None),
    ("JC1003.shp", None, "JC1", "Biz", "K2", "2024-03-31 11:00:00", 1, 1, 0, 0, D("100.00"),
     2, 5, 1, 1, D("100.00"), D("200.00"), 0, D("0.00"), 0, 0, 0, 0, 0, 0, 0, "BUSINESS",
     None, "Service"),
    ("JC_003.shp", None, "003", "All", None, "2024-03-15 09:00:00", 1, 0, 1, 0, D("0.00"),
     0, 0, 0, 0, None, None, 0, None, 0, 0, 0, 0, 0, 0, 0, "BOTH", None, None),
    (None, None, None, "All", None, "2024-03-15 10:00:00", 1, 1, 0, 0, D("100.00"),
     0, 0, 0, 0, D("0.00"), None, 0, D("0.00"), 0, 0, 0, 0, 0, 0, 0, "BOTH", None, None),
    ("JC2002_009.shp", "2002", "009", "Spring", "K1", "2024-03-20 09:00:00", 1, 1, 0, 0, D("100.00"),
     0, 0, 0, 0, D("0.00"), None, 0, D("0.00"), 0, 0, 0, 0, 0, 0, 0, "CONSUMER", None, "Promotions"),
]


def expected_rows() -> list[tuple]:
    cols = NAMED_REPORT_COLUMNS
    out = []
    for e in EXPECTED:
        (file_name, jcn_no, jcn_cycle, subject, category, sent, *rest) = e
        measures, lob, campaign, category_name = rest[:-3], rest[-3], rest[-2], rest[-1]
        row = dict(
            template_name="t", marketing_id="m", file_name=file_name, jcn_no=jcn_no, jcn_cycle=jcn_cycle,
            display_temp_name="T", subject=subject, category=category, sent_date=ts(sent),
            tactic="EMAIL", lob=lob, campaign_name=campaign, category_name=category_name,
        )
        names = cols[9:29]
        row.update(dict(zip(names, measures)))
        out.append(tuple(row[c] for c in cols))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture()
def golden(spark):
    return tables(
        spark, sends=SENDS, templates=TEMPLATES, optins=OPTINS, optouts=OPTOUTS,
        campaigns=CAMPAIGNS, categories=CATEGORIES,
    )


def test_named_report_matches_hand_worked_rows(golden):
    got = named_report(golden, PARAMS)
    assert tuple(got.columns) == NAMED_REPORT_COLUMNS
    assert got.schema == NAMED_REPORT
    assert _sorted([tuple(r) for r in got.collect()]) == _sorted(expected_rows())


def test_unnamed_report_has_31_columns_and_same_rows(golden):
    got = campaign_report(golden, PARAMS)
    assert tuple(got.columns) == REPORT_COLUMNS
    assert _sorted([tuple(r) for r in got.collect()]) == _sorted([r[:31] for r in expected_rows()])


def test_invariants(golden):
    rows = campaign_report(golden, PARAMS).collect()
    for r in rows:
        assert r.attempts == r.delivered + r.bounced
        assert (r.delivery_rate is None) == (r.attempts == 0)
        assert (r.unique_open_rate is None) == (r.delivered == 0)
        assert (r.unique_click_rate is None) == (r.unique_opens == 0)
        assert (r.opt_out_rate is None) == (r.delivered == 0)


def test_result_does_not_depend_on_partitioning(spark, golden):
    before = _sorted([tuple(r) for r in named_report(golden, PARAMS).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _sorted([tuple(r) for r in named_report(golden, PARAMS).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_session_time_zone_does_not_shift_days(spark, golden):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _sorted([tuple(r) for r in named_report(golden, PARAMS).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == _sorted(expected_rows())


def test_empty_opt_out_address_counts_as_none(spark, golden):
    # Send 2's opt-out row holds '' instead of NULL.
    emptied = [(tx, "" if tx == 2 else addr) for tx, addr in OPTOUTS]
    more = golden.replace(optouts=tables(spark, optouts=emptied).optouts)
    assert _sorted([tuple(r) for r in named_report(more, PARAMS).collect()]) == _sorted(expected_rows())


def test_repeated_used_campaign_code_fails_and_keeps_previous_report(spark, golden, scratch):
    target = VersionedTable(spark, f"{scratch}/report", NAMED_REPORT)
    first = refresh_report(golden, PARAMS, target)
    assert first.count() == 8
    dup = tables(spark, campaigns=CAMPAIGNS + [("1001", "Spring Sale")]).campaigns
    with pytest.raises(Exception, match="repeated lookup code"):
        refresh_report(golden.replace(campaigns=dup), PARAMS, target)
    assert _sorted([tuple(r) for r in target.current().collect()]) == _sorted(expected_rows())


def test_refresh_is_repeatable_and_drops_days_outside_window(spark, golden, scratch):
    target = VersionedTable(spark, f"{scratch}/report", NAMED_REPORT)
    refresh_report(golden, PARAMS, target)
    again = refresh_report(golden, PARAMS, target)
    assert _sorted([tuple(r) for r in again.collect()]) == _sorted(expected_rows())
    later = refresh_report(golden, PARAMS.at("2024-06-01 00:00:00"), target)
    assert later.count() == 0
    assert tuple(later.columns) == NAMED_REPORT_COLUMNS


def test_repeated_empty_codes_are_not_reported(spark, golden):
    from mailroll.operators.lookups import used_repeated_codes

    # Two made-up campaign rows with an empty number, which reads as NULL.
    campaigns = tables(spark, campaigns=CAMPAIGNS + [("", "Blank A"), ("", "Blank B")]).campaigns
    got = {(r.lookup, r.code, r.copies, r.used) for r in used_repeated_codes(
        campaign_report(golden, PARAMS), campaigns, golden.categories).collect()}
    assert got == {("campaigns", "7777", 2, False)}
