"""Job parameters from the session configuration, and the command-line entry."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from mailroll.__main__ import job_names, main
from mailroll.plans.params import ReportParams, params_from_session
from mailroll.plans.report_sql import REPORT_TIME


def test_parameters_come_from_session_configuration(spark, monkeypatch):
    assert params_from_session(spark) == ReportParams(as_of=REPORT_TIME)
    spark.conf.set("mailroll.app", "CAREMAIL")
    spark.conf.set("mailroll.as_of", "2026-11-15 08:00:00")
    spark.conf.set("mailroll.days", "7")
    try:
        assert params_from_session(spark) == ReportParams("CAREMAIL", dt.datetime(2026, 11, 15, 8), 7)
    finally:
        for key in ("mailroll.app", "mailroll.as_of", "mailroll.days"):
            spark.conf.unset(key)
    monkeypatch.delenv("MAILROLL_AS_OF")
    assert abs(params_from_session(spark).as_of - dt.datetime.now()) < dt.timedelta(minutes=5)


def test_negative_window_is_rejected():
    with pytest.raises(ValueError):
        ReportParams(days=-1)


def test_command_line_lists_jobs_and_writes_a_result(spark, sf0001, scratch):
    names = job_names()
    assert "campaign_report_refresh" in names and "template_window_totals" in names
    assert "load_typed_table" not in names
    out = os.path.join(scratch, "totals")
    assert main(["template_window_totals", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["template_window_totals", sf0001, "--output", out])
