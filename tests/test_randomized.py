"""Randomized differential test: the weighted report against the literal fan-out join.

Inputs are made up by hypothesis from small value pools, so message ids
repeat across sends and tracking rows, every text column holds NULL and
``''``, application names vary by case and blanks, send times sit on the
window edges, and templates may be missing.  The oracle SQL builds the full
four-table fan-out in DuckDB; the Spark plan never does.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import tables
from compare import duck_rows, spark_rows
from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report
from mailroll.plans.report_sql import CAMPAIGN_REPORT_SQL, REPORT_TIME
from mailroll.schemas import TABLE_SCHEMAS

TEXT = st.sampled_from(["t1", "t2", "", None])
APP = st.sampled_from(["AEDW", "AEDW", "AEDW", "AEDW ", "aedw", "", None])
FILES = st.sampled_from(["JC000001_001.shp", "JC000002_01.shp", "JC_003.shp", "JC000004.shp", "x.SHP", "l.csv", "", None])
TIMES = st.sampled_from(
    [
        dt.datetime(2026, 10, 30, 23, 59, 59),
        dt.datetime(2026, 10, 31, 0, 0, 0),
        dt.datetime(2026, 11, 15, 8, 30, 0),
        dt.datetime(2026, 11, 15, 17, 0, 0),
        dt.datetime(2026, 11, 16, 9, 0, 0),
        dt.datetime(2026, 11, 20, 9, 0, 0),
        dt.datetime(2026, 11, 30, 12, 0, 0),
        dt.datetime(2026, 11, 30, 12, 0, 1),
        None,
    ]
)
SMALL = st.sampled_from([None, 0, 1, 4])
TX = st.integers(1, 6)

SENDS = st.lists(
    st.tuples(
        TX, st.sampled_from([1, 2, 3, 9, None]), APP, TEXT, TEXT, FILES, TEXT, st.sampled_from(["EMAIL", "", None]),
        TIMES, st.sampled_from([3, -9, -2, 0, 1, None]), SMALL, SMALL,
    ),
    min_size=1,
    max_size=14,
)
TEMPLATES = st.lists(
    st.tuples(st.sampled_from([100, 101]), TEXT, st.sampled_from(["K1", "K2", "", None]), st.sampled_from(["C", "B", "BC", "X", "", None])),
    min_size=3,
    max_size=3,
)
FLAG = st.sampled_from(["N", "n", " N", "Y", "", None])
OPTINS = st.lists(st.tuples(TX, FLAG, FLAG, FLAG, FLAG, FLAG, FLAG, FLAG), max_size=6)
OPTOUTS = st.lists(st.tuples(TX, st.sampled_from(["a@x", "", None, " A@X "])), max_size=6)


def _frame(name: str, rows: list[tuple]) -> pd.DataFrame:
    schema = TABLE_SCHEMAS[name]
    pdf = pd.DataFrame(rows, columns=schema.fieldNames())
    for field in schema.fields:
        kind = field.dataType.simpleString()
        if kind in ("bigint", "int"):
            pdf[field.name] = pdf[field.name].astype("Int64")
        elif kind == "timestamp_ntz":
            pdf[field.name] = pd.to_datetime(pdf[field.name])
        else:
            pdf[field.name] = pdf[field.name].astype(object)
    return pdf


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sends=SENDS, templates=TEMPLATES, optins=OPTINS, optouts=OPTOUTS)
def test_weighted_report_equals_fan_out_join(spark, sends, templates, optins, optouts):
    template_rows = [(i + 1,) + row for i, row in enumerate(templates)]
    # One made-up send that is always reported, so no example is trivially empty.
    anchor = (1, 1, "AEDW", "t1", "m", "JC000001_001.shp", "T", "EMAIL", dt.datetime(2026, 11, 15, 8, 30), 3, 1, 1)
    data = {"sends": [anchor] + sends, "templates": template_rows, "optins": optins, "optouts": optouts}
    con = duckdb.connect()
    for name, rows in data.items():
        con.register(name, _frame(name, rows))
    got = campaign_report(tables(spark, **data), ReportParams(as_of=REPORT_TIME))
    columns, rows = spark_rows(got)
    assert rows
    assert (columns, rows) == duck_rows(con, CAMPAIGN_REPORT_SQL)
