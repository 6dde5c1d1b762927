"""Every query against its oracle SQL, run in DuckDB over the same Parquet tables.

The oracle SQL materialises the full fan-out join; the Spark plans never
do, so agreement checks the weighting, the windows, the null rules and the
rounding together.  Runs on sf0.01 and on the small copy with odd rows
(nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from mailroll import jobs
from mailroll.plans import quality_sql, report_sql, rollups_sql

CASES = {
    "load_sends": quality_sql.LOAD_SENDS_SQL,
    "load_templates": quality_sql.LOAD_TEMPLATES_SQL,
    "load_optins": quality_sql.LOAD_OPTINS_SQL,
    "load_optouts": quality_sql.LOAD_OPTOUTS_SQL,
    "load_campaigns": quality_sql.LOAD_CAMPAIGNS_SQL,
    "load_categories": quality_sql.LOAD_CATEGORIES_SQL,
    "campaign_report": report_sql.CAMPAIGN_REPORT_SQL,
    "campaign_report_all_apps": report_sql.CAMPAIGN_REPORT_ALL_APPS_SQL,
    "campaign_report_weekly": report_sql.CAMPAIGN_REPORT_WEEKLY_SQL,
    "campaign_report_refresh": report_sql.NAMED_REPORT_SQL,
    "campaign_report_incremental": report_sql.NAMED_REPORT_SQL,
    "campaign_report_backfill": report_sql.BACKFILL_SQL,
    "template_day_delivery": rollups_sql.TEMPLATE_DAY_DELIVERY_SQL,
    "template_window_totals": rollups_sql.TEMPLATE_WINDOW_TOTALS_SQL,
    "template_period_change": rollups_sql.TEMPLATE_PERIOD_CHANGE_SQL,
    "campaign_cycle_totals": rollups_sql.CAMPAIGN_CYCLE_TOTALS_SQL,
    "category_daily_totals": rollups_sql.CATEGORY_DAILY_TOTALS_SQL,
    "medium_daily_engagement": rollups_sql.MEDIUM_DAILY_ENGAGEMENT_SQL,
    "lob_window_totals": rollups_sql.LOB_WINDOW_TOTALS_SQL,
    "marketing_id_totals": rollups_sql.MARKETING_ID_TOTALS_SQL,
    "file_delivery_summary": rollups_sql.FILE_DELIVERY_SUMMARY_SQL,
    "preference_declines_daily": rollups_sql.PREFERENCE_DECLINES_DAILY_SQL,
    "app_daily_volume": rollups_sql.APP_DAILY_VOLUME_SQL,
    "orphan_sends": quality_sql.ORPHAN_SENDS_SQL,
    "orphan_tracking_rows": quality_sql.ORPHAN_TRACKING_ROWS_SQL,
    "repeated_send_ids": quality_sql.REPEATED_SEND_IDS_SQL,
    "send_date_anomalies": quality_sql.SEND_DATE_ANOMALIES_SQL,
    "campaign_file_fields": quality_sql.CAMPAIGN_FILE_FIELDS_SQL,
    "unmatched_campaign_files": quality_sql.UNMATCHED_CAMPAIGN_FILES_SQL,
    "lookup_key_check": quality_sql.LOOKUP_KEY_CHECK_SQL,
    "tracking_fanout": quality_sql.TRACKING_FANOUT_SQL,
    "engagement_anomalies": quality_sql.ENGAGEMENT_ANOMALIES_SQL,
    "preference_flag_profile": quality_sql.PREFERENCE_FLAG_PROFILE_SQL,
    "sends_after_optout": quality_sql.SENDS_AFTER_OPTOUT_SQL,
    "optout_addresses_distinct": quality_sql.OPTOUT_ADDRESSES_DISTINCT_SQL,
    "send_time_labels": quality_sql.SEND_TIME_LABELS_SQL,
    "delivery_status_stream": rollups_sql.APP_DAILY_VOLUME_SQL,
    "campaign_report_stream": report_sql.STREAM_REPORT_SQL,
    "optout_stream_counts": quality_sql.OPTOUT_STREAM_COUNTS_SQL,
}

# Jobs that look up names fail on the odd-rows copy: it holds a repeated
# campaign number and a repeated category code that report rows use.
USES_NAMES = {
    "campaign_report_refresh",
    "category_daily_totals",
    "campaign_report_incremental",
    "campaign_report_backfill",
    "campaign_cycle_totals",
    "campaign_report_stream",
}


@pytest.fixture(scope="module")
def sf001_duck(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001(spark, sf001, sf001_duck, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001_duck, CASES[name])


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    return folder


@pytest.mark.parametrize("name", sorted(set(CASES) - USES_NAMES))
def test_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])


@pytest.mark.parametrize("name", sorted(USES_NAMES))
def test_odd_rows_used_repeated_code_fails(spark, odd, name):
    with pytest.raises(Exception, match="repeated lookup code"):
        getattr(jobs, name)(spark, odd).collect()


def test_optout_estimates_within_five_percent(spark, sf001):
    exact = {r.template_id: r.addresses for r in jobs.optout_addresses_distinct(spark, sf001).collect()}
    approx = {r.template_id: r.addresses_est for r in jobs.optout_addresses_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
