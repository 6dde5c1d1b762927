"""Oracle SQL for the roll-ups, over the fully fanned-out join.

Each statement aggregates the literal four-table join (see
:mod:`mailroll.plans.report_sql`) along its roll-up key, with the default
job parameters written in.
"""

from __future__ import annotations

import datetime as dt

from mailroll.plans.report_sql import (
    APP,
    APP_WINDOW,
    CLEAN_INPUTS,
    DECLINES_SQL,
    RATES_SQL,
    REPORT_TIME,
    TOTALS_SQL,
    jcn_cycle_sql,
    jcn_no_sql,
    joined_rows,
    rate_sql,
    window_sql,
)

TOTAL_COLUMNS = (
    "attempts, delivered, bounced, scrubbed, unique_opens, total_opens, unique_clicks, "
    "total_clicks, opt_out"
)
RATE_COLUMNS = RATES_SQL

_JOINED = f"WITH {CLEAN_INPUTS},{joined_rows(APP_WINDOW)}"


def _totals_by(key_select: str, group_by: str, extra: str = "", extra_cols: str = "") -> str:
    return f"""{_JOINED},
g AS (SELECT {key_select}, {extra}{TOTALS_SQL} FROM j GROUP BY {group_by})
SELECT {group_by_names(key_select)}, {extra_cols}{TOTAL_COLUMNS}, {RATE_COLUMNS} FROM g"""


def group_by_names(key_select: str) -> str:
    names = []
    for part in key_select.split(","):
        part = part.strip()
        names.append(part.split(" AS ")[-1].strip() if " AS " in part else part)
    return ", ".join(names)


TEMPLATE_DAY_DELIVERY_SQL = f"""
WITH {CLEAN_INPUTS},
d AS (
  SELECT t.template_id, CAST(s.sent_date AS DATE) AS send_day,
         CAST(SUM(CASE WHEN s.status_id IN (3, -9) THEN 1 ELSE 0 END) AS BIGINT) AS attempts,
         CAST(SUM(CASE WHEN s.status_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS delivered
  FROM s JOIN t ON t.seq_id = s.template_seq_id
  WHERE {APP_WINDOW}
  GROUP BY 1, 2)
SELECT template_id, send_day, attempts, delivered, {rate_sql('delivered', 'attempts')} AS delivery_rate
FROM d"""

TEMPLATE_WINDOW_TOTALS_SQL = _totals_by("template_id", "template_id")

# The totals of the window, and those of an equally long one before it.
TEMPLATE_PERIOD_CHANGE_SQL = f"""
WITH now AS ({TEMPLATE_WINDOW_TOTALS_SQL}),
prev AS ({TEMPLATE_WINDOW_TOTALS_SQL.replace(APP_WINDOW, window_sql(REPORT_TIME - dt.timedelta(days=31), 30, APP))})
SELECT template_id,
       COALESCE(now.attempts, 0) AS attempts, COALESCE(prev.attempts, 0) AS prev_attempts,
       COALESCE(now.delivered, 0) AS delivered, COALESCE(prev.delivered, 0) AS prev_delivered,
       COALESCE(now.opt_out, 0) AS opt_out, COALESCE(prev.opt_out, 0) AS prev_opt_out,
       now.delivery_rate, prev.delivery_rate AS prev_delivery_rate,
       CAST(now.delivery_rate - prev.delivery_rate AS DECIMAL(18,2)) AS delivery_rate_change,
       now.unique_open_rate, prev.unique_open_rate AS prev_unique_open_rate,
       CAST(now.unique_open_rate - prev.unique_open_rate AS DECIMAL(18,2)) AS unique_open_rate_change,
       now.unique_click_rate, prev.unique_click_rate AS prev_unique_click_rate,
       CAST(now.unique_click_rate - prev.unique_click_rate AS DECIMAL(18,2)) AS unique_click_rate_change
FROM now FULL JOIN prev USING (template_id)"""

MEDIUM_DAILY_ENGAGEMENT_SQL = f"""{_JOINED},
g AS (SELECT del_medium AS tactic, CAST(sent_date AS DATE) AS send_day, {TOTALS_SQL}
      FROM j GROUP BY 1, 2)
SELECT tactic, send_day, {TOTAL_COLUMNS}, {RATE_COLUMNS} FROM g"""

LOB_WINDOW_TOTALS_SQL = f"""{_JOINED},
g AS (SELECT CASE lob WHEN 'C' THEN 'CONSUMER' WHEN 'B' THEN 'BUSINESS' WHEN 'BC' THEN 'BOTH' END AS lob,
             {TOTALS_SQL}
      FROM j GROUP BY 1)
SELECT lob, {TOTAL_COLUMNS}, {RATE_COLUMNS} FROM g"""

MARKETING_ID_TOTALS_SQL = f"""{_JOINED},
g AS (SELECT marketing_id, MIN(sent_date) AS first_sent, {TOTALS_SQL} FROM j GROUP BY 1)
SELECT marketing_id, first_sent, {TOTAL_COLUMNS}, {RATE_COLUMNS} FROM g"""

FILE_DELIVERY_SUMMARY_SQL = f"""{_JOINED},
g AS (SELECT input_id AS file_name, MIN(sent_date) AS first_sent, MAX(sent_date) AS last_sent,
             {TOTALS_SQL}
      FROM j GROUP BY 1)
SELECT file_name, {jcn_no_sql('file_name')} AS jcn_no, {jcn_cycle_sql('file_name')} AS jcn_cycle,
       first_sent, last_sent, {TOTAL_COLUMNS}, {RATE_COLUMNS} FROM g"""

CAMPAIGN_CYCLE_TOTALS_SQL = f"""{_JOINED},
g AS (SELECT {jcn_no_sql('input_id')} AS jcn_no, {jcn_cycle_sql('input_id')} AS jcn_cycle, {TOTALS_SQL}
      FROM j WHERE input_id LIKE '%.shp' GROUP BY 1, 2),
cu AS (SELECT jcn_no, MAX(campaign_name) AS campaign_name FROM c GROUP BY jcn_no)
SELECT g.jcn_no, g.jcn_cycle, cu.campaign_name, {TOTAL_COLUMNS}, {RATE_COLUMNS}
FROM g LEFT JOIN cu ON cu.jcn_no = g.jcn_no"""

CATEGORY_DAILY_TOTALS_SQL = f"""{_JOINED},
ku AS (SELECT category_code, MAX(category_name) AS category_name FROM k GROUP BY category_code),
g AS (SELECT ku.category_name, CAST(j.sent_date AS DATE) AS send_day, {TOTALS_SQL}
      FROM j LEFT JOIN ku ON ku.category_code = j.category GROUP BY 1, 2)
SELECT category_name, send_day, {TOTAL_COLUMNS}, {RATE_COLUMNS} FROM g"""

PREFERENCE_DECLINES_DAILY_SQL = f"""{_JOINED}
SELECT template_id, CAST(sent_date AS DATE) AS send_day, {DECLINES_SQL}
FROM j GROUP BY 1, 2"""

APP_DAILY_VOLUME_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT app_name, CAST(sent_date AS DATE) AS send_day,
       CAST(COUNT(*) AS BIGINT) AS sends,
       CAST(SUM(CASE WHEN status_id IN (3, -9) THEN 1 ELSE 0 END) AS BIGINT) AS attempts,
       CAST(SUM(CASE WHEN status_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
       CAST(SUM(CASE WHEN status_id = -9 THEN 1 ELSE 0 END) AS BIGINT) AS bounced,
       CAST(SUM(CASE WHEN status_id < 0 AND status_id <> -9 THEN 1 ELSE 0 END) AS BIGINT) AS scrubbed,
       CAST(SUM(CASE WHEN status_id IS NULL OR status_id >= 0 AND status_id <> 3 THEN 1 ELSE 0 END)
            AS BIGINT) AS other
FROM s GROUP BY 1, 2"""
