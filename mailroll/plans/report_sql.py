"""Oracle SQL for the report jobs, as plain ANSI-style SQL over the raw tables.

These statements state what the jobs return in the most literal way: they
materialise the full four-table fan-out join and aggregate it, with the
default job parameters written in.  They run on a single-node SQL engine
over views named like the input tables and serve as test oracles for the
distributed plans, which compute the same results without the fan-out.

Rates are computed in integers, ``(200 * scale * n + d) // (2 * d)``
hundredths, which is exact half-up rounding for non-negative counts.
"""

from __future__ import annotations

import datetime as dt

from mailroll.functions.time import window_bounds
from mailroll.plans.params import DEFAULT_APP, DEFAULT_DAYS

# Report time of the statements below that take none.
REPORT_TIME = dt.datetime(2026, 11, 30, 12)

_LOWER, _UPPER = window_bounds(REPORT_TIME, DEFAULT_DAYS)
LOWER = _LOWER.isoformat(sep=" ")
UPPER = _UPPER.isoformat(sep=" ")
APP = DEFAULT_APP

# Input tables with empty text read as NULL (the application name excepted).
CLEAN_INPUTS = """
s AS (
  SELECT tx_id, template_seq_id, app_name,
         NULLIF(template_name, '') AS template_name, NULLIF(marketing_id, '') AS marketing_id,
         NULLIF(input_id, '') AS input_id, NULLIF(disp_template_name, '') AS disp_template_name,
         NULLIF(del_medium, '') AS del_medium, sent_date, status_id, opened, clicked
  FROM sends),
t AS (
  SELECT seq_id, template_id, NULLIF(subject, '') AS subject,
         NULLIF(category, '') AS category, NULLIF(lob, '') AS lob
  FROM templates),
oi AS (
  SELECT tx_id, NULLIF(pri_spotlight, '') AS pri_spotlight, NULLIF(pri_sports, '') AS pri_sports,
         NULLIF(pri_pay_per_view, '') AS pri_pay_per_view, NULLIF(pri_movie_vod, '') AS pri_movie_vod,
         NULLIF(pri_product_enhance, '') AS pri_product_enhance,
         NULLIF(pri_premium_video, '') AS pri_premium_video,
         NULLIF(pri_equip_accessories, '') AS pri_equip_accessories
  FROM optins),
oo AS (SELECT tx_id, NULLIF(email_address, '') AS email_address FROM optouts),
c AS (SELECT NULLIF(jcn_no, '') AS jcn_no, NULLIF(campaign_name, '') AS campaign_name FROM campaigns),
k AS (SELECT NULLIF(category_code, '') AS category_code, NULLIF(category_name, '') AS category_name
      FROM categories)"""


def joined_rows(where: str) -> str:
    """Every row of the four-table fan-out join, restricted by ``where`` on sends ``s``."""
    return f"""
j AS (
  SELECT s.tx_id, s.app_name, s.template_name, s.marketing_id, s.input_id, s.disp_template_name,
         s.del_medium, s.sent_date, s.status_id, s.opened, s.clicked,
         t.template_id, t.subject, t.category, t.lob,
         oi.pri_spotlight, oi.pri_sports, oi.pri_pay_per_view, oi.pri_movie_vod,
         oi.pri_product_enhance, oi.pri_premium_video, oi.pri_equip_accessories,
         oo.email_address
  FROM s JOIN t ON t.seq_id = s.template_seq_id
  LEFT JOIN oi ON oi.tx_id = s.tx_id
  LEFT JOIN oo ON oo.tx_id = s.tx_id
  WHERE {where})"""


WINDOW = f"s.sent_date BETWEEN TIMESTAMP '{LOWER}' AND TIMESTAMP '{UPPER}'"
APP_WINDOW = f"s.app_name = '{APP}' AND {WINDOW}"


def rate_sql(n: str, d: str, scale: int = 100) -> str:
    return (
        f"CAST(CAST((200 * {scale} * ({n}) + ({d})) // NULLIF(2 * ({d}), 0) AS DECIMAL(18,0))"
        " * 0.01 AS DECIMAL(18,2))"
    )


def jcn_no_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} LIKE '%.shp' THEN "
        f"NULLIF(substr({col}, 3, greatest(instr({col}, '_') - 3, 0)), '') END"
    )


def jcn_cycle_sql(col: str) -> str:
    return f"CASE WHEN {col} LIKE '%.shp' THEN NULLIF(substr({col}, instr({col}, '_') + 1, 3), '') END"


TOTALS_SQL = """
  CAST(SUM(CASE WHEN status_id IN (3, -9) THEN 1 ELSE 0 END) AS BIGINT) AS attempts,
  CAST(SUM(CASE WHEN status_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
  CAST(SUM(CASE WHEN status_id = -9 THEN 1 ELSE 0 END) AS BIGINT) AS bounced,
  CAST(SUM(CASE WHEN status_id < 0 AND status_id <> -9 THEN 1 ELSE 0 END) AS BIGINT) AS scrubbed,
  CAST(SUM(CASE WHEN opened > 0 THEN 1 ELSE 0 END) AS BIGINT) AS unique_opens,
  CAST(SUM(opened) AS BIGINT) AS total_opens,
  CAST(SUM(CASE WHEN clicked > 0 THEN 1 ELSE 0 END) AS BIGINT) AS unique_clicks,
  CAST(SUM(clicked) AS BIGINT) AS total_clicks,
  CAST(COUNT(email_address) AS BIGINT) AS opt_out"""

DECLINES_SQL = """
  CAST(SUM(CASE WHEN pri_spotlight = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS spotlight,
  CAST(SUM(CASE WHEN pri_sports = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS sports,
  CAST(SUM(CASE WHEN pri_pay_per_view = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS payperview,
  CAST(SUM(CASE WHEN pri_movie_vod = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS vod,
  CAST(SUM(CASE WHEN pri_product_enhance = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS prodenhance,
  CAST(SUM(CASE WHEN pri_premium_video = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS premiumvd,
  CAST(SUM(CASE WHEN pri_equip_accessories = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS equip"""

RATES_SQL = f"""
  {rate_sql('delivered', 'attempts')} AS delivery_rate,
  {rate_sql('unique_opens', 'delivered')} AS unique_open_rate,
  {rate_sql('unique_clicks', 'unique_opens')} AS unique_click_rate,
  {rate_sql('opt_out', 'delivered', 1)} AS opt_out_rate"""


def report_groups_sql(extra_keys: str = "") -> str:
    keys = f"{extra_keys}template_name, marketing_id, input_id, disp_template_name, subject, " \
        "CAST(sent_date AS DATE), template_id, category, del_medium, lob"
    return f"""
g AS (
  SELECT {extra_keys}template_name, marketing_id, input_id, disp_template_name, subject, category,
         del_medium, lob, MIN(sent_date) AS sent_date, {TOTALS_SQL}, {DECLINES_SQL}
  FROM j
  GROUP BY {keys})"""


def report_select(extra_keys: str = "") -> str:
    return f"""
SELECT {extra_keys}template_name, marketing_id, input_id AS file_name,
       {jcn_no_sql('input_id')} AS jcn_no, {jcn_cycle_sql('input_id')} AS jcn_cycle,
       disp_template_name AS display_temp_name, subject, category, sent_date,
       attempts, delivered, bounced, scrubbed,
       {rate_sql('delivered', 'attempts')} AS delivery_rate,
       unique_clicks, total_clicks, unique_opens, total_opens,
       {rate_sql('unique_opens', 'delivered')} AS unique_open_rate,
       {rate_sql('unique_clicks', 'unique_opens')} AS unique_click_rate,
       opt_out, {rate_sql('opt_out', 'delivered', 1)} AS opt_out_rate,
       spotlight, sports, payperview, vod, prodenhance, premiumvd, equip,
       del_medium AS tactic,
       CASE lob WHEN 'C' THEN 'CONSUMER' WHEN 'B' THEN 'BUSINESS' WHEN 'BC' THEN 'BOTH' END AS lob
FROM g"""


def window_sql(as_of, days: int = DEFAULT_DAYS, app: str | None = APP) -> str:
    """Predicate on sends ``s`` for the trailing window of ``as_of`` (and the application)."""
    lower, upper = window_bounds(as_of, days)
    cond = (
        f"s.sent_date BETWEEN TIMESTAMP '{lower.isoformat(sep=' ')}' "
        f"AND TIMESTAMP '{upper.isoformat(sep=' ')}'"
    )
    return cond if app is None else f"s.app_name = '{app}' AND {cond}"


def campaign_report_sql(as_of=REPORT_TIME, days: int = DEFAULT_DAYS, app: str = APP) -> str:
    return f"WITH {CLEAN_INPUTS},{joined_rows(window_sql(as_of, days, app))},{report_groups_sql()}{report_select()}"


# Names: campaign files look up their campaign number, other files show
# themselves; a code with several rows fails the job, so the oracle takes
# the single value of each code.
NAME_LOOKUPS = """
cu AS (SELECT jcn_no, MAX(campaign_name) AS campaign_name FROM c GROUP BY jcn_no),
ku AS (SELECT category_code, MAX(category_name) AS category_name FROM k GROUP BY category_code)"""


def with_names() -> str:
    """Selects ``r.*`` plus both names, ``r`` being a CTE of 31-column report rows."""
    return f"""
SELECT r.*,
       CASE WHEN r.file_name LIKE '%.shp' THEN cu.campaign_name ELSE r.file_name END AS campaign_name,
       ku.category_name
FROM r LEFT JOIN cu ON r.file_name LIKE '%.shp' AND cu.jcn_no = r.jcn_no
       LEFT JOIN ku ON ku.category_code = r.category"""


def named_report_sql(as_of=REPORT_TIME, days: int = DEFAULT_DAYS, app: str = APP) -> str:
    return (
        f"WITH {CLEAN_INPUTS},{joined_rows(window_sql(as_of, days, app))},{report_groups_sql()},"
        f"r AS ({report_select()}),{NAME_LOOKUPS}{with_names()}"
    )


def backfill_sql(start, end, days: int = DEFAULT_DAYS, app: str = APP) -> str:
    """Every report day of ``[start, end]`` evaluated as its own run at 23:59:59.999999."""
    days_cte = f"""
d AS (SELECT CAST(generate_series AS DATE) AS report_day
      FROM generate_series(DATE '{start.isoformat()}', DATE '{end.isoformat()}', INTERVAL 1 DAY))"""
    joined = f"""
j AS (
  SELECT d.report_day, s.tx_id, s.app_name, s.template_name, s.marketing_id, s.input_id,
         s.disp_template_name, s.del_medium, s.sent_date, s.status_id, s.opened, s.clicked,
         t.template_id, t.subject, t.category, t.lob,
         oi.pri_spotlight, oi.pri_sports, oi.pri_pay_per_view, oi.pri_movie_vod,
         oi.pri_product_enhance, oi.pri_premium_video, oi.pri_equip_accessories,
         oo.email_address
  FROM d JOIN s ON s.app_name = '{app}'
        AND s.sent_date >= CAST(d.report_day - INTERVAL {days} DAY AS TIMESTAMP)
        AND s.sent_date < CAST(d.report_day + INTERVAL 1 DAY AS TIMESTAMP)
  JOIN t ON t.seq_id = s.template_seq_id
  LEFT JOIN oi ON oi.tx_id = s.tx_id
  LEFT JOIN oo ON oo.tx_id = s.tx_id)"""
    return (
        f"WITH {CLEAN_INPUTS},{days_cte},{joined},{report_groups_sql('report_day, ')},"
        f"r AS ({report_select('report_day, ')}),{NAME_LOOKUPS}{with_names()}"
    )


CAMPAIGN_REPORT_SQL = campaign_report_sql()

CAMPAIGN_REPORT_ALL_APPS_SQL = (
    f"WITH {CLEAN_INPUTS},{joined_rows(WINDOW)},{report_groups_sql('app_name, ')}"
    f"{report_select('app_name, ')}"
)

NAMED_REPORT_SQL = named_report_sql()

BACKFILL_SQL = backfill_sql(
    REPORT_TIME.date() - dt.timedelta(days=DEFAULT_DAYS), REPORT_TIME.date()
)

# Named report of one application over every send day with a send time.
ALL_DAYS = f"s.app_name = '{APP}' AND s.sent_date IS NOT NULL"
STREAM_REPORT_SQL = (
    f"WITH {CLEAN_INPUTS},{joined_rows(ALL_DAYS)},"
    f"{report_groups_sql()},r AS ({report_select()}),{NAME_LOOKUPS}{with_names()}"
)

# Weekly report: ISO weeks (Mondays) in place of send days.
CAMPAIGN_REPORT_WEEKLY_SQL = (
    f"WITH {CLEAN_INPUTS},{joined_rows(APP_WINDOW)},"
    + report_groups_sql("CAST(date_trunc('week', sent_date) AS DATE) AS week_start, ").replace(
        "GROUP BY CAST(date_trunc('week', sent_date) AS DATE) AS week_start, ",
        "GROUP BY CAST(date_trunc('week', sent_date) AS DATE), ",
    ).replace("CAST(sent_date AS DATE), ", "")
    + report_select("week_start, ")
)
