"""Oracle SQL for the data-quality views and the typed loads, for tests on a single-node engine."""

from __future__ import annotations

from mailroll.plans.quality import plausible_span
from mailroll.plans.report_sql import (
    APP,
    APP_WINDOW,
    CLEAN_INPUTS,
    CAMPAIGN_REPORT_SQL,
    REPORT_TIME,
    jcn_cycle_sql,
    jcn_no_sql,
)
from mailroll.schemas import PREFERENCE_FLAGS

LOAD_SENDS_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM s"
LOAD_TEMPLATES_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM t"
LOAD_OPTINS_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM oi"
LOAD_OPTOUTS_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM oo"
LOAD_CAMPAIGNS_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM c"
LOAD_CATEGORIES_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM k"

ORPHAN_SENDS_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT template_seq_id, CAST(COUNT(*) AS BIGINT) AS sends,
       MIN(sent_date) AS first_sent, MAX(sent_date) AS last_sent
FROM s
WHERE template_seq_id IS NULL OR template_seq_id NOT IN (SELECT seq_id FROM t)
GROUP BY 1"""

ORPHAN_TRACKING_ROWS_SQL = f"""
WITH {CLEAN_INPUTS},
tr AS (SELECT 'optins' AS source, tx_id FROM oi UNION ALL SELECT 'optouts', tx_id FROM oo)
SELECT source, tx_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM tr WHERE tx_id NOT IN (SELECT tx_id FROM s)
GROUP BY 1, 2"""

REPEATED_SEND_IDS_SQL = """
WITH v AS (SELECT tx_id, COUNT(*) AS copies FROM sends GROUP BY ALL_COLUMNS)
SELECT tx_id, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions
FROM v GROUP BY tx_id HAVING SUM(copies) >= 2""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY tx_id, template_seq_id, app_name, template_name, marketing_id, input_id, "
    "disp_template_name, del_medium, sent_date, status_id, opened, clicked",
)

EARLIEST, LATEST = (time.isoformat(sep=" ") for time in plausible_span(REPORT_TIME))

SEND_DATE_ANOMALIES_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT tx_id, sent_date, app_name,
       CASE WHEN sent_date IS NULL THEN 'missing'
            WHEN sent_date < TIMESTAMP '{EARLIEST}' THEN 'too_early'
            ELSE 'too_late' END AS reason
FROM s
WHERE sent_date IS NULL
   OR sent_date < TIMESTAMP '{EARLIEST}'
   OR sent_date > TIMESTAMP '{LATEST}'"""

CAMPAIGN_FILE_FIELDS_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT input_id, input_id LIKE '%.shp' AS is_shp,
       {jcn_no_sql('input_id')} AS jcn_no, {jcn_cycle_sql('input_id')} AS jcn_cycle,
       CAST(COUNT(*) AS BIGINT) AS sends
FROM s WHERE input_id IS NOT NULL GROUP BY input_id"""

UNMATCHED_CAMPAIGN_FILES_SQL = f"""
WITH {CLEAN_INPUTS},
f AS (SELECT input_id, {jcn_no_sql('input_id')} AS jcn_no, CAST(COUNT(*) AS BIGINT) AS sends
      FROM s WHERE input_id LIKE '%.shp' GROUP BY input_id)
SELECT input_id, jcn_no, sends FROM f
WHERE jcn_no IS NULL OR jcn_no NOT IN (SELECT jcn_no FROM c WHERE jcn_no IS NOT NULL)"""

LOOKUP_KEY_CHECK_SQL = f"""
WITH r AS ({CAMPAIGN_REPORT_SQL}),
{CLEAN_INPUTS},
d AS (SELECT 'campaigns' AS lookup, jcn_no AS code, CAST(COUNT(*) AS BIGINT) AS copies
      FROM c WHERE jcn_no IS NOT NULL GROUP BY jcn_no HAVING COUNT(*) > 1
      UNION ALL
      SELECT 'categories', category_code, CAST(COUNT(*) AS BIGINT)
      FROM k WHERE category_code IS NOT NULL GROUP BY category_code HAVING COUNT(*) > 1)
SELECT lookup, code, copies,
       CASE WHEN lookup = 'campaigns'
            THEN EXISTS (SELECT 1 FROM r WHERE r.file_name LIKE '%.shp' AND r.jcn_no = d.code)
            ELSE EXISTS (SELECT 1 FROM r WHERE r.category = d.code) END AS used
FROM d"""

TRACKING_FANOUT_SQL = f"""
WITH {CLEAN_INPUTS},
sc AS (SELECT tx_id, COUNT(*) AS n FROM s GROUP BY tx_id),
ic AS (SELECT tx_id, COUNT(*) AS n FROM oi GROUP BY tx_id),
xc AS (SELECT tx_id, COUNT(*) AS n FROM oo GROUP BY tx_id)
SELECT sc.tx_id, CAST(sc.n AS BIGINT) AS send_rows,
       CAST(COALESCE(ic.n, 0) AS BIGINT) AS optin_rows, CAST(COALESCE(xc.n, 0) AS BIGINT) AS optout_rows,
       CAST(sc.n * greatest(COALESCE(ic.n, 0), 1) * greatest(COALESCE(xc.n, 0), 1) AS BIGINT) AS joined_rows
FROM sc LEFT JOIN ic ON ic.tx_id = sc.tx_id LEFT JOIN xc ON xc.tx_id = sc.tx_id
WHERE ic.tx_id IS NOT NULL OR xc.tx_id IS NOT NULL"""

ENGAGEMENT_ANOMALIES_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT tx_id, status_id, opened, clicked, 'engaged_not_delivered' AS anomaly FROM s
WHERE (opened > 0 OR clicked > 0) AND (status_id IS NULL OR status_id <> 3)
UNION ALL
SELECT tx_id, status_id, opened, clicked, 'click_without_open' FROM s
WHERE clicked > 0 AND (opened IS NULL OR opened = 0)"""

PREFERENCE_FLAG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{flag}' AS flag, {flag} AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM optins GROUP BY 2"
    for flag, _ in PREFERENCE_FLAGS
)

OPTOUT_ADDRESSES_DISTINCT_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT t.template_id, CAST(COUNT(DISTINCT lower(trim(oo.email_address))) AS BIGINT) AS addresses
FROM s JOIN t ON t.seq_id = s.template_seq_id JOIN oo ON oo.tx_id = s.tx_id
WHERE {APP_WINDOW} AND oo.email_address IS NOT NULL AND trim(oo.email_address) <> ''
GROUP BY 1"""

SEND_TIME_LABELS_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT tx_id, sent_date, strftime(sent_date, '%m%d%Y') AS day_label,
       strftime(sent_date, '%m/%d/%Y %I:%M:%S %p') AS stamp
FROM s"""

OPTOUT_STREAM_COUNTS_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT t.template_id, CAST(COUNT(*) AS BIGINT) AS opt_out
FROM oo JOIN s ON s.tx_id = oo.tx_id JOIN t ON t.seq_id = s.template_seq_id
WHERE s.app_name = '{APP}' AND oo.email_address IS NOT NULL
GROUP BY 1"""

# With ten days of grace.
SENDS_AFTER_OPTOUT_SQL = r"""
WITH outs AS (
  SELECT DISTINCT tx_id, LOWER(REGEXP_REPLACE(email_address, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS address FROM optouts),
m AS (
  SELECT tx_id, MIN(sent_date) FILTER (sent_date <> TIMESTAMP '1900-01-01 00:00:00') AS sent_date,
         COALESCE(BOOL_OR(status_id IN (3, -9)), FALSE) AS attempted
  FROM sends GROUP BY tx_id),
a AS (
  SELECT address, tx_id, sent_date, attempted, MIN(sent_date) OVER (PARTITION BY address) AS optout_sent
  FROM outs JOIN m USING (tx_id) WHERE address <> '' AND sent_date IS NOT NULL)
SELECT address, tx_id, sent_date, optout_sent FROM a
WHERE attempted AND sent_date > optout_sent + INTERVAL 240 HOUR"""
