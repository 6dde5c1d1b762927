"""Declared schemas of the six input tables and of the report.

Every column is nullable.  Join keys are ``bigint``; campaign numbers and
cycles stay text because their leading zeros are significant.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENDS = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("template_seq_id", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("template_name", T.StringType()),
        T.StructField("marketing_id", T.StringType()),
        T.StructField("input_id", T.StringType()),
        T.StructField("disp_template_name", T.StringType()),
        T.StructField("del_medium", T.StringType()),
        T.StructField("sent_date", T.TimestampNTZType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("opened", T.IntegerType()),
        T.StructField("clicked", T.IntegerType()),
    ]
)

TEMPLATES = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("template_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("lob", T.StringType()),
    ]
)

# Preference flags of an opt-in row, paired with the report column that
# counts the declines of each, in report order.
PREFERENCE_FLAGS: tuple[tuple[str, str], ...] = (
    ("pri_spotlight", "spotlight"),
    ("pri_sports", "sports"),
    ("pri_pay_per_view", "payperview"),
    ("pri_movie_vod", "vod"),
    ("pri_product_enhance", "prodenhance"),
    ("pri_premium_video", "premiumvd"),
    ("pri_equip_accessories", "equip"),
)

OPTINS = T.StructType(
    [T.StructField("tx_id", T.LongType())]
    + [T.StructField(flag, T.StringType()) for flag, _ in PREFERENCE_FLAGS]
)

OPTOUTS = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("email_address", T.StringType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("jcn_no", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_code", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sends": SENDS,
    "templates": TEMPLATES,
    "optins": OPTINS,
    "optouts": OPTOUTS,
    "campaigns": CAMPAIGNS,
    "categories": CATEGORIES,
}

# Text columns kept exactly as stored, '' included.  The application name
# is compared with equality in the report filter, so it is left bare.
KEEP_EMPTY_TEXT: dict[str, tuple[str, ...]] = {"sends": ("app_name",)}

COUNT = T.LongType()
RATE = T.DecimalType(18, 2)

# The 31 columns of the report, in insert order.
REPORT = T.StructType(
    [
        T.StructField("template_name", T.StringType()),
        T.StructField("marketing_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("jcn_no", T.StringType()),
        T.StructField("jcn_cycle", T.StringType()),
        T.StructField("display_temp_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sent_date", T.TimestampNTZType()),
        T.StructField("attempts", COUNT),
        T.StructField("delivered", COUNT),
        T.StructField("bounced", COUNT),
        T.StructField("scrubbed", COUNT),
        T.StructField("delivery_rate", RATE),
        T.StructField("unique_clicks", COUNT),
        T.StructField("total_clicks", COUNT),
        T.StructField("unique_opens", COUNT),
        T.StructField("total_opens", COUNT),
        T.StructField("unique_open_rate", RATE),
        T.StructField("unique_click_rate", RATE),
        T.StructField("opt_out", COUNT),
        T.StructField("opt_out_rate", RATE),
    ]
    + [T.StructField(out, COUNT) for _, out in PREFERENCE_FLAGS]
    + [
        T.StructField("tactic", T.StringType()),
        T.StructField("lob", T.StringType()),
    ]
)

# The stored report: the 31 columns plus the two looked-up names.
NAMED_REPORT = T.StructType(
    REPORT.fields
    + [
        T.StructField("campaign_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]
)

REPORT_COLUMNS: tuple[str, ...] = tuple(REPORT.fieldNames())
NAMED_REPORT_COLUMNS: tuple[str, ...] = tuple(NAMED_REPORT.fieldNames())

# The six identity columns the keyed export carries.
EXPORT_COLUMNS: tuple[str, ...] = REPORT_COLUMNS[:6]
