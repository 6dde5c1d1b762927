"""Scalar lookups of campaign and category names.

A lookup gives NULL when no dimension row matches, the value when exactly
one does, and fails the query when a row actually uses a code that two or
more dimension rows carry.  Repeated codes that no row uses are harmless.

The dimension is first reduced to one row per code (with its copy count),
so the lookup is a many-to-one left join that never adds rows.  The failure
is an in-plan ``raise_error``: a job that writes or collects the looked-up
column fails before anything is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.functions.text import is_campaign_file
from mailroll.operators.dimensions import bounded_broadcast


class LookupKeyError(RuntimeError):
    """A lookup code used by the report matches two or more dimension rows."""


DUPLICATE_CODE_MESSAGE = "repeated lookup code used by the report: "


def code_copies(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per code: ``_code``, ``_copies`` and the value when unique."""
    return dim.groupBy(F.col(key).alias("_code")).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(value).alias("_value")
    )


def scalar_lookup(df: DataFrame, code: Column, dim: DataFrame, key: str, value: str, out: str, what: str) -> DataFrame:
    """Adds column ``out``: ``dim.value`` of the single ``dim`` row whose ``key`` equals ``code``.

    ``code`` is evaluated on ``df``; a NULL code matches nothing.  Codes
    compare exactly (case and blanks matter).
    """
    lookup = bounded_broadcast(code_copies(dim, key, value), bounded_by=dim)
    tagged = df.withColumn("_lookup_code", code)
    joined = tagged.join(lookup, tagged["_lookup_code"] == lookup["_code"], "left")
    result = F.when(
        F.col("_copies") > 1,
        F.raise_error(F.concat(F.lit(f"{DUPLICATE_CODE_MESSAGE}{what} "), F.col("_lookup_code"))),
    ).otherwise(F.col("_value"))
    return joined.withColumn(out, result.cast("string")).drop("_lookup_code", "_code", "_copies", "_value")


def add_campaign_name(report: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign files get the name of their campaign number (NULL if none);
    other files, NULL names included, show their file name."""
    shp = is_campaign_file(F.col("file_name"))
    looked = scalar_lookup(
        report,
        F.when(shp, F.col("jcn_no")),
        campaigns,
        "jcn_no",
        "campaign_name",
        "_campaign_name",
        "campaign number",
    )
    # A NULL file name is not a campaign file, so it shows itself: NULL.
    name = F.when(shp, F.col("_campaign_name")).otherwise(F.col("file_name"))
    return looked.withColumn("campaign_name", name).drop("_campaign_name")


def add_category_name(report: DataFrame, categories: DataFrame) -> DataFrame:
    """Category name of the report row's category code; NULL if none."""
    return scalar_lookup(
        report,
        F.col("category"),
        categories,
        "category_code",
        "category_name",
        "category_name",
        "category code",
    )


def add_names(report: DataFrame, campaigns: DataFrame, categories: DataFrame) -> DataFrame:
    """Both looked-up names, in the order the stored report lists them."""
    return add_category_name(add_campaign_name(report, campaigns), categories)


def used_repeated_codes(
    report: DataFrame, campaigns: DataFrame, categories: DataFrame
) -> DataFrame:
    """Every repeated lookup code with whether some report row uses it.

    Columns: ``lookup, code, copies, used``.  The report is read once: each
    row contributes the campaign number it would look up (campaign files
    only) and its category code.
    """

    def repeated(dim: DataFrame, key: str, value: str, name: str) -> DataFrame:
        # NULL is not a code: no row looks it up, so it can never fail a run.
        return (
            code_copies(dim, key, value)
            .where((F.col("_copies") > 1) & F.col("_code").isNotNull())
            .select(F.lit(name).alias("lookup"), F.col("_code").alias("code"), F.col("_copies").alias("copies"))
        )

    looked_up = F.array(
        F.struct(
            F.lit("campaigns").alias("lookup"),
            F.when(is_campaign_file(F.col("file_name")), F.col("jcn_no")).alias("code"),
        ),
        F.struct(F.lit("categories").alias("lookup"), F.col("category").alias("code")),
    )
    used = (
        report.select(F.explode(looked_up).alias("u"))
        .select("u.lookup", "u.code")
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("used", F.lit(True))
    )
    dups = repeated(campaigns, "jcn_no", "campaign_name", "campaigns").unionByName(
        repeated(categories, "category_code", "category_name", "categories")
    )
    return dups.join(used, ["lookup", "code"], "left").select(
        "lookup", "code", "copies", F.coalesce(F.col("used"), F.lit(False)).alias("used")
    )
