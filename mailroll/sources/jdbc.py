"""JDBC sources: queries evaluated by a remote database, and whole tables read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """Rows of ``query``, evaluated by the database, in one partition (small results)."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("preferTimestampNTZ", "true")
        .options(**options)
        .load()
    )


#: One row in about so many is looked at to find even ranges.
SAMPLED = 500


def even_cuts(spark: SparkSession, url: str, table: str, key: str, parts: int, **options: str) -> list[int]:
    """Keys that cut ``table`` into at most ``parts`` ranges of about as many rows each.

    The database picks rows by a hash of the whole-number ``key``, so gaps,
    outliers and steps in the keys don't matter.
    """
    chosen = f'MOD(MOD(ABS("{key}"), 1000003) * 7919, 1000003) < {1000003 // SAMPLED}'
    sample = read_query(spark, url, f'SELECT "{key}" FROM {table} WHERE {chosen}', **options)
    shares = [i / parts for i in range(1, parts)]
    return sorted({int(cut) for cut in sample.approxQuantile(key, shares, 0.1 / parts)}) if shares else []


def read_by_key(spark: SparkSession, url: str, table: str, key: str, parts: int, **options: str) -> DataFrame:
    """All rows of ``table``, each once, read by up to ``parts`` tasks in ranges of ``key``; NULL keys are in the first."""
    cuts = even_cuts(spark, url, table, key, parts, **options)
    column = f'"{key}"'
    ranges = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    predicates = [f"{column} < {cuts[0]} OR {column} IS NULL", *ranges, f"{column} >= {cuts[-1]}"] if cuts else ["1 = 1"]
    return spark.read.option("preferTimestampNTZ", "true").options(**options).jdbc(url, table, predicates=predicates)
