"""Typed reads of the six input tables.

Each table is read from Parquet (or a catalog table) and cast to its
declared schema.  A file whose columns cannot take the declared types fails
the read before any row is processed; a missing column is an error rather
than a silent column of NULLs.  Empty text becomes NULL on every text column
except the application name, which the report compares as stored.

Reads stay lazy: the cast and the empty-text rule are plain projections, so
filters on ``sent_date`` and ``app_name`` still reach the Parquet scan as
pushed filters and only referenced columns are read.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailroll.schemas import KEEP_EMPTY_TEXT, TABLE_SCHEMAS
from mailroll.sources.jdbc import read_by_key, read_query


class SchemaMismatchError(ValueError):
    """A source file lacks a declared column or holds an incompatible type."""


# Source types a declared type may be read from without losing information.
_WIDENING: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.DateType: (T.DateType,),
}


def check_compatible(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Raises :class:`SchemaMismatchError` unless ``found`` can take ``declared``."""
    by_name = {f.name.lower(): f for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
            continue
        allowed = _WIDENING.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(got.dataType, allowed):
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))


def conform(df: DataFrame, table: str, source: str = "", as_stored: bool = False) -> DataFrame:
    """Casts ``df`` to the declared schema of ``table`` and applies the empty-text rule.

    With ``as_stored=True`` text stays exactly as stored, ``''`` included.
    The projection is one ``selectExpr``: casts and ``NULLIF`` are plain
    expressions, so filters on the typed columns still push into the scan.
    """
    declared = TABLE_SCHEMAS[table]
    check_compatible(df.schema, declared, source or table)
    keep = set(declared.fieldNames()) if as_stored else set(KEEP_EMPTY_TEXT.get(table, ()))
    exprs = []
    for field in declared.fields:
        typed = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, T.StringType) and field.name not in keep:
            typed = f"NULLIF({typed}, '')"
        exprs.append(f"{typed} AS `{field.name}`")
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, table: str, path: str, as_stored: bool = False) -> DataFrame:
    """Reads one input table from a Parquet path with its declared types.

    Files may store a whole number in different widths; each is read as declared.
    """
    declared = TABLE_SCHEMAS[table]
    check_compatible(spark.read.parquet(path).schema, declared, path)
    return conform(spark.read.schema(declared).parquet(path), table, path, as_stored)


def check_every_file(spark: SparkSession, table: str, path: str) -> None:
    """Raises when some file of ``table`` lacks a declared column or stores it in a type it cannot be read from.

    Spark takes a table's columns from one of its files and reads a column
    that another file lacks as NULL.  One scan over all values finds the files
    where a column has none; only these files' own columns are looked at.
    """
    declared = TABLE_SCHEMAS[table]
    check_compatible(spark.read.parquet(path).schema, declared, path)
    rows = spark.read.schema(declared).parquet(path)
    filled = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in declared.fieldNames()])
    without = F.array_contains(F.array(*[F.col(c) == 0 for c in declared.fieldNames()]), True)
    for row in filled.where(without).select("file").toLocalIterator():
        check_compatible(spark.read.parquet(row["file"]).schema, declared, row["file"])


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Reads one input table from the session catalog with its declared types."""
    return conform(spark.table(name), table, name)


def table_path(root: str, table: str) -> str:
    """Location of ``table`` in a folder that holds one Parquet dataset per table."""
    return os.path.join(root, f"{table}.parquet")


class ReportTables:
    """The six typed inputs of the report jobs, each read on first use.

    Built from DataFrames (``ReportTables(sends=df, ...)``) or from a
    folder or catalog, in which case a table is only read -- and its schema
    checked -- when a job first uses it.
    """

    NAMES = tuple(TABLE_SCHEMAS)

    #: Whether sends and their tracking are stored bucketed by message id.
    stored_by_message = False

    #: Reads the sends with the column ``send_day``, where they are stored in a folder for each day.
    sends_by_day: Callable[[], DataFrame] | None = None

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables {sorted(unknown)}")
        self._sources = dict(tables)
        self._loaded: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._loaded:
            source = self._sources.get(name)
            if source is None:
                raise AttributeError(f"no {name} table was given")
            self._loaded[name] = source() if callable(source) else source
        return self._loaded[name]

    sends = property(lambda self: self._get("sends"))
    templates = property(lambda self: self._get("templates"))
    optins = property(lambda self: self._get("optins"))
    optouts = property(lambda self: self._get("optouts"))
    campaigns = property(lambda self: self._get("campaigns"))
    categories = property(lambda self: self._get("categories"))

    def sends_of_days(self, first: dt.date, last: dt.date) -> DataFrame:
        """Where sends are stored by day, those of the days from ``first`` to ``last``, read from their folders alone; else all."""
        if self.sends_by_day is None:
            return self.sends
        return self.sends_by_day().where(F.col("send_day").between(F.lit(first), F.lit(last)))

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "ReportTables":
        """Reads ``<root>/<table>.parquet`` for each input table, on first use."""
        return cls(**{t: functools.partial(read_table, spark, t, table_path(root, t)) for t in cls.NAMES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str] | None = None) -> "ReportTables":
        """Reads catalog tables, by default named like the inputs, on first use.

        They are taken to be stored by message id, as
        :func:`mailroll.sources.catalog.save_typed_tables` stores them.
        """
        names = names or {}
        tables = cls(**{t: functools.partial(read_catalog_table, spark, t, names.get(t, t)) for t in cls.NAMES})
        tables.stored_by_message = True
        return tables

    @classmethod
    def from_database(
        cls, spark: SparkSession, url: str, parts: int = 8, selections: dict[str, str] | None = None, **options: str
    ) -> "ReportTables":
        """Reads the tables of a database by JDBC, on first use; those that grow in ``parts`` ranges of ``tx_id``.

        Of a table in ``selections``, only the rows that its query there returns.
        """

        def read(table: str) -> DataFrame:
            ranged = "tx_id" in TABLE_SCHEMAS[table].fieldNames()
            source = f"({selections[table]}) picked" if selections and table in selections else table
            rows = read_by_key(spark, url, source, "tx_id", parts, **options) if ranged else read_query(spark, url, f"SELECT * FROM {source}", **options)
            # Joined to '', text isn't compared by the database, which may ignore blanks at its end.
            texts = {f.name: F.concat(f.name, F.lit("")) for f in rows.schema.fields if isinstance(f.dataType, T.StringType)}
            return conform(rows.withColumns(texts), table, table)

        return cls(**{t: functools.partial(read, t) for t in cls.NAMES})

    def replace(self, **changes: DataFrame) -> "ReportTables":
        sources = {**self._sources, **{k: v for k, v in self._loaded.items()}, **changes}
        return ReportTables(**sources)
