"""Sinks: staged publication, positional insert and keyed upsert.

A published table is a set of folders plus a small log of its versions::

    <table>/stored_version=<version>/...   the Parquet files that one run wrote
    <table>/_versions/                     per publication, the folders the version consists of

A run writes its rows into a fresh folder first and appends the new version to
the log only after that write has committed.  Readers take the newest logged
version, so they see either the previous complete table or the new complete
table, never a partial one; a run that fails before the log append changes
nothing.  Folders are never modified in place, which also lets a run read the
current version while it writes the next one.

Versions share the folders that did not change: an append adds one, and a table
stored by a column (days, or parts of a key space) replaces only the values
that a run touches.

Versions are numbered in sequence from the published one.  One job at a time
publishes to a table (as a scheduler runs them).  The library removes no
folders: retention is an operational policy, and a folder may go once no
version that is still needed lists it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_FOLDER = "_versions"
_LOG = "version string, published_at timestamp, parts array<struct<value: string, folder: string>>"


class NullKeyError(ValueError):
    """An upsert batch holds a row with a NULL key column."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored tables, streaming progress and lineage cuts under
    it, so it must be a shared file system (HDFS, object store).  A session
    on a cluster must name it.  A local-mode session without one (a
    developer's machine, a test) gets a fresh scratch folder for its
    lifetime, which is then also the session's checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to store tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailroll-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


class VersionedTable:
    """A table at ``path`` that changes only by complete, committed versions.

    With ``partition_by``, rows are stored by that column, a date or a whole
    number.  It is one of the table's own columns, or is made from them by
    ``partition_value`` and then stays out of what is read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType | None = None, partition_by: str | None = None, partition_value: Column | None = None
    ):
        if partition_by and schema is None:
            raise ValueError("a partitioned table needs a declared schema")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.partition_value = partition_value

    @property
    def log_path(self) -> str:
        return f"{self.path}/{LOG_FOLDER}"

    def _log(self) -> list[Row]:
        """All published versions, oldest first, or none before the first publication."""
        try:
            return self.spark.read.schema(_LOG).parquet(self.log_path).orderBy("version").collect()
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def current_version(self) -> str | None:
        """Name of the newest published version, or None before the first publication."""
        versions = self.versions()
        return versions[-1] if versions else None

    def versions(self) -> list[str]:
        """Published version names, oldest first (one small read of the log)."""
        return [row["version"] for row in self._log()]

    def folders(self, version: str | None = None) -> list[str]:
        """The folders, below the table's, that a version consists of (by default the newest)."""
        log = [row for row in self._log() if version in (None, row["version"])]
        return [part["folder"] for part in log[-1]["parts"]] if log else []

    def partition_values(self) -> list[str | None]:
        """The values of the partition column that the newest version has rows for, as text."""
        log = self._log()
        return [part["value"] for part in log[-1]["parts"]] if log else []

    def read_version(self, version: str) -> DataFrame:
        return self._read(self.folders(version))

    def _read(self, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
        paths, schema = [f"{self.path}/{folder}" for folder in folders], schema or self.schema
        if schema is None:
            return self.spark.read.parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        # Partition columns come back last; restore the declared order.
        return reader.parquet(*paths).select(*schema.fieldNames())

    def current(self) -> DataFrame | None:
        """The published table, or None when nothing was published yet."""
        log = self._log()
        return self._read([part["folder"] for part in log[-1]["parts"]]) if log else None

    def with_partition_column(self) -> DataFrame | None:
        """The published table with the column it is stored by, even one made from others: filters on it skip whole folders."""
        log = self._log()
        if not log:
            return None
        made = [self.partition_value.alias(self.partition_by)] if self.partition_value is not None else []
        schema = self.spark.createDataFrame([], self.schema).select("*", *made).schema
        return self._read([part["folder"] for part in log[-1]["parts"]], schema)

    def current_or_empty(self) -> DataFrame:
        found = self.current()
        if found is not None:
            return found
        if self.schema is None:
            raise RuntimeError(f"{self.path} has no published version and no declared schema")
        return self.spark.createDataFrame([], self.schema)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """The current rows stored under ``values`` of the partition column; other folders aren't even listed."""
        wanted, log = {_as_text(value) for value in values}, self._log()
        return self._read([part["folder"] for part in log[-1]["parts"] if part["value"] in wanted] if log else [])

    def publish(self, df: DataFrame) -> DataFrame:
        """Makes the rows of ``df`` the whole table, in one step.

        Returns the published table as read back from storage.  If the write
        fails, nothing is published and the exception propagates.
        """
        return self._publish(df, lambda parts, new: new)

    def append(self, df: DataFrame) -> DataFrame:
        """Adds the rows of ``df``; the files of earlier rows stay as they are."""
        return self._publish(df, lambda parts, new: parts + new)

    def replace_partitions(self, df: DataFrame, values: Iterable) -> DataFrame:
        """Replaces what is stored under ``values`` of the partition column by the rows of ``df``; all else stays as it is.

        Fails, without any change, if ``df`` has a row outside ``values``.
        """
        replaced = {_as_text(value) for value in values}

        def combine(parts: list[tuple], new: list[tuple]) -> list[tuple]:
            outside = {value for value, _ in new} - replaced
            if outside:
                raise ValueError(f"rows for {sorted(map(str, outside))}, which aren't to be replaced")
            return [part for part in parts if part[0] not in replaced] + new

        return self._publish(df, combine)

    def replace_each(self, rows: dict, values: Iterable) -> DataFrame:
        """:meth:`replace_partitions` with the new rows of each value in a DataFrame of its own.

        Each is written by itself, so rows are neither shuffled nor sorted by
        the partition column.  That suits values whose rows are made from the same,
        much smaller ones.  A value without rows should have no DataFrame.
        """
        replaced = {_as_text(value) for value in values}
        if outside := {_as_text(value) for value in rows} - replaced:
            raise ValueError(f"rows for {sorted(map(str, outside))}, which aren't to be replaced")
        return self._publish(rows, lambda parts, new: [part for part in parts if part[0] not in replaced] + new)

    def _publish(self, df: DataFrame | dict, combine: Callable[[list[tuple], list[tuple]], list[tuple]]) -> DataFrame:
        # Versions are numbered from the published one, not by clock, so a job
        # running on a machine with a lagging clock still publishes a newer version.
        log = self._log()
        number = int(log[-1]["version"].split("-", 1)[0]) + 1 if log else 1
        version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        write = self._write_each if isinstance(df, dict) else self._write
        parts = combine([tuple(part) for part in log[-1]["parts"]] if log else [], write(df, f"stored_version={version}"))
        entry = self.spark.createDataFrame([(version, parts)], "version string, parts array<struct<value: string, folder: string>>")
        entry.select("version", F.current_timestamp().alias("published_at"), "parts").coalesce(1).write.mode("append").parquet(self.log_path)
        return self._read([folder for _, folder in parts])

    def _write(self, df: DataFrame, folder: str) -> list[tuple]:
        """Writes ``df`` and returns the partition value and folder of each part."""
        if self.schema is not None:
            hidden = [self.partition_value.alias(self.partition_by)] if self.partition_value is not None else []
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]).select("*", *hidden)
        if not self.partition_by:
            df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            return [(None, folder)]
        # Rows of a value are written together, large values by several tasks.
        df.hint("rebalance", self.partition_by).write.mode("errorifexists").partitionBy(self.partition_by).parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}").select(self.partition_by).distinct().collect()
        values = sorted((_as_text(row[0]) for row in written), key=str)
        return [(value, self._part_folder(folder, value)) for value in values]

    def _write_each(self, rows: dict, folder: str) -> list[tuple]:
        fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name != self.partition_by]
        parts = {_as_text(value): df.select(*fields) for value, df in rows.items()}
        for value, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{self.path}/{self._part_folder(folder, value)}")
        return [(value, self._part_folder(folder, value)) for value in parts]

    def _part_folder(self, folder: str, value: str | None) -> str:
        return f"{folder}/{self.partition_by}={_NULL_PARTITION if value is None else value}"


#: How Spark names the folder of rows whose partition column is NULL.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _as_text(value: object) -> str | None:
    return None if value is None else str(value)


class KeyedStore:
    """A table with one row for each key, stored in ``parts`` of the key space.

    An upsert reads and rewrites only the parts that its keys fall in.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], parts: int = 32):
        self.keys = keys
        self._part = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(parts)).cast("int")
        self.table = VersionedTable(spark, path, schema, "key_part", self._part)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Batch rows overwrite rows with equal keys, see :func:`upsert_by_key`; returns the store after it.

        NULL text keys are stored as ``''``.  ``batch`` is computed once.
        """
        schema = self.table.schema
        typed = fill_text_keys(batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), self.keys)
        batch = cut_lineage(typed)
        touched = [row[0] for row in batch.select(self._part).distinct().collect()]  # at most one row for each part
        if not touched and self.table.current_version():
            return self.table.current()
        return self.table.replace_partitions(upsert_by_key(self.table.read_partitions(touched), batch, self.keys), touched)


class UpdateLog:
    """The newest values of groups that many small updates change, as streams do.

    An update appends the groups it changed under its number, and a reader
    takes each group's newest row.  Nothing is replaced or removed, so a crash
    loses no row, and an update that is repeated after one counts once.

    Every ``compact_every`` updates, the newest rows are stored together.  From
    then on readers take those and the updates after them, so what they read
    depends on the number of groups, not on how long the stream has run.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], compact_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        self._numbered = T.StructType([*schema.fields, T.StructField("update_id", T.LongType())])
        self._compacted = VersionedTable(spark, f"{self.path}_compacted", self._numbered)

    def _updates(self, version: str | None) -> str:
        """Folder of the updates that follow a compacted version, or the first one."""
        return f"{self.path}_after_{version}" if version else self.path

    def append(self, rows: DataFrame, update: int) -> None:
        typed = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        numbered = rows.select(*typed, F.lit(update).cast("bigint").alias("update_id"))
        numbered.write.mode("append").parquet(self._updates(self._compacted.current_version()))
        if update and update % self.compact_every == 0:
            self._compacted.publish(self._newest())

    def read(self) -> DataFrame:
        return self._newest().select(*self.schema.fieldNames())

    def _newest(self) -> DataFrame:
        version = self._compacted.current_version()
        stored = self._compacted.read_version(version) if version else self.spark.createDataFrame([], self._numbered)
        try:
            stored = stored.unionByName(self.spark.read.schema(self._numbered).parquet(self._updates(version)))
        except Exception as exc:  # no update came yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = stored.groupBy(*self.keys).agg(F.max(F.struct("update_id", *values)).alias("newest"))
        return newest.select(*[c if c in self.keys else F.col(f"newest.{c}").alias(c) for c in self._numbered.fieldNames()])


def job_folder(spark: SparkSession, dataset: str, job: str) -> str:
    """Folder of a job's stored tables for one input dataset.

    It lies in the folder that ``mailroll.state`` or the environment variable
    ``MAILROLL_STATE`` names (a relative name: within the shared folder), or
    else in the shared folder itself.  That is ``spark.checkpoint.dir`` as
    configured, so later sessions find the tables again.  Stored tables of
    different input datasets never mix: the dataset's full address is part of
    the folder name.
    """
    import hashlib

    # Only a plain path depends on the working directory; an address such as hdfs://host/data is complete.
    address = dataset if "://" in dataset else os.path.abspath(dataset)
    digest = hashlib.sha1(address.rstrip("/").encode()).hexdigest()[:12]
    root = spark.conf.get("mailroll.state", None) or os.environ.get("MAILROLL_STATE") or "mailroll"
    if "://" not in root and not os.path.isabs(root):
        # Spark's own checkpoint folder is a new one, of random name, within the configured one in every session.
        root = f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_folder(spark)).rstrip('/')}/{root}"
    return f"{root.rstrip('/')}/{digest}/{job}"


def rows_by_position(schema: T.StructType, rows: DataFrame, columns: list[str]) -> DataFrame:
    """What ``INSERT INTO target (columns) SELECT rows`` adds to a target of that schema: values go to ``columns`` by position.

    Target columns not listed are NULL.
    """
    if len(columns) != len(rows.columns):
        raise ValueError(f"{len(rows.columns)} values for {len(columns)} columns")
    by_target = dict(zip(columns, rows.columns))
    return rows.select(
        *[(F.col(by_target[f.name]) if f.name in by_target else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def fill_text_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """``batch`` with ``''`` for NULL in text key columns, which a keyed store cannot hold otherwise."""
    text = [k for k in keys if isinstance(batch.schema[k].dataType, T.StringType)]
    return batch.fillna("", text) if text else batch


def check_no_null_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raises :class:`NullKeyError` when some batch row has a NULL key column."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = batch.where(any_null).limit(1).count()
    if bad:
        raise NullKeyError(f"upsert batch holds a row with a NULL key among {keys}")


def upsert_by_key(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert: one row per key value, batch rows overwrite equal keys.

    Within the batch, each key keeps the row greatest by the non-key columns
    compared in column order, NULLs lowest -- a deterministic choice however
    the batch is partitioned.  Current rows whose key is absent from the batch
    stay unchanged.  Keys compare exactly.
    """
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    values = [c for c in batch.columns if c not in keys]
    if values:
        winner = batch.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_winner"))
        latest = winner.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in values])
    else:
        latest = batch.select(*keys).distinct()
    latest = latest.select(*batch.columns)
    kept = current.join(latest.select(*keys), keys, "left_anti")
    return kept.select(*current.columns).unionByName(latest)
