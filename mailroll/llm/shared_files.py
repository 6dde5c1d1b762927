"""Files under the session's shared folder: intermediate tables, and binary files that tasks write and read."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mailroll.operators.sinks import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a folder that no other run uses, under the session's shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back, so that what follows does not depend on how it came about.

    Lost executors cost no more than the tasks they ran.  The table stays in
    the shared folder, whose retention is up to its owner.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address such as ``hdfs://...``, ``s3://...`` or a path, and the path in it."""
    local = re.fullmatch(r"(?:file:/*)?(/?[^:]*)", address)
    if local:
        return fs.LocalFileSystem(), "/" + local[1].lstrip("/") if address.startswith("file:") else local[1]
    return fs.FileSystem.from_uri(address)


def create(address: str):
    """An output stream to a new file, whose folder is made if need be."""
    store, path = open_store(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)
