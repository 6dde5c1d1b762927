"""Job parameters of the report jobs.

Jobs take the sending application, the report time ``as_of`` and the window
length in days.  Submitted jobs read them from the session configuration
(``--conf mailroll.app=...``, ``mailroll.as_of``, ``mailroll.days``).  A run
that names no report time takes the one in the environment variable
``MAILROLL_AS_OF``, or else the current time.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import SparkSession

from mailroll.functions.time import as_timestamp

# Application whose sends the report covers.
DEFAULT_APP = "AEDW"
# Length of the trailing window, in days before the report day.
DEFAULT_DAYS = 30


@dataclasses.dataclass(frozen=True)
class ReportParams:
    app: str = DEFAULT_APP
    as_of: dt.datetime = dataclasses.field(default_factory=dt.datetime.now)
    days: int = DEFAULT_DAYS

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_timestamp(self.as_of))
        if self.days < 0:
            raise ValueError("days must not be negative")

    def at(self, as_of: dt.datetime | str) -> "ReportParams":
        return dataclasses.replace(self, as_of=as_timestamp(as_of))


def params_from_session(spark: SparkSession) -> ReportParams:
    """Reads ``mailroll.app``, ``mailroll.as_of`` and ``mailroll.days`` from the session."""
    conf = spark.conf
    as_of = conf.get("mailroll.as_of", None) or os.environ.get("MAILROLL_AS_OF")
    return ReportParams(
        app=conf.get("mailroll.app", DEFAULT_APP),
        as_of=as_timestamp(as_of or dt.datetime.now()),
        days=int(conf.get("mailroll.days", str(DEFAULT_DAYS))),
    )
