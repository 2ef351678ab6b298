"""Shared pieces of the warehouse jobs: the load clock and access to the raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.sources.extracts import read_extract

# Pinned load clock: every clock rule (future birth dates, the load timestamp, the
# birth-date range check) reads one as_of value per run, so reruns reproduce.
# Pass ``as_of=datetime.now()`` for a live load.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def as_of_timestamp(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def as_of_date(as_of) -> dt.date:
    return as_of_timestamp(as_of).date()


def ntz_literal(value) -> Column:
    """A timestamp without zone, built from text so that no time-zone conversion can shift it."""
    return F.lit(as_of_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def load_time(as_of) -> Column:
    """The load timestamp stamped on silver rows (local time, no zone)."""
    return ntz_literal(as_of)


def bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw extract as delivered, read with its declared schema."""
    return read_extract(spark, source_dir, name)
