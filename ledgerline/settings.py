"""Run-wide settings: the build time, the session time zone and shared folders.

Every job is a function of its inputs and an ``as_of`` build time, so a rerun
with the same inputs and ``as_of`` gives the same tables. Audit columns such as
``built_at`` carry ``as_of`` instead of the wall clock.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default build time: after every load in the data the jobs are built for.
DEFAULT_AS_OF = dt.datetime(2027, 2, 1, 0, 0, 0)


def as_datetime(value: dt.datetime | str | None) -> dt.datetime:
    """Accept a datetime or ISO text; None means the default build time."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A TIMESTAMP_NTZ literal for a build time."""
    return F.lit(as_datetime(value)).cast("timestamp_ntz")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Times are stored as wall-clock TIMESTAMP_NTZ; truncation and formatting go
    through the session time zone, which must be UTC so that no local time
    falls into a daylight-saving gap.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local test session, a fresh folder
    under the system temporary folder is created and registered.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        base = os.environ.get("TMPDIR", "/tmp")
        folder = os.path.join(base, f"ledgerline-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own under the shared folder, unique to this call."""
    return os.path.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame) -> DataFrame:
    """Compute a table once, as Parquet in the shared folder; later reads take only the columns they need."""
    path = new_work_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"`` or None if there is nothing, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(where):
        return None
    return "folder" if fs.getFileStatus(where).isDirectory() else "file"
