"""Numbered versions of a data set, each in a folder of its own.

A version counts once it is listed, which happens after all its files are
written and in one step.  Readers so never see half a version, and those that
read an older one are not disturbed.  Older folders stay until they are removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SCHEMA = "version int, folder string"


def new_folder(path: str) -> str:
    """A folder for a version that is not listed yet."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The listed versions under ``path`` and their folders, oldest first."""
    try:
        rows = spark.read.schema(_SCHEMA).parquet(f"{path.rstrip('/')}/versions").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return dict(sorted((r.version, r.folder) for r in rows))


def publish(spark: SparkSession, path: str, folder: str) -> int:
    """Lists the folder as the newest version and returns its number."""
    version = max(versions(spark, path), default=0) + 1
    spark.createDataFrame([(version, folder)], _SCHEMA).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/versions")
    return version
