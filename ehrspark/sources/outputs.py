"""Output folders that a re-run replaces as a whole.

A new output is written beside its folder under a hidden name, marked as the
library's own and only then moved into place, so readers see one complete set
of documents and a run that dies halfway leaves the last good output where it
was.  The output it replaces stays beside it under a hidden name; nothing is
deleted.  A folder without the mark was written by someone else and is refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_ehrspark_output"


def replace_own_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with a new folder's path and put that folder in the place of ``path``."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = new_path(path.rstrip("/"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and not fs.exists(new_path(target, MARKER)):
        raise FileExistsError(f"{path} exists and was not written by this library; refusing to replace it")
    run = uuid.uuid4().hex
    parent, name = target.getParent(), target.getName()
    fresh = new_path(parent, f".{name}-new-{run}")
    write(fresh.toString())
    fs.create(new_path(fresh, MARKER), True).close()
    if fs.exists(target) and not fs.rename(target, new_path(parent, f".{name}-old-{run}")):
        raise OSError(f"{path} could not be set aside")
    if not fs.rename(fresh, target):
        raise OSError(f"the new output could not be moved to {path}")
