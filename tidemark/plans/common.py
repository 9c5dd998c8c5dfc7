"""Shared plumbing for the named jobs: input tables and output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from tidemark.session import work_dir


def output_dir(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> str:
    """Where a job writes ``name``: the caller's folder, or one under the shared work folder.

    The default folder is keyed by the input folder, so runs over different
    inputs never mix their partitions.
    """
    if out_dir:
        return os.path.join(out_dir, name)
    tag = hashlib.md5(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark, tag), name)
