"""Where the jobs write their outputs.

A job writes under an explicit ``output_dir`` when one is passed.  Otherwise
it uses the session setting ``spark.filmlens.output.dir``, and failing that a
``filmlens-output`` folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so outputs always land on storage every executor
can reach.  Only a local-mode session with neither setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.filmlens.output.dir"

# Version of the incremental table and stream-state layouts.  It is part of
# every incremental folder, so state written by an older version of a job is
# never resumed by a newer one.
STATE_VERSION = "5"
_LOCAL_ROOTS: dict[str, str] = {}
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    if output_dir:
        return output_dir
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured
    checkpoint = _conf(spark, CHECKPOINT_DIR_CONF)
    if checkpoint:
        return posixpath.join(checkpoint.rstrip("/"), "filmlens-output")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="filmlens-")
            _LOCAL_ROOTS[sc.applicationId] = root
        return root
    raise ValueError(
        f"no output folder: pass output_dir, or set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF}"
    )


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Folder of one named output."""
    return posixpath.join(output_root(spark, output_dir).rstrip("/"), name)


def source_tag(tables_dir: str) -> str:
    """A short stable tag of an input folder.

    Incremental outputs (upserted tables, streaming state) are kept per input
    source, so a table built from one catalogue is never merged with another.
    """
    place = tables_dir if re.match(r"\w+:", tables_dir) else os.path.abspath(tables_dir)  # URIs are absolute
    key = f"{STATE_VERSION}:{place}"
    return hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]


def incremental_path(spark: SparkSession, name: str, tables_dir: str, output_dir: str | None = None) -> str:
    """Folder of an incremental output built from ``tables_dir``."""
    return posixpath.join(output_path(spark, name, output_dir), source_tag(tables_dir))


def stream_checkpoint(spark: SparkSession, name: str, tables_dir: str, output_dir: str | None = None) -> str:
    """Progress and state folder of a streaming job reading ``tables_dir``.

    It sits beside the job's output tables, so progress and output always
    describe the same run and a restarted job resumes where it stopped.
    """
    return posixpath.join(output_path(spark, "_checkpoints", output_dir), name, source_tag(tables_dir))
