"""Where jobs write their outputs, and how a batch of outputs is committed.

Outputs go under a shared folder that every executor can reach. It is taken
from the session: ``spark.fieldledger.workspace`` if set, else the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session that has
neither gets a fresh private folder (tests and single-machine runs).

A job writes each run into a fresh batch folder and writes the ``_COMMITTED``
marker last, so a reader never sees half of a batch and a path being read is
never overwritten.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.fieldledger.workspace"
COMMIT_MARKER = "_COMMITTED"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint:
            root = checkpoint.rstrip("/") + "/fieldledger"
        elif spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="fieldledger-")
        else:
            raise ValueError(
                "set spark.checkpoint.dir or spark.fieldledger.workspace to a shared folder")
        spark.conf.set(WORKSPACE_CONF, root)
    ensure_checkpoint_dir(spark, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Give the context a checkpoint folder when the cluster named none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir((root or workspace_root(spark)).rstrip("/") + "/checkpoints")


def fresh_batch(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job``."""
    return f"{workspace_root(spark)}/{job}/batch-{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for a job's progress across runs over the same inputs."""
    safe = uuid.uuid5(uuid.NAMESPACE_URL, key).hex
    return f"{workspace_root(spark)}/{job}/state-{safe}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a progress note) where Spark writes its data."""
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def commit(spark: SparkSession, batch: str, manifest: dict) -> None:
    """Mark a batch folder complete; called after every dataset in it is written."""
    write_text(spark, f"{batch}/{COMMIT_MARKER}", json.dumps(manifest, sort_keys=True))


def read_progress(spark: SparkSession, folder: str) -> dict | None:
    text = read_text(spark, f"{folder}/progress.json")
    return json.loads(text) if text else None


def write_progress(spark: SparkSession, folder: str, progress: dict) -> None:
    write_text(spark, f"{folder}/progress.json", json.dumps(progress, sort_keys=True))
