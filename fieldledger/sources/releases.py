"""Releases: complete sets of tables that readers see all at once.

A release is a folder with every table. It counts from the moment its marker exists, which
is written last under a temporary name and then renamed. Readers ask for the folder of the latest release
and read all their tables from it, so they never mix two releases or see an unfinished one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from fieldledger.sources.workspace import _hadoop_fs, read_text, state_dir, write_text


def releases_folder(spark: SparkSession, base_dir: str) -> str:
    """Where the releases of the tables in ``base_dir`` and their markers lie."""
    return state_dir(spark, "releases", base_dir.rstrip("/"))


def latest_release(spark: SparkSession, base_dir: str) -> dict | None:
    """What ``publish`` noted for the latest release; its tables are in ``folder``."""
    root = f"{releases_folder(spark, base_dir)}/published"
    fs, path = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return None
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(path) if f.getPath().getName().isdigit()]
    return json.loads(read_text(spark, f"{root}/{max(numbers)}")) if numbers else None


def current_folder(spark: SparkSession, base_dir: str) -> str:
    """The folder to read tables from: the latest release, or ``base_dir`` before the first one."""
    latest = latest_release(spark, base_dir)
    return latest["folder"] if latest else base_dir.rstrip("/")


def publish(spark: SparkSession, base_dir: str, folder: str, note: dict) -> dict:
    """Make ``folder`` the latest release. Fails if another run has published in between."""
    root = f"{releases_folder(spark, base_dir)}/published"
    number = note["number"]
    draft = f"{root}/{uuid.uuid4().hex}.draft"
    write_text(spark, draft, json.dumps(note | {"folder": folder}, sort_keys=True))
    fs, source = _hadoop_fs(spark, draft)
    target = _hadoop_fs(spark, f"{root}/{number}")[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"release {number} of {base_dir} exists already")
    return note | {"folder": folder}
