"""Stored tables and models that are replaced in one step.

Every version is written to a folder of its own.  A small record that names the
folder is written last, so readers see the old version, whole, until the new one
is complete.  A job that stops midway leaves only a folder that nobody reads.
Folders of earlier versions stay, for readers that have already opened them,
until the work folder is cleaned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from candlewick.sources.state import read_state, write_state


def published(spark: SparkSession, root: str) -> dict | None:
    """The record of the version in service (``path`` and what its writer added), or None before the first."""
    return read_state(spark, f"{root}_current")


def new_version(root: str) -> str:
    """A folder for the next version; nothing reads it before :func:`publish`."""
    return f"{root}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, path: str, **about: object) -> dict:
    """Put the complete version at ``path`` into service."""
    record = {"path": path, **about}
    write_state(spark, f"{root}_current", record)
    return record


def stored(spark: SparkSession, root: str, version: str, write: Callable[[str], None]) -> str:
    """Path of the version made from input ``version``; ``write(path)`` makes it when there is none."""
    record = published(spark, root)
    if record is None or record["input"] != version:
        path = new_version(root)
        write(path)
        record = publish(spark, root, path, input=version)
    return record["path"]
