"""Sets of tables that are published together, as numbered versions that last.

A version is a small file that names the folder of every table. Its tables are written
into a fresh folder first; creating the file publishes all of them in one step, and
readers take the highest number. A run that fails removes what it wrote and leaves the
version before it in place. A run that is killed leaves files that no version names, so
a rerun starts afresh and never mixes the two. Versions may share folders: a table that
did not change is named again, not copied.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Version:
    number: int
    info: dict


@dataclass
class Draft:
    """A version being written: its own folder, the version before it, and the
    description to publish. Left empty, nothing is published."""

    folder: str
    before: Version | None
    info: dict = field(default_factory=dict)


def _at(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    files, log = _at(spark, _log(root))
    names = [s.getPath().getName() for s in files.listStatus(log)] if files.exists(log) else []
    return sorted((int(n) for n in names if n.isdigit()), reverse=True)


def latest(spark: SparkSession, root: str) -> Version | None:
    """The version that readers of ``root`` use; none if nothing was published."""
    for number in _numbers(spark, root):
        files, path = _at(spark, f"{_log(root)}/{number:012d}")
        stream = files.open(path)
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("\n"):  # else its writer was stopped before the end
            return Version(number, json.loads(text))
    return None


def publish(spark: SparkSession, root: str, info: dict) -> Version:
    """Makes ``info`` the latest version. Fails if another run takes the number first."""
    number = max(_numbers(spark, root), default=0) + 1
    files, path = _at(spark, f"{_log(root)}/{number:012d}")
    stream = files.create(path, False)
    stream.write(bytearray((json.dumps(info, sort_keys=True) + "\n").encode()))
    stream.close()
    return Version(number, info)


@contextmanager
def next_version(spark: SparkSession, root: str) -> Iterator[Draft]:
    """Publishes what its body writes and describes in ``info``; if the body fails,
    its folder is removed and the latest version stays."""
    draft = Draft(f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}", latest(spark, root))
    try:
        yield draft
        if draft.info:
            before = draft.before.number if draft.before else 0
            if max(_numbers(spark, root), default=0) > before and latest(spark, root) != draft.before:
                raise RuntimeError(f"another run has published a version of {root} meanwhile; run again")
            publish(spark, root, draft.info)
    except BaseException:
        files, path = _at(spark, draft.folder)
        files.delete(path, True)
        raise
