"""Atomic commits on any Hadoop file system.

A job writes to its own staging folder and then publishes a small JSON commit file that points to it. Readers only
access data through commit files, so they never see partial output, and a rerun supersedes the previous run without
deleting anything. Only one process may write to a root at a time.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from wellcycle.files import HadoopFileSystem

COMMIT_NUMBER_DIGITS = 10


@dataclass(frozen=True)
class Commit:
    """A committed folder with its sequence number, label and writer-supplied metadata (``facts``)."""

    number: int
    label: str
    folder: str
    facts: dict


class CommitLog:
    """An append-only log of the committed folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    def draft(self, label: str) -> str:
        """Return a new staging path, which is not visible to readers until it is published."""
        return f"{self.root}/{_encode_label(label)}-{uuid.uuid4().hex[:12]}"

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        return next(
            (int(name[:COMMIT_NUMBER_DIGITS]) + 1 for name in self._names("*")), 0
        )

    def publish(self, label: str, folder: str, **facts: object) -> Commit:
        """Publish a fully written staging folder as the latest commit."""
        number = self.next_number()
        record = {"label": label, "folder": folder.rpartition("/")[2], "facts": facts}
        name = f"{number:0{COMMIT_NUMBER_DIGITS}d}-{_encode_label(label)}.json"
        self._files.create(f"{self.root}/_commits/{name}", json.dumps(record))
        return Commit(number, label, folder, facts)

    def commits(self, label: str | None = None) -> Iterator[Commit]:
        """Yield commits from newest to oldest, optionally filtered by label."""
        for name in self._names("*" if label is None else _encode_label(label)):
            record = json.loads(self._files.read(f"{self.root}/_commits/{name}"))
            yield Commit(
                int(name[:COMMIT_NUMBER_DIGITS]),
                record["label"],
                f"{self.root}/{record['folder']}",
                record["facts"],
            )

    def latest(self, label: str | None = None) -> Commit | None:
        """Return the latest commit, optionally filtered by label, or None if there is none."""
        return next(self.commits(label), None)

    def require(self, label: str | None = None) -> Commit:
        """Like ``latest``, but raise ``FileNotFoundError`` if there is no matching commit."""
        if commit := self.latest(label):
            return commit
        raise FileNotFoundError(f"{self.root} has no complete {label or 'output'}")

    def _names(self, pattern: str) -> Iterator[str]:
        return self._files.names(
            f"{self.root}/_commits/{'?' * COMMIT_NUMBER_DIGITS}-{pattern}.json"
        )


def _encode_label(label: str) -> str:
    return quote(label, safe="").replace("%", "+")
