"""Versioned output directories that become visible only after they are committed.

Output is never overwritten in place. Each step writes a new directory, then creates an empty commit
marker with the same name in ``_committed``. Readers see only committed versions, so an interrupted
job leaves the previous output readable. Commits need no renames, which makes them safe on object
stores. Only one job may write to a directory at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelbook.storage import files

_COMMIT_MARKER_DIR = "_committed"
_VERSION_NAME_PATTERN = re.compile(r"v(?P<last>\d+)-from(?P<first>\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A directory containing the output of steps ``first`` through ``last``.

    It is a full snapshot if ``first`` is 0, and otherwise a delta on top of earlier versions.
    """

    first: int
    last: int
    name: str
    path: str


class VersionStore:
    """Manages the versions under a base directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._written: list[Version] = []

    def live(self, before: int | None = None) -> list[Version]:
        """Return the versions forming the current state, or that before a step, oldest first."""
        live_versions: list[Version] = []
        for version in sorted(
            self._committed(), key=lambda v: (-v.last, v.first, v.name)
        ):
            if before is None or version.last < before:
                live_versions.append(version)
                before = version.first
        return live_versions[::-1]

    def next_step(self) -> int:
        """Return the number of the next step to commit."""
        return max((version.last + 1 for version in self._committed()), default=0)

    @contextmanager
    def writing(self, first_step: int, last_step: int) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block succeeds."""
        name = f"v{last_step:06d}-from{first_step}-{uuid.uuid4().hex[:12]}"
        version = Version(first_step, last_step, name, files.child(self._folder, name))
        yield version.path
        files.create_marker(self._spark, self._marker(version))
        self._written.append(version)

    def remove_superseded(self, keep_steps: int) -> None:
        """Delete superseded versions outside the retention window of ``keep_steps`` steps.

        Only versions written by this instance are deleted, never those from earlier runs.
        """
        cutoff_step = self.next_step() - keep_steps
        retained_versions = self.live(before=cutoff_step)
        for version in [
            v
            for v in self._written
            if v.last < cutoff_step and v not in retained_versions
        ]:
            files.delete_owned_path(self._spark, self._marker(version))
            files.delete_owned_path(self._spark, version.path)
            self._written.remove(version)

    def _committed(self) -> Iterator[Version]:
        for name in files.list_names(
            self._spark, files.child(self._folder, _COMMIT_MARKER_DIR)
        ):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                path = files.child(self._folder, name)
                yield Version(int(match["first"]), int(match["last"]), name, path)

    def _marker(self, version: Version) -> str:
        return files.child(self._folder, _COMMIT_MARKER_DIR, version.name)


def resolve_current_dir(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or ``folder`` itself if there is none."""
    versions = VersionStore(spark, folder).live()
    return versions[-1].path if versions else str(folder)
