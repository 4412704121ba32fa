"""Atomic commits for Spark writes.

A plain append that fails midway leaves partial output, and a queue's watermark (its latest stored hour)
would then skip past missing rows. Each write therefore goes to its own directory and becomes visible
only once a numbered manifest in ``_versions`` lists it. Nothing is overwritten or deleted, so a
DataFrame also remains valid while its source table is being modified.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass, field

from queuetally.sources.folder import Folder

_VERSION_NUMBERS = range(1, 2**32)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The table was not modified, so the job is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """A table manifest: data directories, the last committed batch per writer, and the latest date per queue."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    last_days: dict[str, str] = field(default_factory=dict)


class VersionedFolder(Folder):
    """A directory with one subdirectory per write, and version manifests that list the committed ones."""

    _newest_seen = 0

    @staticmethod
    def new_write() -> str:
        """Return a unique subdirectory name for a write. Spark reads it as an extra partition column, ``write``."""
        return f"write=w{uuid.uuid4().hex}"

    def latest(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if nothing has been committed.

        Version numbers are contiguous, so binary search finds the latest in a fixed number of existence checks.
        """
        if self._is_taken(self._newest_seen + 1):
            self._newest_seen = bisect_left(
                _VERSION_NUMBERS, True, key=lambda number: not self._is_taken(number)
            )
        return (
            TableVersion(
                **json.loads(self.read_text(_version_file_path(self._newest_seen)))
            )
            if self._newest_seen
            else TableVersion()
        )

    def publish(self, version: TableVersion) -> None:
        """Commit ``version`` as the latest, raising ``ConcurrentWriteError`` if its number already exists."""
        temp_path = f"_versions/{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, json.dumps(vars(version)))
        try:
            self.rename(temp_path, _version_file_path(version.number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer"
            ) from error
        self._newest_seen = version.number

    def _is_taken(self, version_number: int) -> bool:
        return self.exists(_version_file_path(version_number))


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:012d}.json"
