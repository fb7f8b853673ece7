"""The commit log that tracks which data folders of a stored table are visible to readers.

Commits are sharded into folders of 1,000 and indexed by batch name, so a lookup takes only a few small directory
listings no matter how long a stream has been running.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import NamedTuple

from tallyhouse.runtime.files import Folder

Manifest = dict[str, list[int]]
"""Maps each data folder name to the partitions to read from it."""

_COMMIT_FILE = "commit.json"
_PATH_SEGMENT_LENGTHS = (6, 3, 3)


class Commit(NamedTuple):
    """A table snapshot: all ``live`` data, the data ``added`` by the latest batch, and the write's batch name."""

    sequence: int
    live: Manifest
    added: Manifest
    batch: str | None = None

    def next_folder(self) -> str:
        """Generate a unique data folder name for the next write."""
        return f"{self.sequence + 1:012d}-{uuid.uuid4().hex[:8]}"


def parse_sequence_number(data_folder: str) -> int:
    """Extract the commit sequence number from a data folder name."""
    return int(data_folder.partition("-")[0])


class CommitLog:
    """The commit log of one table. Sequence numbers start at 1, and 0 represents the table before any write."""

    def __init__(self, folder: Folder):
        self._records = folder / "_commits"
        self._batches = folder / "_batches"
        self._newest: Commit | None = None

    def newest(self) -> Commit:
        """Return the latest commit. Commits are immutable, so the cached one is valid until a newer one exists."""
        if self._newest is None or self._place(self._newest.sequence + 1).exists():
            self._newest = self.at(
                int(_find_latest_path(self._records, len(_PATH_SEGMENT_LENGTHS)) or 0)
            )
        return self._newest

    def at(self, sequence: int) -> Commit:
        """Read a commit by sequence number."""
        return (
            Commit(**json.loads(self._place(sequence).read_text(_COMMIT_FILE)))
            if sequence
            else Commit(0, {}, {})
        )

    def of_batch(self, batch_name: str | None) -> Commit | None:
        """Return the commit for a named batch, if any, ignoring stale pointers left by failed attempts."""
        sequences = (
            map(int, self._pointers(batch_name).names())
            if batch_name is not None
            else ()
        )
        commits = (
            self.at(sequence)
            for sequence in sequences
            if self._place(sequence).exists()
        )
        return next((commit for commit in commits if commit.batch == batch_name), None)

    def record(self, commit: Commit) -> None:
        """Append a commit to the log. Each sequence number has a fixed path, so one of two concurrent writers fails."""
        if (
            commit.batch is not None
            and not (self._pointers(commit.batch) / str(commit.sequence)).exists()
        ):
            self._pointers(commit.batch).touch(str(commit.sequence))
        staging_dir = self._records / f"_{uuid.uuid4().hex}"
        staging_dir.touch(
            _COMMIT_FILE, json.dumps(commit._asdict(), separators=(",", ":"))
        )
        if not staging_dir.claim(self._place(commit.sequence)):
            raise RuntimeError(
                f"Another writer has changed {self._records.path} meanwhile; run the job again"
            )

    def _place(self, sequence: int) -> Folder:
        parts = sequence // 1_000_000, sequence // 1_000 % 1_000, sequence % 1_000
        return self._records / "/".join(
            str(part).zfill(length)
            for part, length in zip(parts, _PATH_SEGMENT_LENGTHS)
        )

    def _pointers(self, batch_name: str) -> Folder:
        digest = hashlib.sha256(batch_name.encode()).hexdigest()
        return self._batches / digest[:2] / digest[2:24]


def _find_latest_path(folder: Folder, depth: int) -> str | None:
    """Concatenate the path segments of the highest-numbered entry at ``depth``, skipping empty folders."""
    if not depth:
        return ""
    for name in reversed(folder.names()):
        if (
            name.isdigit()
            and (suffix := _find_latest_path(folder / name, depth - 1)) is not None
        ):
            return name + suffix
    return None
