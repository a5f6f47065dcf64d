"""Atomic overwrites using versioned directories, so readers never see missing or partial data.

Spark's overwrite mode deletes the old files first. Here each overwrite goes to a new directory
and becomes current only when a small commit marker references it::

    prices/_published/00000000/0000000002      lists the directories that make up version 2
    prices/v1-3f9c01ab/
    prices/v2-77d2e6c4/

Superseded directories are retained, so in-flight reads are unaffected. Markers are grouped into
buckets of 100, so finding the latest does not require listing them all.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from tickertide.sources.files import Location

_COMMIT_MARKER_DIR = "_published"
_BOOKMARK_FILE = "bookmark.json"


@dataclass(frozen=True)
class Version:
    """A version's data directory and those retained from earlier versions, relative to the root."""

    number: int = 0
    folder: str = "v0"
    kept: tuple[str, ...] = ()


def get_current_version(root: Location) -> Version:
    """Return the latest committed version, or version 0 if there are no commits."""
    for version_number, marker in _iter_commit_markers(root):
        version_dir, *retained_dirs = marker.read_text().splitlines()
        return Version(version_number, version_dir, tuple(retained_dirs))
    return Version()


@contextmanager
def next_version(
    root: Location, retained_dirs: Sequence[str] = ()
) -> Iterator[Location]:
    """Yield a new version directory to write to, and commit it if the block succeeds."""
    version_number = get_current_version(root).number + 1
    version_dir = f"v{version_number}-{uuid4().hex[:8]}"
    yield root / version_dir
    bucket_dir = root / _COMMIT_MARKER_DIR / f"{version_number // 100:08d}"
    temp_marker = bucket_dir / f"draft-{version_dir}"
    temp_marker.create("\n".join([version_dir, *retained_dirs]))
    temp_marker.rename(bucket_dir / f"{version_number:010d}")


def read_bookmark(root: Location) -> dict[str, Any]:
    """Return the progress saved with the current version, or an empty dict if there is no bookmark."""
    path = root / get_current_version(root).folder / _BOOKMARK_FILE
    return json.loads(path.read_text()) if path.exists() else {}


def write_bookmark(root: Location, **progress: Any) -> None:
    """Commit a version that contains only a bookmark."""
    with next_version(root) as version_dir:
        stage_bookmark(version_dir, **progress)


def stage_bookmark(version_dir: Location, **progress: Any) -> None:
    """Write a bookmark into an uncommitted version, so that both are committed together."""
    (version_dir / _BOOKMARK_FILE).create(json.dumps(progress))


def superseded_paths(root: Location) -> list[str]:
    """List the markers and directories of earlier versions that the current version does not reference.

    They can be deleted once in-flight reads of those versions have finished.
    """
    current_version = get_current_version(root)
    referenced_version_dirs = {
        folder.partition("/")[0] for folder in current_version.kept
    }
    unreferenced_paths = [
        marker.path
        for version_number, marker in _iter_commit_markers(root)
        if version_number < current_version.number
    ]
    for name in root.names():
        version_match = re.fullmatch(r"v(\d+)(-\w+)?", name)
        if (
            not version_match
            or name == current_version.folder
            or int(version_match[1]) > current_version.number
        ):
            continue
        candidates = (
            [f"{name}/{child}" for child in (root / name).names()]
            if name in referenced_version_dirs
            else [name]
        )
        unreferenced_paths += [
            (root / candidate).path
            for candidate in candidates
            if candidate not in current_version.kept
        ]
    return unreferenced_paths


def _iter_commit_markers(root: Location) -> Iterator[tuple[int, Location]]:
    """Yield the version number and marker of each commit, newest first."""
    for bucket in reversed((root / _COMMIT_MARKER_DIR).names()):
        bucket_dir = root / _COMMIT_MARKER_DIR / bucket
        yield from (
            (int(name), bucket_dir / name)
            for name in reversed(bucket_dir.names())
            if name.isdigit()
        )
