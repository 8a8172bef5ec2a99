"""A rename-based commit protocol that makes every job safe to interrupt and rerun.

New data is staged in a hidden sibling folder, `.<name>.work`, and renamed into place once it is
complete. Replaced data is moved there too, so the target folder contains only current files and
nothing is deleted. Concurrent writers to the same folder are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from wickline.sources.folders import Folder

_READY_PREFIX = "ready-"


@contextmanager
def publishing(folder: Folder, part: str = "") -> Iterator[Folder]:
    """Yield a staging folder and, on success, commit it as `folder` or its subfolder `part`."""
    commit_staged_folders(folder)
    staging_dir = _staging_folder(folder).child(f"draft-{uuid.uuid4().hex}")
    yield staging_dir
    staging_dir.move_to(_staging_folder(folder).child(_READY_PREFIX + part))
    commit_staged_folders(folder)


def commit_staged_folders(folder: Folder) -> None:
    """Commit all fully written staged folders, including any left by an interrupted job."""
    staging_root = _staging_folder(folder)
    for name in staging_root.names(f"{_READY_PREFIX}*"):
        target = folder.child(name.removeprefix(_READY_PREFIX))
        if target.exists():
            target.move_to(staging_root.child("replaced").child(uuid.uuid4().hex))
        staging_root.child(name).move_to(target)


def list_stale_folders(folder: Folder) -> list[str]:
    """List replaced and incomplete folders, which are safe to delete while no job is running."""
    staging_root = _staging_folder(folder)
    return [
        staging_root.child(name).path
        for name in staging_root.names("{draft-*,replaced}")
    ]


def _staging_folder(folder: Folder) -> Folder:
    return folder.sibling(f".{folder.name}.work")
