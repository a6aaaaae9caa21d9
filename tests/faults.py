"""Fault injection helpers: fail a job between writing and committing, or corrupt its files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from lumigrid.sources.versions import DraftVersion


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with garbage bytes so that any job that reads one fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


@contextmanager
def stop_at_commit(
    number: int, after: bool = False, folder: str = ""
) -> Iterator[None]:
    """Inject and expect a failure just before, or just ``after``, commit ``number`` (1-based).

    Only commits to paths that end in ``folder`` are counted.
    """
    original_commit = DraftVersion.commit
    attempts = []

    def failing_commit(draft: DraftVersion, **metadata) -> None:
        is_target = draft.folder.path.endswith(folder)
        if is_target:
            attempts.append(draft)
        should_fail = is_target and len(attempts) == number
        if after or not should_fail:
            original_commit(draft, **metadata)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DraftVersion, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
