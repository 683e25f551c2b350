"""Commit log for tables, runs and feeds, stored as one small file per entry."""

import json
import uuid
from collections.abc import Iterator

from keepline.sources.files import Location


class Journal:
    """An append-only log of JSON entries numbered from 0. Entries are immutable and written atomically."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._known = 0

    def _file(self, index: int) -> Location:
        return self._folder / f"{index:08d}.json"

    def __len__(self) -> int:
        """Count the entries using exponential search, to avoid listing a large directory."""
        length, step = self._known, 1
        while step:
            if self._file(length + step - 1).exists():
                length, step = length + step, step * 2
            else:
                step //= 2
        self._known = length
        return length

    def __iter__(self) -> Iterator[dict]:
        return (json.loads(self._file(index).read_text()) for index in range(len(self)))

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return json.loads(self._file(length - 1).read_text()) if length else None

    def append(self, entry: dict) -> None:
        """Write the entry to a hidden temporary file, then rename it to the next sequence number."""
        temp_file = self._folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(entry, indent=1))
        temp_file.rename_to(self._file(len(self)))
