"""A commit log of numbered JSON records, in which the highest number is the current version."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from ratewright.filesystem import Location


class ConcurrentWriteError(RuntimeError):
    """Another writer is active or has committed first. Nothing was changed; retry the write."""


@dataclass(frozen=True)
class VersionLog:
    folder: Location

    def count(self) -> int:
        """Count versions by exponential search, not listing, as streams add one per micro-batch."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._file(n).exists()
        )

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._file(version).read_text())

    def current(self) -> dict[str, Any] | None:
        version = self.count()
        return self.read(version) if version else None

    def add(self, record: dict[str, Any], after: int | None = None) -> None:
        """Commit ``record`` as the version following ``after``, failing if that already exists."""
        file = self._file((self.count() if after is None else after) + 1)
        try:
            file.create(json.dumps(record))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another writer has committed {file.path}"
            ) from None

    def _file(self, version: int) -> Location:
        return self.folder / f"{version}.json"
