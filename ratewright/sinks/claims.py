"""Exclusive write lock for a folder. Writers coordinate only through files stored in it."""

import socket
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from ratewright.filesystem import Location
from ratewright.functions.dates import utc_now
from ratewright.sinks.versions import ConcurrentWriteError, VersionLog


@dataclass(frozen=True)
class WriteLock:
    """A lock backed by a version log that records each acquisition and release."""

    folder: Location

    @contextmanager
    def held(self) -> Iterator[None]:
        """Acquire the lock or raise ``ConcurrentWriteError``. Always releases it on exit."""
        log = self._log
        version = log.count()
        holder = log.read(version) if version else {}
        lock_entry = {
            "host": socket.gethostname(),
            "since": str(utc_now()),
            "id": uuid.uuid4().hex,
        }
        if not holder:
            log.add(lock_entry, after=version)
            holder = log.read(version + 1)
        if holder != lock_entry:
            raise ConcurrentWriteError(
                f"{self.folder.path} has been held by a job on {holder['host']} since "
                f"{holder['since']} UTC; if that job was killed, unlock it"
            )
        try:
            yield
        finally:
            with suppress(ConcurrentWriteError):
                log.add({}, after=version + 1)

    def revoke(self) -> None:
        """Force-release a stale lock left by a killed job."""
        if self._log.current():
            self._log.add({})

    @property
    def _log(self) -> VersionLog:
        return VersionLog(self.folder / "_claims")
