"""A lease-based lock that serializes table writers using only the file system.

The lock is a directory that only one process can create. The owner renews its lease by touching
the directory periodically. If a waiting writer sees no mtime change for a full lease period, it
marks the lock as abandoned and the next numbered directory becomes the lock. Clocks are never
compared across processes, and no process deletes another's lock directory.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread, get_ident

from pyspark.sql import SparkSession

from fleetpulse import files

LEASE_SECONDS = 60.0
_POLL_SECONDS = 0.1

_held_locks: dict[tuple[int, str], str] = {}


class LostLockError(RuntimeError):
    """Raised when a writer's lease has expired and another writer has taken over."""


@contextmanager
def exclusive(spark: SparkSession, lock_root: str) -> Iterator[None]:
    """Block until the lock is acquired and hold it for the context. Reentrant within a thread."""
    owner_key = get_ident(), lock_root
    if owner_key in _held_locks:
        yield
        return
    while True:
        lock_path = _get_current_lock_path(spark, lock_root)
        with files.claimed_folder(spark, lock_path) as acquired:
            if acquired:
                with _keep_lease_alive(spark, lock_path, owner_key):
                    yield
                return
        _wait_for_release_or_expiry(spark, lock_path)


def require_lock_held(spark: SparkSession, lock_root: str) -> None:
    """Raise :class:`LostLockError` if this thread has lost the lock. Call before committing."""
    if files.exists(spark, _abandoned(_held_locks[get_ident(), lock_root])):
        raise LostLockError(lock_root)


def _get_current_lock_path(spark: SparkSession, lock_root: str) -> str:
    lock_paths = (files.join(lock_root, str(generation)) for generation in count())
    return next(
        path for path in lock_paths if not files.exists(spark, _abandoned(path))
    )


def _abandoned(lock_path: str) -> str:
    return f"{lock_path}-abandoned"


@contextmanager
def _keep_lease_alive(
    spark: SparkSession, lock_path: str, owner_key: tuple[int, str]
) -> Iterator[None]:
    def renew_lease() -> None:
        while not released.wait(LEASE_SECONDS / 6):
            files.touch(spark, lock_path)

    released = Event()
    renewal_thread = Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    _held_locks[owner_key] = lock_path
    try:
        yield
    finally:
        del _held_locks[owner_key]
        released.set()
        renewal_thread.join()


def _wait_for_release_or_expiry(spark: SparkSession, lock_path: str) -> None:
    last_mtime = deadline = None
    while (mtime := files.get_modification_time_ms(spark, lock_path)) is not None:
        if mtime != last_mtime:
            last_mtime = mtime
            deadline = time.monotonic() + LEASE_SECONDS
        elif time.monotonic() > deadline:
            files.write_text_file(spark, _abandoned(lock_path), "")
            return
        time.sleep(_POLL_SECONDS)
