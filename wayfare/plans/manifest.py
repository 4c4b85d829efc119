"""Published versions of stored data, named by small manifest files.

New data go to folders of their own and are invisible until a manifest lists
them.  Manifests are numbered; the highest number is the current one.  A
manifest is written under another name first and gets its number by one
rename of one file, so a process may end at any moment: readers see the old
contents or the new ones, whole.

Earlier manifests stay, with the time they were published, so that readers can
go back to them until :meth:`Versions.expire` removes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession

MANIFESTS = "_manifests"


class Versions:
    """The manifests and data folders under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()  # folders written by this object
        self._published: set[int] = set()  # and manifests

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _numbers(self) -> list[int]:
        if not self._fs.exists(self._at(MANIFESTS)):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._at(MANIFESTS))]
        return sorted(int(name[:-5]) for name in names if name[:-5].isdigit() and name.endswith(".json"))

    def _latest(self) -> int:
        return max(self._numbers(), default=0)

    def current(self) -> dict | None:
        """The contents of the current manifest; None before the first publication."""
        number = self._latest()
        return self._read(number)[1] if number else None

    def history(self) -> list[tuple[int, dict]]:
        """When each manifest that is left was published, and its contents, oldest first."""
        return [self._read(number) for number in self._numbers()]

    def _read(self, number: int) -> tuple[int, dict]:
        stream = self._fs.open(self._at(f"{MANIFESTS}/{number:012d}.json"))
        try:
            found = json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
            return found["committed_at"], found["contents"]
        finally:
            stream.close()

    def new_folder(self) -> str:
        """A new folder's name, relative to the path; it counts as made by this object."""
        name = f"v-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def has(self, folder: str) -> bool:
        return bool(self._fs.exists(self._at(folder)))

    def publish(self, contents: dict, committed_at: int | None = None) -> None:
        """Make ``contents`` the current manifest, as of ``committed_at`` (epoch seconds, by default now)."""
        manifest = {"committed_at": int(time.time()) if committed_at is None else committed_at, "contents": contents}
        number = self._latest() + 1
        draft = self._at(f"{MANIFESTS}/_draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(json.dumps(manifest, sort_keys=True).encode("utf-8"))
        finally:
            out.close()
        target = self._at(f"{MANIFESTS}/{number:012d}.json")
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise OSError(f"{target} was published by another writer")
        self._published.add(number)

    def discard(self, folder: str) -> None:
        """Delete a folder that this object made; folders of earlier runs are left alone."""
        if folder.split("/")[0] in self._made:
            self._fs.delete(self._at(folder), True)

    def expire(self, keep_seconds: int, now: int | None = None) -> list[str]:
        """Free the storage of versions that no one needs any more; returns their folders.

        A version stays if it was current at some moment of the last
        ``keep_seconds`` before ``now``; the newest one always stays.  Only what
        this object wrote is deleted.  Folders of earlier runs are returned as
        well, for whoever looks after the storage to delete.

        An expired manifest goes before its folders, and folders that a
        remaining manifest names stay.  So a stop at any moment leaves every
        remaining version whole.
        """
        since = (int(time.time()) if now is None else now) - keep_seconds
        kept: set[str] = set()
        expired: dict[int, set[str]] = {}
        replaced_at = None
        for number in reversed(self._numbers()):
            committed_at, contents = self._read(number)
            folders = contents.get("folders", [])
            names = {name.split("/")[0] for name in (folders.values() if isinstance(folders, dict) else folders)}
            if replaced_at is None or replaced_at > since:
                kept |= names
            else:
                expired[number] = names
            replaced_at = committed_at
        for number in expired.keys() & self._published:
            self._fs.delete(self._at(f"{MANIFESTS}/{number:012d}.json"), False)
        unused = sorted(set().union(*expired.values()) - kept)
        for folder in unused:
            self.discard(folder)
        return unused
