"""Tables that readers see change all at once.

Every load writes its tables into a folder of its own. Only when all are written does it
create one small file that names them: that file is the release. Readers follow the newest
one, so a load that stops half-way changes nothing for them, and the tables they are reading
stay where they are. A release may take over tables of the one before. Two loads that end at
the same time can't both become the next release: the slower one fails and can be repeated.

Old releases are kept; delete folders that no release file names when no reader needs them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class Release:
    """Tables written for the next release, unseen until ``publish``."""

    def __init__(self, store: ReleaseStore):
        self.store = store
        self.number = store.newest() + 1
        self.folder = f"{store.root}/tables/{self.number:08d}-{uuid.uuid4().hex[:8]}"
        self.tables: dict[str, str] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return it as readers will see it."""
        path = f"{self.folder}/{name}"
        rows.write.parquet(path)
        self.tables[name] = path
        return self.read(name)

    def keep(self, name: str) -> None:
        """Take a table over from the release before, unchanged."""
        self.tables[name] = self.store.paths(self.number - 1)[name]

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.tables[name])

    def publish(self) -> int:
        self.store.create_file(self.number, json.dumps(self.tables))
        return self.number


class ReleaseStore:
    """A shared folder of released tables, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/releases")
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, f"{number:08d}.json")

    def newest(self) -> int:
        """Number of the newest release; 0 before the first."""
        if not self._files.exists(self._folder):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(self._folder)]
        return max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0)

    def create_file(self, number: int, content: str) -> None:
        """Write a release file under its final name in one step; fail if it exists."""
        draft = self._jvm.org.apache.hadoop.fs.Path(self._folder, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(content, "utf-8"))
        stream.close()
        if self._files.exists(self._file(number)) or not self._files.rename(draft, self._file(number)):
            raise RuntimeError(f"release {number} exists already: another load was faster, repeat this one")

    def paths(self, number: int) -> dict[str, str]:
        rows = self.spark.read.text(self._file(number).toString(), wholetext=True).collect()
        return json.loads(rows[0].value)

    def read(self, name: str, number: int | None = None) -> DataFrame:
        """A table of the newest release, or of an older one."""
        return self.spark.read.parquet(self.paths(number or self.newest())[name])

    def prepare(self) -> Release:
        return Release(self)

    def replace(self, name: str, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Release ``change(stored table or None)`` as the table's new state, other tables kept."""
        release, before = self.prepare(), self.newest()
        known = self.paths(before) if before else {}
        rows = release.write(name, change(self.read(name, before) if name in known else None))
        for other in known.keys() - {name}:
            release.keep(other)
        release.publish()
        return rows
