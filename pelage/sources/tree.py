"""A Spark data source that lists folder trees entry by entry.

``spark.read.format("folder_tree").load(root)`` has one row for everything below
``root``: empty files, empty folders and names of any kind, which Spark's own file
sources skip. Every folder is a partition, listed by a task. The driver only looks
for folders.

As a stream, the source emits a folder's whole listing whenever its entries have
changed. An offset holds the time of every folder's last change, so a restarted
stream goes on where it stopped. A listing ends with a row without a name, which is all
that a removed folder has.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from pelage.session import ship_library
from pelage.sources.files import LISTING_ROWS, file_system

FORMAT = "folder_tree"
SCHEMA = "folder string, file_name string, is_dir boolean, length bigint, modified timestamp"

#: A folder that changed so recently is listed again next time: file systems keep
#: times coarsely, and another entry may follow within the same tick.
SETTLED_SECONDS = 2.0


def _listing(root: str, folder: str) -> list[fs.FileInfo]:
    system, base = file_system(root)
    return system.get_file_info(fs.FileSelector(f"{base.rstrip('/')}/{folder}".rstrip("/"), allow_not_found=True))


def _folders(root: str, known: dict[str, tuple[int, list[str]]]) -> dict[str, int]:
    """The time of the last change of every folder, by its path below ``root``.

    ``known`` keeps what folders held; those without a change are not listed again.
    """
    system, base = file_system(root)
    found, waiting = {}, [""]
    while waiting:
        folder = waiting.pop()
        info = system.get_file_info(f"{base.rstrip('/')}/{folder}".rstrip("/"))
        if info.type != fs.FileType.Directory:
            continue
        now = time.time_ns()
        changed = info.mtime_ns or now
        if now - changed < SETTLED_SECONDS * 1e9:
            changed = now
        if known.get(folder, (None,))[0] != changed:
            inside = [f.base_name for f in _listing(root, folder) if f.type == fs.FileType.Directory]
            known[folder] = changed, [f"{folder}/{name}" if folder else name for name in inside]
        found[folder] = changed
        waiting += known[folder][1]
    return found


class FolderPartition(InputPartition):
    def __init__(self, folder: str) -> None:
        super().__init__(folder)


def _rows(root: str, folder: str, end: bool) -> Iterator[pa.RecordBatch]:
    found = _listing(root, folder)
    for at in range(0, len(found) + end, LISTING_ROWS):
        part = found[at:at + LISTING_ROWS]
        last = [None] * (end and at + LISTING_ROWS > len(found))
        folders = [f.type == fs.FileType.Directory for f in part]
        columns = {"folder": [folder] * (len(part) + len(last)), "file_name": [f.base_name for f in part] + last,
                   "is_dir": folders + last,
                   "length": [None if d else f.size for d, f in zip(folders, part)] + last,
                   "modified": [f.mtime for f in part] + last}
        types = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], list(columns))


class TreeReader(DataSourceReader):
    def __init__(self, root: str) -> None:
        self.root = root

    def partitions(self) -> list[FolderPartition]:
        return [FolderPartition(f) for f in _folders(self.root, {})]

    def read(self, partition: FolderPartition) -> Iterator[pa.RecordBatch]:
        return _rows(self.root, partition.value, end=False)


class TreeStreamReader(DataSourceStreamReader):
    def __init__(self, root: str) -> None:
        self.root, self.known = root, {}

    def initialOffset(self) -> dict:
        return {"folders": {}}

    def latestOffset(self) -> dict:
        return {"folders": _folders(self.root, self.known)}

    def partitions(self, start: dict, end: dict) -> list[FolderPartition]:
        before, after = start["folders"], end["folders"]
        return [FolderPartition(f) for f in sorted({**before, **after}) if before.get(f) != after.get(f)]

    def read(self, partition: FolderPartition) -> Iterator[pa.RecordBatch]:
        return _rows(self.root, partition.value, end=True)

    def commit(self, end: dict) -> None:
        """Nothing to clean up: offsets are all the progress there is."""


class TreeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> TreeReader:
        return TreeReader(self.options["path"])

    def streamReader(self, schema) -> TreeStreamReader:
        return TreeStreamReader(self.options["path"])


def _register(spark: SparkSession) -> None:
    ship_library(spark)
    spark.dataSource.register(TreeSource)


def tree_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry below ``root``: its folder, name, kind, size and last change."""
    _register(spark)
    return spark.read.format(FORMAT).load(root)


def stream_tree(spark: SparkSession, root: str) -> DataFrame:
    """The listings of folders below ``root`` whenever their entries change."""
    _register(spark)
    return spark.readStream.format(FORMAT).load(root)
