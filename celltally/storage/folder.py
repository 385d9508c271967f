"""Access files by name in a folder on shared storage.

Spark's writers generate their own file names, but here the name encodes a record's date. Tasks that
must copy, move or write a file under a given name use this thin wrapper around Arrow's file systems.
"""

import hashlib
import os
import re
import shutil
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow import NativeFile, fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import SparkSession

# Serialize this module with task closures so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?"
)
_UNFINISHED = re.compile(r"\.[0-9a-f]{64}-[0-9]+\.unfinished")
_LINE_END = re.compile(rb"\r\n?|\n")
_LINE_PROBE_BYTES = 4096

# One cached connection per remote file system, shared by all of its folders.
_mounts: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


@dataclass(frozen=True)
class Folder:
    """A folder on a mounted file system, HDFS or an object store."""

    scheme: str
    authority: str
    path: str

    @property
    def uri(self) -> str:
        """The URI to pass to Spark's readers and writers."""
        return f"{self.scheme}://{self.authority}{self.path}"

    def child(self, name: str) -> "Folder":
        """Return a subfolder, which need not exist, or this folder if ``name`` is empty."""
        return (
            Folder(self.scheme, self.authority, f"{self.path}/{name}") if name else self
        )

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        filesystem, root = self._mount
        filesystem.create_dir(root)
        return self

    def exists(self) -> bool:
        """Return whether the folder exists."""
        filesystem, root = self._mount
        return filesystem.get_file_info(root).type == fs.FileType.Directory

    def listing(self) -> pa.Table:
        """List ``file_name``, ``size_bytes`` and ``modified_ns`` for each fully written file directly in the folder.

        Partition folders, such as ``year=2025/month=06``, are included with a null size and modification time.
        """
        filesystem, root = self._mount
        entries = filesystem.get_file_info(fs.FileSelector(root))
        files = list(filter(_is_finished_file, entries))
        partitions = []
        for parent in filter(_is_partition, entries):
            children = filesystem.get_file_info(fs.FileSelector(parent.path))
            partitions += [
                f"{parent.base_name}/{entry.base_name}"
                for entry in children
                if _is_partition(entry)
            ]
        nulls = [None] * len(partitions)
        return pa.table(
            {
                "file_name": pa.array(
                    [file.base_name for file in files] + partitions, pa.string()
                ),
                "size_bytes": pa.array(
                    [file.size for file in files] + nulls, pa.int64()
                ),
                "modified_ns": pa.array(
                    [file.mtime_ns for file in files] + nulls, pa.int64()
                ),
            }
        )

    def file_names(self) -> list[str]:
        """Return the sorted names of fully written files in a small folder, or an empty list if it does not exist."""
        filesystem, root = self._mount
        entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return sorted(entry.base_name for entry in filter(_is_finished_file, entries))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file with this name."""
        return self._system.get_file_info(self._file(name)).is_file

    def open(self, name: str) -> NativeFile:
        """Open a file for reading raw bytes, without extension-based decompression."""
        return self._system.open_input_stream(self._file(name), compression=None)

    def read_range(self, name: str, start: int, size: int) -> bytes:
        """Read up to ``size`` bytes of a file from offset ``start``."""
        with self._system.open_input_file(self._file(name)) as file:
            return file.read_at(max(min(size, file.size() - start), 0), start)

    def read_lines(self, name: str, start: int, size: int) -> bytes:
        """Read the complete lines that start in a byte range, with line endings. Adjacent ranges share no lines."""
        with self._system.open_input_file(self._file(name)) as file:
            start_offset = _find_next_line_offset(file, start)
            end_offset = _find_next_line_offset(file, start + size)
            return file.read_at(end_offset - start_offset, start_offset)

    def sha256(self, name: str) -> str:
        """Return the SHA-256 hex digest of a file."""
        digest = hashlib.sha256()
        with self.open(name) as stream:
            while block := stream.read(BUFFER_BYTES):
                digest.update(block)
        return digest.hexdigest()

    @contextmanager
    def replace(self, name: str) -> Iterator[NativeFile]:
        """Write to a temporary file and rename it to ``name`` on success, overwriting any existing file.

        The hidden temporary name differs between task attempts, which may overlap, but is stable
        across runs, so a restart overwrites the partial file left by an interrupted run.
        """
        task_context = TaskContext.get()
        attempt = task_context.attemptNumber() if task_context else 0
        temp_path = self._file(
            f".{hashlib.sha256(name.encode()).hexdigest()}-{attempt}.unfinished"
        )
        final_path = self._file(name)
        with self._system.open_output_stream(temp_path, compression=None) as output:
            yield output
        self._system.move(temp_path, final_path)

    def concatenate(
        self, names: Iterable[str], target: "Folder", target_name: str
    ) -> None:
        """Stream the named files, in order, into a single file in the target folder."""
        with target.replace(target_name) as output:
            for name in names:
                with self.open(name) as source:
                    shutil.copyfileobj(source, output, BUFFER_BYTES)

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another folder on the same file system."""
        self._system.move(self._file(name), target._file(name))

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a randomly named subfolder and delete it when the context exits."""
        name = f"{prefix}-{os.urandom(16).hex()}"
        child = self.child(name).create()
        try:
            yield child
        finally:
            self.remove_child(name)

    def remove_child(self, name: str) -> None:
        """Recursively delete a subfolder created by the caller."""
        if self.child(name).exists():
            self._system.delete_dir(self._file(name))

    @property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        if self.scheme == "file":
            return fs.LocalFileSystem(), self.path
        if (self.scheme, self.authority) not in _mounts:
            scheme = "s3" if self.scheme == "s3a" else self.scheme
            _mounts[self.scheme, self.authority] = fs.FileSystem.from_uri(
                f"{scheme}://{self.authority}/"
            )
        filesystem, root = _mounts[self.scheme, self.authority]
        return filesystem, root.rstrip("/") + self.path

    @property
    def _system(self) -> fs.FileSystem:
        return self._mount[0]

    def _file(self, name: str) -> str:
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"not a plain file name: {name!r}")
        return f"{self._mount[1]}/{name}"


def folder_at(spark: SparkSession, location: str) -> Folder:
    """Resolve a location as Spark does, using the default file system if it has no scheme."""
    if uri := _URI.fullmatch(location):
        return Folder(
            uri["scheme"], uri["authority"] or "", (uri["path"] or "").rstrip("/")
        )
    default_fs = _URI.match(_get_default_file_system(spark))
    if default_fs["scheme"] != "file" and not location.startswith("/"):
        raise ValueError(f"give an absolute path or a URI, got {location!r}")
    return Folder(
        default_fs["scheme"], default_fs["authority"] or "", os.path.abspath(location)
    )


def resolve_distinct_folders(spark: SparkSession, **locations: str) -> list[Folder]:
    """Resolve a job's locations, keyed by role. They must be distinct so an output cannot overwrite an input."""
    role_by_folder: dict[Folder, str] = {}
    for role, location in locations.items():
        if (
            existing_role := role_by_folder.setdefault(folder_at(spark, location), role)
        ) != role:
            raise ValueError(f"{role} must be another folder than {existing_role}")
    return list(role_by_folder)


def require_same_file_system(landing: Folder, archive: Folder) -> None:
    """Raise if the folders are on different file systems, since files are archived by renaming."""
    if (landing.scheme, landing.authority) != (archive.scheme, archive.authority):
        raise ValueError("the archive must be on the landing folder's file system")


def _find_next_line_offset(file: NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size if there is none."""
    if position == 0 or position >= file.size():
        return min(position, file.size())
    for start in range(position - 1, file.size(), _LINE_PROBE_BYTES):
        # Read one extra byte to detect a CRLF that spans the probe boundary.
        line_end = _LINE_END.search(file.read_at(_LINE_PROBE_BYTES + 1, start))
        if line_end and line_end.start() < _LINE_PROBE_BYTES:
            return start + line_end.end()
    return file.size()


def _is_partition(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory and "=" in entry.base_name


def _is_finished_file(entry: fs.FileInfo) -> bool:
    return entry.is_file and not _UNFINISHED.fullmatch(entry.base_name)


@lru_cache(maxsize=8)
def _get_default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").collect()[0]["value"]
