"""File and directory utilities for any file system Spark supports (HDFS, S3A, ABFS, local, ...)."""

import uuid

from pyspark.sql import SparkSession


def join(*parts: str) -> str:
    """Join URI parts with single slashes."""
    return "/".join(str(part).rstrip("/") for part in parts)


def split(path: str) -> tuple[str, str]:
    """Return the parent directory and basename of ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return parent if separator else ".", name


class Files:
    """Wrapper for the Hadoop FileSystem at ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with scheme and authority, so it is unambiguous in a catalog."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def stamp(self, path: str) -> str:
        """Return a fingerprint of the file's size and modification time, used to detect replaced files."""
        status = self._system.getFileStatus(self._path(path))
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. New files are written atomically; existing files are overwritten in place."""
        write_path = (
            path
            if self.exists(path)
            else join(split(path)[0], f"_draft-{uuid.uuid4().hex}")
        )
        stream = self._system.create(self._path(write_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if write_path != path:
            self.move(write_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        self.make_folder(split(target)[0])
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
