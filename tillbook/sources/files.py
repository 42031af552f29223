"""Directory listings and small metadata files on any file system that Spark is configured for.

Table data never passes through this module.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

READ_CHUNK_BYTES = 8192
LINE_END_PATTERN = re.compile(rb"\r\n|\n|\r(?=.)", re.DOTALL)


class HadoopFileSystem:
    """Wrapper around Hadoop's FileSystem API for local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, root: str):
        self._settings = spark.conf
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._configuration)

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding hidden and metadata files.

        Returns an empty list if the directory does not exist.
        """
        if not self.exists(directory):
            return []
        # Fetch the listing as one string, "{path,path}", to avoid several JVM calls per entry.
        qualified_path = self._system.makeQualified(self._path(directory))
        statuses = self._system.listStatus(qualified_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *entry_names = f",{listing[1:-1]}".split(
            f",{qualified_path.toString().rstrip('/')}/"
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def outgrows_a_task(self, path: str) -> bool:
        """Return whether the file is larger than ``spark.sql.files.maxPartitionBytes``."""
        size_setting = self._settings.get("spark.sql.files.maxPartitionBytes")
        max_bytes = self._java(
            "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes(size_setting)
        return self._system.getFileStatus(self._path(path)).getLen() > max_bytes

    def first_line_and_end(self, path: str) -> tuple[str, str]:
        """Return the first line of a possibly compressed UTF-8 file, and its terminator if any."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(self._path(path))
        with closing(self._system.open(self._path(path))) as stream:
            source, buffer = codec.createInputStream(stream) if codec else stream, b""
            while chunk := source.readNBytes(max(READ_CHUNK_BYTES, len(buffer))):
                buffer += chunk
                if line_end := LINE_END_PATTERN.search(buffer):
                    return (
                        buffer[: line_end.start()].decode(errors="replace"),
                        line_end[0].decode(),
                    )
        return buffer.removesuffix(b"\r").decode(errors="replace"), ""

    def write_new(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to_new(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def create_overwrite_writer(
    df: DataFrame, output_dir: str, only_given_partitions: bool = False
) -> DataFrameWriter:
    """Return a Parquet writer that overwrites a job's previous output in ``output_dir``.

    Raises FileExistsError if the path contains anything other than Spark part files and partition
    directories, so that a mistyped path cannot delete unrelated files.
    """
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    if fs.exists(output_dir) and not fs.is_folder(output_dir):
        raise FileExistsError(f"{output_dir} is a file, not an earlier output")
    entry_names = fs.names(output_dir)
    if unexpected_names := [
        name for name in entry_names if not name.startswith("part-") and "=" not in name
    ]:
        raise FileExistsError(
            f"{output_dir} is not an earlier output: it holds {unexpected_names[0]}"
        )
    overwrite_mode = "dynamic" if only_given_partitions else "static"
    writer = df.write.format("parquet").mode("overwrite")
    return writer.options(path=output_dir, partitionOverwriteMode=overwrite_mode)
