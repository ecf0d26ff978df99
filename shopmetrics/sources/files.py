"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FIRST_LINE_BYTES = 1 << 16
_MEASURED_FILES = 64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _visible_names(statuses) -> list[str]:
    names = (status.getPath().getName() for status in statuses or [])
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or of the matches for any other path or glob.

    Names that Spark treats as hidden are excluded.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        return _visible_names(fs.listStatus(hadoop_path))
    return _visible_names(fs.globStatus(hadoop_path))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files. Return 0 if it has none or is streaming.

    Each size lookup is a remote call, so long file lists are sampled at even intervals.
    """
    paths = [] if rows.isStreaming else sorted(rows.inputFiles())
    sample = [
        _get_fs_and_path(rows.sparkSession, unquote(path))
        for path in paths[:: len(paths) // _MEASURED_FILES + 1]
    ]
    sizes = [fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sample]
    return sum(sizes) * len(paths) // len(sizes) if sizes else 0


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any one file in a directory without a full listing, or ``None`` if it is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    return statuses.next().getPath().toString() if statuses.hasNext() else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first non-blank line of a plain or compressed text file, including any line ending."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        buffer = b""
        while not re.search(b"\n|\r.", buffer) and (
            chunk := bytes(stream.readNBytes(_FIRST_LINE_BYTES))
        ):
            buffer = (buffer + chunk).lstrip()
    finally:
        stream.close()
    return b"".join(buffer.splitlines(keepends=True)[:1]).decode(errors="replace")


def validate_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if a job's input is, or is inside, the directory that the job would overwrite."""
    if f"{qualify_path(spark, input_path)}/".startswith(
        f"{qualify_path(spark, output_path)}/"
    ):
        raise ValueError(
            f"Replacing {output_path} would destroy the input {input_path}."
        )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}.")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small marker file, so that readers never see a partial write."""
    temp_path = f"{path}.unfinished"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by :func:`write_marker`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolders:
    """Temporary directories created by this run. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: list[str] = []

    def create(self, path: str) -> str:
        """Create a directory and track it for cleanup. An existing directory is usable but not tracked."""
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._created.append(path)
        return path

    def discard(self) -> None:
        """Delete the directories created so far."""
        while self._created:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._created.pop())
            fs.delete(hadoop_path, True)
