"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop API, so they work wherever Spark can write: local disk, HDFS or an object store.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so tasks use the same file system as Spark."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the `paths` that exist. All must be on the same file system."""
    if not paths:
        return []
    fs, _ = _resolve_path(spark, paths[0])
    path_class = _path_class(spark)
    return [path for path in paths if fs.exists(path_class(path))]


def total_bytes(spark: SparkSession, uris: Sequence[str]) -> int:
    """Return the total size in bytes of the files listed by `DataFrame.inputFiles`."""
    resolved_paths = (_resolve_path(spark, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly under `folder`, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def list_descendants(
    spark: SparkSession, folder: str, prefixes: Sequence[str]
) -> list[str]:
    """Return the paths under `folder` whose name at each level starts with that level's prefix."""
    paths = [folder]
    for prefix in prefixes:
        children = (child for path in paths for child in list_children(spark, path))
        paths = [
            path for path in children if path.rpartition("/")[2].startswith(prefix)
        ]
    return paths


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def file_stream(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that accepts late-arriving files."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


class OwnedFolder:
    """A directory with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory to write to."""
        return self._path

    def publish(self, subdir: str, destination: str, extension: str) -> None:
        """Move the data files under `subdir` to the same relative paths under `destination`.

        Each file keeps its unique base name, takes the given `extension`, and is never visible
        partially written.
        """
        fs, source = _resolve_path(self._spark, f"{self._path}/{subdir}")

        def move_recursively(source_dir: JavaObject, target_dir: JavaObject) -> None:
            fs.mkdirs(target_dir)
            for status in fs.listStatus(source_dir):
                path = status.getPath()
                if status.isDirectory():
                    move_recursively(path, target_dir.suffix(f"/{path.getName()}"))
                    continue
                name = f"{path.getName().rpartition('.')[0]}.{extension}"
                if not fs.rename(path, target_dir.suffix(f"/{name}")):
                    raise OSError(
                        f"Could not move {path.toString()} to {target_dir.toString()}"
                    )

        if fs.exists(source):
            move_recursively(source, _path_class(self._spark)(destination))

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        fs, hadoop_path = _resolve_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
