"""Folder operations on any file system that Spark supports. Only this module calls into the JVM directly."""

from contextlib import closing

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so code outside Spark resolves it to the same location."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def from_uri(spark: SparkSession, uri: str) -> str:
    """Convert a URI returned by ``qualify_path`` back to a path."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed successfully."""
    return exists(spark, f"{path}/{_COMMIT_MARKER}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the subfolders of ``path`` that contain a commit marker."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{path}/*/{_COMMIT_MARKER}")
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, skipping the write if the content is unchanged. New files are created atomically."""
    fs, hadoop_path = _locate(spark, path)
    is_new = not fs.exists(hadoop_path)
    if not is_new and read_text(spark, path) == text:
        return
    write_path = hadoop_path.suffix(".draft") if is_new else hadoop_path
    with closing(fs.create(write_path, True)) as stream:
        stream.write(text.encode())
    if is_new and not fs.rename(write_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a fully written file into ``folder``, keeping its name."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(
        hadoop_path, _locate(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"could not move {path} into {folder}")


class ScratchFolder:
    """A temporary folder. It must not already exist, so the process only deletes folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files, self._location = _locate(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
