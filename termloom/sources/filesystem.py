"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_unicode_names(spark: SparkSession, path: str) -> None:
    """Raise if listing the path would silently skip files with non-ASCII names.

    The JVM decodes local file names using its startup locale, and Hadoop skips names that cannot be decoded.
    """
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding", "UTF-8")
    if (
        encoding.upper() != "UTF-8"
        and _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"
    ):
        raise OSError(
            f"Java reads local file names as {encoding} and may miss files; start Spark with LC_ALL=C.UTF-8"
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a glob, fetched from the JVM in a single Py4J call."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def find_files_by_name(
    spark: SparkSession, pattern: str, name_pattern: str
) -> list[str]:
    """Recursively find files whose names match the glob ``name_pattern``, at or under paths matching ``pattern``."""
    fs, _ = _resolve_hadoop_path(spark, pattern)
    name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(name_pattern)
    matches = []
    while fs.globStatus(glob := _resolve_hadoop_path(spark, pattern)[1]):
        matches += [
            status.getPath().toString()
            for status in fs.globStatus(glob, name_filter) or []
            if status.isFile()
        ]
        pattern += "/[^_.]*"
    return sorted(matches)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Fails if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


class OwnedFolder:
    """A directory created and owned by this object. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} already exists")
        if not self._system.mkdirs(self._location):
            raise OSError(f"could not create {path}")

    def address(self) -> str:
        """Return the fully qualified path, as it appears in directory listings."""
        return self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)
