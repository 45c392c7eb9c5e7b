"""Hadoop FileSystem directory operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession

_FORBIDDEN_PATH_CHAR = "\0"


class Folder:
    """A directory identified by a path or URI. Operations never overwrite existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in this directory or subdirectory `name`; empty if it is missing."""
        if not self.exists(name):
            return []
        paths = self._paths(self._files.listStatus(self._resolve(name)))
        return sorted(path.rpartition("/")[2] for path in paths)

    def find(self, pattern: str) -> dict[str, list[str]]:
        """Return the entry names matching a glob, grouped by parent directory name."""
        names_by_parent = {}
        for path in self._paths(self._files.globStatus(self._resolve(pattern))):
            *_, parent, name = path.split("/")
            names_by_parent.setdefault(parent, []).append(name)
        return names_by_parent

    def rename(self, src: str, dst: str) -> None:
        if self.exists(dst) or not self._files.rename(
            self._resolve(src), self._resolve(dst)
        ):
            raise OSError(
                f"could not publish {self.child(dst)}; is another writer running?"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on temp directories created by this run."""
        self._files.delete(self._to_path(self.path), True)

    def write_note(self, name: str, text: str) -> None:
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.writeUTF(text)
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return stream.readUTF()
        finally:
            stream.close()

    def _paths(self, statuses) -> list[str]:
        """Fetch all paths in bulk, as a JVM call per entry would cost more than the listing."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(self._jvm, "scala.Predef").genericWrapArray(paths)
        return path_seq.mkString(_FORBIDDEN_PATH_CHAR).split(_FORBIDDEN_PATH_CHAR)

    def _resolve(self, name: str):
        return self._to_path(self.child(name))
