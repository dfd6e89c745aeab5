"""Directory listing and small-file I/O on any file system accessible to the cluster."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.uri).getFileSystem(hadoop_conf)

    def uri_of(self, path: str) -> str:
        """Return the full URI of a path relative to this directory."""
        return f"{self.uri}/{path}"

    def names(self, path: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or [] if it does not exist."""
        target = self._resolve(path)
        if not self._files.exists(target):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(target)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_file(self, path: str) -> str | None:
        """Recursively find the path of the last non-hidden file under `path`, in sort order."""
        statuses = self._files.globStatus(self._resolve(f"{path}/[^_.]*")) or ()
        for index in reversed(range(len(statuses))):
            status = statuses[index]
            child = f"{path}/{status.getPath().getName()}"
            if file_path := self.last_file(child) if status.isDirectory() else child:
                return file_path
        return None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file. See `create`."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        parent, _, name = path.rpartition("/")
        temp_path = self._resolve(f"{parent}/_{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target = self._resolve(path)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(self.uri_of(path))

    def _resolve(self, path: str):
        return self._hadoop_path(self.uri_of(path))
