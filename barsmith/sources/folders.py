"""Directory operations on any Hadoop-compatible file system. Handles only paths and small metadata files, not rows."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.isFile(hadoop_path)

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def uri(self) -> str:
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, or 0 if it does not exist."""
        fs, hadoop_path = self._locate()
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        fs, hadoop_path = (self / pattern)._locate()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in fs.globStatus(hadoop_path) or ()
        ]

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        (fs, source_path), (_, target_path) = self._locate(), target._locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def write_text(self, name: str, text: str = "") -> None:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on uniquely named folders created by the current process."""
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)
