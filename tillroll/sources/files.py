"""Listing, moving and deleting files of any store that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """The file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self._files = self._path(path).getFileSystem(self._settings)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _listed(self, folder: str) -> list:
        path = self._path(folder)
        return sorted(self._files.listStatus(path), key=lambda f: f.getPath().getName()) if self._files.exists(path) else []

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def folders(self, folder: str) -> list[str]:
        """Paths of the folders directly in ``folder``, by name; none if it doesn't exist."""
        return [f.getPath().toString() for f in self._listed(folder) if f.isDirectory()]

    def parts(self, folder: str) -> list[str]:
        """Paths of the data files that Spark wrote directly into ``folder``."""
        return [f.getPath().toString() for f in self._listed(folder) if f.getPath().getName().startswith("part-")]

    def move(self, source: str, target: str) -> None:
        """Moves a file or folder to a path that doesn't exist yet."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(self._path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Moves a file to a path, in place of any file there."""
        hadoop = self._jvm.org.apache.hadoop.fs
        source_path, target_path = (self._files.makeQualified(self._path(p)) for p in (source, target))
        self._files.mkdirs(target_path.getParent())
        overwrite = self._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        hadoop.FileContext.getFileContext(target_path.toUri(), self._settings).rename(source_path, target_path, overwrite)

    def delete(self, path: str) -> None:
        """Deletes a file or a whole folder. Only for what the same job made."""
        self._files.delete(self._path(path), True)
