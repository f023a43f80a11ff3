"""Small file-system helpers over Hadoop's FileSystem API (works for HDFS, S3A, local files)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def touch(self, p: str, text: str = "") -> None:
        """Create (or replace) a small marker file."""
        out = self._fs(p).create(self._path(p), True)
        out.write(bytearray(text.encode()))
        out.close()

    def write_whole(self, p: str, text: str) -> None:
        """Write a small text file that readers find whole or not at all."""
        self.touch(p + ".part", text)
        if not self._fs(p).rename(self._path(p + ".part"), self._path(p)):
            raise OSError(f"could not write {p}")

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))
