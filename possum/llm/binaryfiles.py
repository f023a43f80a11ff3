"""Writing binary files of any layout through Spark, on any store Spark can write to."""

from __future__ import annotations

import gzip

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An empty gzip member, which a gzip reader skips.
END_MARK = gzip.compress(b"", mtime=0)


def write_files(df: DataFrame, content: str, path: str) -> None:
    """One file per row of ``df`` in the new folder ``path``: the binary column ``content``, then ``END_MARK``.

    The text writer copies a row's bytes as they are and ends them with its line separator. Spark
    commits the files of finished tasks only, so a lost executor leaves no partial file.
    """
    (df.select(F.col(content).cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", END_MARK.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))
