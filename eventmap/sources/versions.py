"""Partitioned Parquet folders that change from one complete version to the next.

New data is written to its final place, a hidden folder inside the one it belongs to.
Then one small file that lists the folders of the new version is created, and readers go by the
last of those files.  So a run that ends at any moment leaves the version before it,
nothing is moved or copied (which object stores would do file by file), and a rerun succeeds.
Folders of earlier versions stay for their owner to remove.

A folder that was written as plain Parquet is its own first version.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.session import glob_names, hadoop_fs

_COLUMN = ".version"  # hidden from readers of the plain folder
_END = "end of list"


def current_parts(spark: SparkSession, path: str) -> list[str]:
    """The top partition folders of the current version, relative to ``path``."""
    for name in reversed(glob_names(spark, f"{path}/_versions/*")):
        fs, file = hadoop_fs(spark, f"{path}/_versions/{name}")
        stream = fs.open(file)
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        stream.close()
        if lines[-1] == _END:  # else the run that wrote it ended there
            return lines[:-1]
    return [name for name in glob_names(spark, f"{path}/*=*") if not name.startswith(_COLUMN)]


def write_version(df: DataFrame, path: str, *columns: str, replaced: Iterable[str] | None = None, **options: object) -> None:
    """Write ``df``, partitioned by ``columns``, as the next version of a folder.

    ``df`` may read from the current one.  Given ``replaced``, only these top partition folders
    (as ``name=value``) make way for it, and all others stay.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = current_parts(spark, path)
    new = f"{_COLUMN}={uuid.uuid4().hex[:12]}"
    df.hint("rebalance", *columns).write.options(**options).partitionBy(*columns).parquet(f"{path}/{new}")
    gone = None if replaced is None else set(replaced)
    parts = [p for p in before if gone is not None and p.rpartition("/")[2] not in gone]
    parts += [f"{new}/{name}" for name in glob_names(spark, f"{path}/{new}/*=*")]
    last = max((int(name) for name in glob_names(spark, f"{path}/_versions/*")), default=0)
    fs, file = hadoop_fs(spark, f"{path}/_versions/{last + 1:010d}")
    stream = fs.create(file, False)  # an error if another run was first
    stream.write(bytearray("\n".join([*parts, _END]).encode()))
    stream.close()


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a folder, as one table."""
    path = path.rstrip("/")
    parts = current_parts(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if not parts:
        return reader.parquet(path) if schema is None else spark.createDataFrame([], schema)
    tables = []
    for moved in (False, True):  # partition columns differ by that of the version
        some = [f"{path}/{p}" for p in parts if p.startswith(_COLUMN) == moved]
        if some:
            found = reader.option("basePath", path).parquet(*some)
            tables.append(found.select(*[F.col(f"`{c}`") for c in found.columns if c != _COLUMN]))
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1], allowMissingColumns=True)
