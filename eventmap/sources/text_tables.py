"""Tables as delimited text with a header line, without loss.

Backslashes, tabs, line ends and null characters inside a value are written as
``\\\\``, ``\\t``, ``\\n``, ``\\r`` and ``\\0``, null as ``\\N``, and empty text as ``""``.  A value of
nothing but spaces gets a backslash before it, since readers skip blank lines.
Values with quotes are quoted, with each quote doubled.  So every row is one line, files can be
split for reading, and tools that load delimited text with these common escapes read them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.session import glob_names

_ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\0": "0"}
_FORMAT = {"header": True, "quote": '"', "escape": '"', "emptyValue": '""', "lineSep": "\n",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_READ = {**_FORMAT, "emptyValue": "", "nullValue": "\\N", "maxCharsPerColumn": -1, "maxColumns": 1_000_000}


def escaped(value: Column) -> Column:
    """Text without line ends or tabs that :func:`unescaped` turns back; null as ``\\N``."""
    text = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for character, letter in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    text = F.when(text.rlike(r"^[\x01-\x20]+$"), F.concat(F.lit("\\"), text)).otherwise(text)
    return F.coalesce(text, F.lit("\\N"))


def unescaped(text: Column) -> Column:
    """The value that :func:`escaped` was given, null if that was read as null."""
    def plain(part: Column) -> Column:
        for character, letter in _ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return F.replace(part, F.lit("\\"), F.lit(""))

    # Between double backslashes, each backslash starts one of the other escapes.
    parts = F.transform(F.split(text, r"\\\\", -1), plain)
    return F.array_join(parts, "\\")


def write_text_table(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Replace the folder ``path`` by text files of the rows, each with a header line.

    Columns must be of simple types (no structs, arrays or binary data).
    """
    nested = [f.name for f in df.schema if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType))]
    if nested:
        raise ValueError(f"text can't hold the columns {', '.join(nested)}")
    text = df.select(*[escaped(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])
    text.write.mode("overwrite").options(sep=sep, **_FORMAT).csv(path)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t") -> DataFrame:
    """Read such files back by their header names, as the columns and types of ``schema``.

    The files may hold further columns, in any order.  A value that doesn't fit its
    type is an error.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if not glob_names(spark, f"{path.rstrip('/')}/*.csv"):
        return spark.createDataFrame([], schema)
    text = spark.read.options(sep=sep, **_READ).csv(path)
    return text.select(*[unescaped(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema])
