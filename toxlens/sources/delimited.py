"""Delimited text sources and sinks that round-trip awkward text.

Text fields may hold newlines, CRLF, separators, quotes, edge spaces and a
trailing backslash, so fields are quoted with '"' and quotes are doubled
(the escape character is the quote itself, never a backslash), white space
is never trimmed, and records may span lines. A null is an empty unquoted
field and an empty string a quoted "" field: the reader maps quoted empties
to a marker first and then back to '', so the two stay distinct. List
columns travel as JSON arrays.

One large file is read by many tasks (see ``csv_records``). Each read scans
the text several times, so tables in steady use belong in parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.sources.csv_records import csv_records

_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"
CORRUPT_COLUMN = "_corrupt_record"


def _options(sep: str) -> dict[str, str]:
    return {"header": "true", "sep": sep, "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", overwrite: bool = False) -> None:
    """Write with a header; arrays and structs become JSON text. Fails if the
    path exists unless ``overwrite``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(*cols).write.mode("overwrite" if overwrite else "errorifexists")
     .options(**_options(sep)).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   count_malformed: bool = False, quarantine: str | None = None):
    """Read files written by ``write_delimited`` (or any CSV quoted the same
    way) with a declared schema; JSON columns are restored to their types.

    With ``count_malformed`` returns (rows, malformed count): malformed
    records are kept aside in a corrupt-record column and counted, not
    silently dropped. They are also stored as text under ``quarantine`` if it
    is given.
    """
    file_fields = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            file_fields.append(T.StructField(f.name, T.StringType()))
        else:
            file_fields.append(f)
    file_schema = T.StructType(file_fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    options = _options(sep) | {"header": "false", "multiLine": "true", "emptyValue": _EMPTY_MARK, "mode": "PERMISSIVE",
                               "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    raw = csv_records(spark, path).select(F.from_csv("record", file_schema.toDDL(), options).alias("r")).select("r.*")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.from_json(c, f.dataType)
        cols.append(c.alias(f.name))
    if not count_malformed:
        return raw.select(*cols)
    bad = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    if quarantine:
        bad.write.text(quarantine, lineSep="\n\n")
        bad = spark.read.text(quarantine, lineSep="\n\n")
    return raw.where(F.col(CORRUPT_COLUMN).isNull()).select(*cols), bad.count()
