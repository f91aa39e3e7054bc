"""Semicolon-delimited text with a header, written and read so that values round-trip.

Options chosen for an exact round trip:

* fields holding the separator, a quote or a line break are quoted, and quotes are
  escaped by doubling them (``escape='"'``), as spreadsheet tools expect;
* leading and trailing white space is kept on both sides;
* timestamps carry microseconds and an explicit UTC offset;
* NaN is written as ``NaN`` and read back as NaN; NULL is an empty field;
* reading uses ``multiLine`` so quoted line breaks stay inside their field.

Only an empty string does not survive: it reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "encoding": "UTF-8",
}


# A file with quoted line breaks is read by one task from start to end, so files must stay small.
FILE_ROWS = 250_000


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a folder of delimited files of at most ``file_rows`` rows, each starting with a header line."""
    df.write.mode(mode).options(**OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_delimited` with an explicit schema."""
    return (spark.read.schema(schema).options(**OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
