"""CSV files that keep values as they are.

Spark's CSV writer trims padding and escapes quotes with a backslash by default;
these helpers write RFC 4180 style files instead: UTF-8, a header, CRLF line ends,
fields quoted where needed with quotes doubled inside, padding and tabs kept.
An empty string and a null are both written as an empty field and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header-first, CRLF-terminated UTF-8 CSV files under ``path``."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("lineSep", "\r\n")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV files with a header (RFC 4180) into the columns of ``schema``, matched by name.

    The columns may stand in any order; columns that ``schema`` lacks are left out, and one
    that the files lack is an error. Malformed rows fail the read instead of being dropped.
    """
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST").option("nullValue", "")
    types = {f.name: f.dataType for f in schema}
    stored = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in reader.csv(path).columns])
    return reader.schema(stored).csv(path).select(*[f"`{f.name}`" for f in schema])
