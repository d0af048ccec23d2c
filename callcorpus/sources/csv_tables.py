"""CSV tables that read back exactly as written.

Writing quotes every field that needs it, doubles embedded quotes, keeps leading and
trailing spaces, and writes '' as a quoted empty field while null stays an empty field.
Reading uses the same conventions and the given schema; multi-line values are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, StructType

# Never produced by the writer, so an unquoted empty field is the only null.
_NO_NULL_TOKEN = "\u0000"

WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "emptyValue": '""', "encoding": "UTF-8"}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": _NO_NULL_TOKEN, "mode": "FAILFAST", "encoding": "UTF-8"}


def _python_booleans(df: DataFrame) -> DataFrame:
    """Booleans as the words True and False."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, headers: list[str] | None = None, python_booleans: bool = False,
              mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with one header row per part file."""
    out = _python_booleans(df) if python_booleans else df
    if headers:
        out = out.toDF(*headers)
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, headers: list[str] | None = None) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with an explicit schema."""
    if headers:
        file_schema = StructType([f.__class__(h, f.dataType, f.nullable) for h, f in zip(headers, schema.fields)])
    else:
        file_schema = schema
    df = spark.read.options(**READ_OPTIONS).schema(file_schema).csv(path)
    return df.toDF(*schema.fieldNames())
