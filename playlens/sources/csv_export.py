"""Quoted CSV extracts for dashboards.

Every value is quoted with inner quotes doubled, NULL is an empty unquoted
field (so it differs from an empty string), text is UTF-8, and the file starts
with a header. Spark's CSV writer cannot tell NULL from '' when quoting all
values, so each line is composed with native string functions and written as
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def header_line(columns) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write ``df`` as a quoted CSV extract, replacing the previous one.

    Rows are written in the order of ``df``, and every part file starts with
    the header. An extract without rows is one file with the header alone.
    """
    header = header_line(df.columns)
    line = F.concat_ws(",", *[_quoted(F.col(f"`{c}`")) for c in df.columns])
    # The low 33 bits count the rows within a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = spark.createDataFrame([(header,)], "value string")
    lines.write.mode("overwrite").option("encoding", "UTF-8").text(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an extract back: line breaks and quotes as they were, an empty unquoted field as NULL."""
    return spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"', nullValue="\x00",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
