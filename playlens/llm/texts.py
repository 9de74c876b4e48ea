"""Helpers that the corpus operators share: words, row identity, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.session import scratch_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows turned into Python values at once, so that long texts do not pile up.
ROWS_AT_ONCE = 512


def words_of(text: str) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` cuts at ASCII white space only."""
    return text.encode().split()


def identity(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Names a document by its id and content.

    Ids may repeat or be NULL. As a struct the pair can be grouped and joined
    on, NULL ids included.
    """
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("content"))


def packed(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, beside its identity ``row``.

    Packed, a table's own columns cannot clash with those of a join.
    """
    return docs.select(identity().alias("row"), F.struct("*").alias("doc"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def map_rows(rows: DataFrame, convert: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Pass the values of each row to ``convert``, which yields output rows."""
    out = StructType.fromDDL(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(out)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                values = zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))
                made = [row for value in values for row in convert(*value)]
                if made:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, field.type) for column, field in zip(zip(*made), target)],
                        schema=target)

    return rows.mapInArrow(run, out)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to shared storage and read them back.

    This cuts the lineage: later steps neither repeat the work nor depend on
    the executors that did it.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
