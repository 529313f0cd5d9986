"""Reading text tables and running Arrow functions over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tezgah.sources.tables import table_path

#: Bytes of text that an Arrow function sees at a time; a longer text comes alone.
SLICE_BYTES = 2 << 20


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """``<folder>/<name>.parquet``, with the named columns only if any are named."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES):
    """Cut record batches into slices of at most that many bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def with_text_results(
    df: DataFrame,
    results: T.StructType,
    prepare: Callable[[], Callable[..., list]],
    column: str = "text",
    drop_text: bool = False,
    using: tuple[str, ...] = (),
) -> DataFrame:
    """Add columns computed from whole texts, in Arrow batches and without a shuffle.

    ``prepare`` runs once a task and returns the function that maps a list of texts (null
    becomes the empty text) to one list or Arrow array for each field of ``results``.
    Result columns replace columns of df that have their names.  Columns named in ``using``
    are handed to the function too, each as a list, and are dropped.
    """
    base = df.drop(*[f.name for f in results if f.name != column])
    kept = [f for f in base.schema if not (drop_text and f.name == column) and f.name not in using]
    schema = T.StructType(kept + list(results))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in by_bytes(batches, column):
            found = compute([t or "" for t in part[column].to_pylist()], *[part[c].to_pylist() for c in using])
            yield pa.RecordBatch.from_arrays(
                [part[f.name] for f in kept]
                + [x if isinstance(x, pa.Array) else pa.array(x, type_of(f.dataType)) for f, x in zip(results, found)],
                names=[f.name for f in schema],
            )

    return base.mapInArrow(run, schema)


def type_of(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the few Spark types that results use."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(type_of(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, type_of(f.dataType)) for f in kind])
    return {
        "string": pa.string(), "long": pa.int64(), "integer": pa.int32(),
        "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
    }[kind.typeName()]
