"""Helpers shared by the text operators: texts in Arrow batches, words, written cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from simledger.sources.tables import stored

#: Text bytes that a task handles at once.
PIECE_BYTES = 2 << 20
#: Rows in one Arrow batch.
BATCH_ROWS = 1000

#: Byte table: A-Z to lower case; digits, letters and bytes over 127 stay; the rest is a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about PIECE_BYTES of text each (or one longer text)."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // PIECE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def as_lists(column: pa.ListArray) -> list[list]:
    """Each row's numbers as a list, from one conversion of all of them; null counts as empty."""
    at, values = column.offsets.to_pylist(), column.values.to_numpy(zero_copy_only=False).tolist()
    return [values[a:b] for a, b in zip(at, at[1:])]


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on sends at most BATCH_ROWS rows to a task's Python at once.

    Texts are long: the default of 10,000 rows can fill a task's memory several times over.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return df


def map_texts(df: DataFrame, text: str, added: T.StructType,
              start: Callable[[], Callable[[list[bytes], pa.RecordBatch], list]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with columns computed from its texts, in Arrow batches inside tasks.

    ``start()`` runs once in each task and returns the function from a list of texts
    (and the rows they come from) to one list or array for each added column. An
    input column with the name of an added one is replaced.
    """
    names = {f.name.lower() for f in added} | {d.lower() for d in drop}
    kept = [f for f in df.schema if f.name.lower() not in names]
    keep = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        compute = start()
        for batch in batches:
            for piece in pieces(batch, text):
                new = compute(as_bytes(piece.column(text)), piece)
                arrays = [piece.column(k) for k in keep] + [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(new, types)]
                yield pa.RecordBatch.from_arrays(arrays, keep + [f.name for f in added])
        # Workers live on for other tasks; what this one no longer needs goes back to the system.
        pa.default_memory_pool().release_unused()

    return in_small_batches(df).mapInArrow(run, T.StructType(kept + list(added)))


def packed(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with all columns but the used ones in one struct, out of the way of added names."""
    rest = [c for c in df.columns if c not in used]
    return df.select(*used, F.struct(*(rest or [F.lit(True)])).alias("_rest"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns of a ``packed`` table, in their order."""
    rest = df.schema["_rest"].dataType.names
    return df.select(*(F.col("_rest")[c].alias(c) if c in rest else c for c in columns))


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    return stored(df, job)
