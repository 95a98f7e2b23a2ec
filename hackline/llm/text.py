"""Words of whole texts, and a way to compute new columns from a text column.

All operators of this package that look into texts go through ``map_texts``.
A null text counts as empty. Kept columns pass through unchanged; when one has
the name of a computed column, the computed column takes its place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed to one call add up to about this many bytes, whatever the batch holds.
PIECE_BYTES = 8 << 20

#: ASCII letters and digits and every other character beyond ASCII form words.
WORD = r"[0-9A-Za-z\x80-\U0010ffff]+"
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else ord(" ")
    for b in range(256))


def words(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


def tokens(text: str) -> list[bytes]:
    """Runs between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def pieces(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text has a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def map_texts(docs: DataFrame, outputs: str, compute: Callable[[list[str]], Sequence],
              keep: Sequence[str] = ("doc_id",), text: str = "text",
              piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The ``keep`` columns of every row, then the columns computed from its text.

    ``outputs`` declares the computed columns (``"n bigint, ok boolean"``).
    ``compute`` takes a list of texts and returns one sequence per column.
    """
    new = StructType.fromDDL(outputs)
    taken = {f.name.lower() for f in new}
    kept = [c for c in keep if c.lower() not in taken]
    at = kept.index(text) if text in kept else len(kept)
    source = docs.select(*(F.col(f"`{c}`") for c in kept), *([F.col(f"`{text}`")] if at == len(kept) else []))
    schema = StructType([*source.schema[:len(kept)], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = to_arrow_schema(schema)
        types = shape.types[len(kept):]
        for batch in batches:
            for start, stop in pieces(batch.column(at), piece_bytes):
                part = batch.slice(start, stop - start)
                found = compute([t or "" for t in part.column(at).to_pylist()])
                made = [v.cast(t) if isinstance(v, pa.Array) else pa.array(v, t)
                        for v, t in zip(found, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], names=shape.names)

    return source.mapInArrow(run, schema)
