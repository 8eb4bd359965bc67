"""SHA-256 of long sequences that never have to fit in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def run_digests(rows: DataFrame, keys: list[str], piece: str, separator: str) -> DataFrame:
    """``keys`` and the ``sha256`` (lower-case hex) of each run of rows with equal keys.

    Hashes the UTF-8 bytes of the pieces, joined by ``separator``. The rows of a
    key must stand together in one partition, in the order to hash them in.
    """
    schema = rows.select(keys).schema.add("sha256", "string")
    link = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*(batch.column(k).to_pylist() for k in [*keys, piece])):
                if state is None or key != current:
                    if state is not None:
                        done.append([*current, state.hexdigest()])
                    current, state = key, hashlib.sha256(value.encode())
                else:
                    state.update(link)
                    state.update(value.encode())
            if done:
                yield _batch(done, types)
        if state is not None:
            yield _batch([[*current, state.hexdigest()]], types)

    from pyspark.sql.pandas.types import to_arrow_schema

    types = to_arrow_schema(schema)
    return rows.select(*keys, piece).mapInArrow(digest, schema)


def _batch(rows: list[list], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
