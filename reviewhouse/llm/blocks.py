"""Documents packed into blocks.

Where a task needs facts that the whole corpus gathered about its documents, they
are joined once for each block instead of once for each word, and the texts
travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reviewhouse.llm.words import pieces

BLOCK_BYTES = 16 << 20  # of documents in a block


def packed(docs: DataFrame, block_bytes: int = BLOCK_BYTES, level: int = 1) -> DataFrame:
    """``block`` and ``docs``: an Arrow stream of all columns of ``docs``, compressed, for each block.

    A higher ``level`` takes more time and less room.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n = [], 0, 0

        def row() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.record_batch([pa.array([(TaskContext.get().partitionId() << 32) + n]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "docs"])

        for batch in pieces(batches, "text"):
            held.append(batch)
            size += batch.nbytes
            if size >= block_bytes:
                yield row()
                held, size, n = [], 0, n + 1
        if held:
            yield row()

    return docs.mapInArrow(pack, "block long, docs binary")
