"""Packing documents into fixed-length training sequences.

Sum-of-squares packing keeps a count of open sequences for every residual gap.
A piece goes where the sum of the squared counts becomes smallest afterwards,
which keeps gaps of all sizes in stock, so that later pieces find an exact fit.

Pieces are packed in parallel blocks of bounded size. Sequences that a block
leaves open are emptied, and their pieces are dealt to new blocks in the next
level, until one block holds them all. Where many pieces fit no other, as those
longer than half a sequence, another level closes few sequences; then the open
ones are final as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.support import stored, text_or_empty
from cadence.llm.vocabulary import load_vocabulary, text_slices

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one task packs.
BLOCK_PIECES = 50_000
#: A level that leaves a greater share of its pieces in open sequences is the last.
MOST_LEFT_OPEN = 0.8


def _cut_texts(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id").to_pylist()
            rows = []
            for a, b in text_slices(texts):
                ids, starts = vocabulary.encode(texts.slice(a, b - a))
                data, places = ids.astype("<u4").tobytes(), (starts * 4).tolist()
                for i in range(b - a):
                    whole = data[places[i] : places[i + 1]] + end
                    for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                        part = whole[at : at + 4 * capacity]
                        rows.append((doc_ids[a + i], piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(_cut_texts(tokenizer, capacity, end_id), PIECES_SCHEMA)


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order.

    ``open_at[g]`` holds the sequences with gap ``g``. Moving one from gap ``g``
    to ``g - length`` changes the sum of squares by
    ``2 * (count[g - length] - count[g] + 1)``; a full or new sequence counts as
    zero. Of equal changes the smallest gap wins.
    """
    counts = np.zeros(capacity + 1, "int64")
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
    made = 0
    for i, length in enumerate(lengths.tolist()):
        after = counts[: capacity + 1 - length]
        change = 2 * (after - counts[length:] + 1)
        change[0] -= 1
        change[-1] -= 1
        change[counts[length:] == 0] = np.iinfo("int64").max
        change[-1] = 2 * after[-1] + 1 if length < capacity else 0
        gap = length + int(change.argmin())
        if gap == capacity:
            chosen, made = made, made + 1
        else:
            chosen = open_at[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > length:
            open_at[gap - length].append(chosen)
            counts[gap - length] += 1
    return sequence, offset


def _pack_block(capacity: int, level: int):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "row_id"], ignore_index=True)
        sequence, offset = sum_of_squares_packing(rows["length"].to_numpy(), capacity)
        filled = np.bincount(sequence, rows["length"])[sequence]
        # Level, block and number make the id of a sequence unique.
        number = (np.int64(level) << 52) | (np.int64(key[0]) << 26) | sequence
        return rows.assign(sequence_id=number, offset=offset, closed=filled == capacity)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows with a ``length`` up to ``capacity``."""
    numbered = stored(pieces.withColumn("row_id", F.monotonically_increasing_id()), "pack-pieces")
    full = numbered.where(F.col("length") == capacity).select(
        "row_id", (-F.col("row_id") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = numbered.where(F.col("length") < capacity)
    open_rows, n_open = rest.select("row_id", "length", F.xxhash64("row_id").alias("draw")), rest.count()
    placed, level = [full], 0
    while True:
        blocks = max(1, -(-n_open // BLOCK_PIECES))
        open_rows = open_rows.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(blocks).cast("long")))
        schema = f"{_ddl(open_rows)}, sequence_id long, offset long, closed boolean"
        packed = stored(open_rows.groupBy("block").applyInPandas(_pack_block(capacity, level), schema), "pack-level")
        before, n_open = n_open, packed.where(~F.col("closed")).count() if blocks > 1 else 0
        last = n_open == 0 or n_open > MOST_LEFT_OPEN * before
        placed.append((packed if last else packed.where("closed")).select("row_id", "sequence_id", "offset"))
        if last:
            break
        open_rows, level = packed.where(~F.col("closed")).select("row_id", "length", "draw"), level + 1
    places = placed[0]
    for more in placed[1:]:
        places = places.unionByName(more)
    return numbered.join(places, "row_id").drop("row_id")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Documents longer than a sequence are cut; nothing
    is dropped. Null ids stay null, repeated rows are packed once each, other
    columns are ignored, and an empty table gives an empty result.
    """
    return pack_pieces(cut_documents(documents, tokenizer, capacity), capacity)
