"""A count-min sketch of 64-bit keys, kept as one bit: seen at least twice or not.

Tasks sketch their own keys and the partial sketches are merged by blocks of cells,
so no task holds more than one block of counts.  The result is a bitmap per row of
the sketch whose size is chosen beforehand, whatever the number of keys.  It may
take a key seen once for a repeated one, never the reverse.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainmill.llm.components import stored_once

#: Cells of one block; the position inside it fits two bytes.
BLOCK = 1 << 16
DEPTH = 2
_PARTS = pa.schema([("row", pa.int32()), ("block", pa.int32()), ("cells", pa.binary())])
_BITS = pa.schema([("row", pa.int32()), ("block", pa.int32()), ("bits", pa.binary())])


def cells_for(keys: int, per_key: int = 4, largest: int = 1 << 31) -> int:
    """Cells of a row for an expected number of keys: at least ``per_key`` for each, up
    to ``largest`` (a bitmap of 256 MB).  With fewer cells more keys merely look repeated."""
    return min(max(BLOCK, 1 << (per_key * max(keys, 1) - 1).bit_length()), largest)


def _cells(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    """A key's cell: another stretch of its bits for each row."""
    turned = keys if row == 0 else (keys << np.uint64(31)) | (keys >> np.uint64(33))
    return (turned >> np.uint64(64 - (cells.bit_length() - 1))).astype(np.uint32)


def partial_sketch(keys: Iterable[np.ndarray], cells: int,
                   depth: int = DEPTH) -> Iterator[pa.RecordBatch]:
    """Sketch one task's keys in ``depth`` rows (one or two).  A cell hit more than once
    is listed twice."""
    held: list[np.ndarray] = []
    size = 0
    for part in keys:
        held.append(part)
        size += len(part)
        if size >= 1 << 22:
            yield from _packed(np.concatenate(held), cells, depth)
            held, size = [], 0
    if size:
        yield from _packed(np.concatenate(held), cells, depth)


def _packed(keys: np.ndarray, cells: int, depth: int) -> Iterator[pa.RecordBatch]:
    for row in range(depth):
        hit = np.sort(_cells(keys, row, cells))
        # Keep a cell's first two hits.
        hit = np.concatenate([hit[:2], hit[2:][hit[2:] != hit[:-2]]])
        blocks = hit >> np.uint32(16)
        starts = np.flatnonzero(np.diff(blocks, prepend=np.uint32(0xFFFFFFFF)))
        inside = (hit & np.uint32(BLOCK - 1)).astype(np.uint16)
        # High and low bytes apart: the sorted high ones compress to almost nothing.
        packed = [p.astype("<u2").view(np.uint8).reshape(-1, 2).T[::-1].tobytes()
                  for p in np.split(inside, starts[1:])]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(starts), row, np.int32)),
            pa.array(blocks[starts].astype(np.int32)), pa.array(packed, pa.binary())], schema=_PARTS)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one block's hits, a bounded number of them at a time."""
    counts, held, size = np.zeros(BLOCK, np.uint8), [], 0

    def count() -> None:
        hits = np.bincount(np.concatenate(held), minlength=BLOCK)
        np.minimum(counts + np.minimum(hits, 2).astype(np.uint8), 2, out=counts)

    for batch in batches:
        for cells in batch.column(2):
            high, low = np.frombuffer(cells.as_py(), np.uint8).reshape(2, -1)
            held.append(high.astype(np.uint16) << 8 | low)
            size += len(high)
            if size >= 16 * BLOCK:
                count()
                held, size = [], 0
    if held:
        count()
    yield pa.RecordBatch.from_arrays([
        batch.column(0)[:1], batch.column(1)[:1],
        pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())], schema=_BITS)


class RepeatSketch:
    """Tells which keys may have been seen at least twice."""

    def __init__(self, cells: int, depth: int = DEPTH):
        self.cells = cells
        self.bits = np.zeros((depth, cells // 8), np.uint8)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """True for every key seen twice, and for a few others."""
        maybe = np.ones(len(keys), bool)
        for row in range(len(self.bits)):
            cell = _cells(keys, row, self.cells)
            maybe &= (self.bits[row][cell >> np.uint32(3)]
                      >> (cell & np.uint32(7)).astype(np.uint8)) & 1 == 1
        return maybe


def merge_sketches(parts: DataFrame, cells: int, depth: int = DEPTH) -> RepeatSketch:
    """Merge partial sketches (row, block, cells) block by block.  The driver holds
    the bitmap alone, ``cells`` / 8 bytes a row: the merged blocks are written to the
    shared folder first and read from there a few at a time."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge(batches)

    sketch = RepeatSketch(cells, depth)
    merged = stored_once(parts.groupBy("row", "block").applyInArrow(
        merge, "row int, block int, bits binary"), "sketch")
    for row, block, bits in merged.toLocalIterator():
        at = block * (BLOCK // 8)
        sketch.bits[row, at:at + BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return sketch
