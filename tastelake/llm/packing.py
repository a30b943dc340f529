"""Packing of tokenized documents into training sequences of one length.

Each task fills windows from its own documents, in batches of a few dozen windows, so no
document moves. Documents are cut only where they are longer than a window or where a
window would overflow:

1. Whole windows are cut from documents longer than one window.
2. The rest of the batch is spread over the least possible number of windows by
   Karmarkar-Karp differencing: every document starts as a partition of its own, and the
   two partitions with the largest imbalance are merged, the fullest window of one with
   the emptiest of the other, until one near-equal partition is left.
3. What exceeds a window's capacity is cut off and fills the gaps of other windows. If a
   gap is missing, the number of windows rises by one.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm import textbytes as tb
from tastelake.llm.units import word_encoder

SEQUENCE_TOKENS = 4096
#: Windows that a task fills together; only the last window of a task is padded.
BATCH_WINDOWS = 48
END_ID = 2

Piece = tuple[int, int, int]  # document, start, length


def spread(pieces: list[Piece], windows: int) -> list[list[Piece]]:
    """Pieces over a number of windows with near-equal sums, by multiway differencing."""
    if windows == 1 or not pieces:
        return [list(pieces), *([] for _ in range(windows - 1))]
    heap = [(-p[2], i, np.array([p[2]] + [0] * (windows - 1)), [[p]]) for i, p in enumerate(pieces)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, a_sums, a = heapq.heappop(heap)
        _, _, b_sums, b = heapq.heappop(heap)
        # Sums are in falling order: a's fullest window gets b's emptiest, and so on.
        sums = a_sums + b_sums[::-1]
        groups: list[list[Piece]] = a + [[] for _ in range(windows - len(a))]
        for i, group in enumerate(b):
            groups[windows - 1 - i] = groups[windows - 1 - i] + group
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        groups = [groups[i] for i in order]
        while groups and not groups[-1]:
            groups.pop()
        heapq.heappush(heap, (int(sums[-1] - sums[0]), made, sums - sums[-1], groups))
        made += 1
    groups = heap[0][3]
    return groups + [[] for _ in range(windows - len(groups))]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Windows of (document, start, length) pieces that hold every token of documents of
    the given lengths once, each window at most ``capacity`` tokens."""
    full: list[list[Piece]] = []
    rest: list[Piece] = []
    for doc, length in enumerate(lengths):
        cut = length - length % capacity
        full += [[(doc, start, capacity)] for start in range(0, cut, capacity)]
        if length > cut:
            rest.append((doc, cut, length - cut))
    total = sum(p[2] for p in rest)
    if not total:
        return full
    windows = spread(rest, -(-total // capacity))
    spare: list[Piece] = []
    for window in windows:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            # Cut the longest piece, so that no document ends in crumbs.
            i = max(range(len(window)), key=lambda i: window[i][2])
            doc, start, length = window[i]
            take = min(over, length)
            window[i:i + 1] = [(doc, start, length - take)] if length > take else []
            spare.append((doc, start + length - take, take))
            over -= take
    gaps = [capacity - sum(p[2] for p in window) for window in windows]
    for doc, start, length in sorted(spare, key=lambda p: -p[2]):
        while length:
            if not any(gaps):
                windows.append([])
                gaps.append(capacity)
            i = max(range(len(gaps)), key=gaps.__getitem__)
            take = min(length, gaps[i])
            windows[i].append((doc, start, take))
            gaps[i] -= take
            start, length = start + take, length - take
    return full + [w for w in windows if w]


_ROW = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                  ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int64()))])


def _packer(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path)
        sequence = TaskContext.get().partitionId() << 40
        size = BATCH_WINDOWS * capacity
        waiting: list[tuple[object, np.ndarray, int, int]] = []  # id, ids, and start and end of what is still to pack
        tokens = 0

        def packed(parts: list[tuple[object, np.ndarray, int, int]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in pack([end - start for _, _, start, end in parts], capacity):
                offset = 0
                for part, start, length in window:
                    doc, ids, first, _ = parts[part]
                    piece = ids[first + start:first + start + length]
                    rows.append((doc, first + start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(ids),
                                 sequence, offset, *([piece] if with_ids else [])))
                    offset += length
                sequence += 1
            columns = list(zip(*rows))
            types = [id_type, *[f.type for f in _ROW]]
            names = ["id", *_ROW.names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[:len(columns)])

        for batch in batches:
            id_type = batch.column(0).type
            at = 0
            for texts in tb.groups(batch.column(1)):
                ids, ends = encode([t or "" for t in texts.to_pylist()])
                for i in range(len(texts)):
                    own = np.append(ids[ends[i]:ends[i + 1]], np.uint32(END_ID))
                    waiting.append((batch.column(0)[at + i].as_py(), own, 0, len(own)))
                    tokens += len(own)
                    while tokens >= size:
                        # The last document is cut where the batch is full, so no window is padded.
                        doc, own, start, end = waiting.pop()
                        tokens -= size
                        yield packed([*waiting, (doc, own, start, end - tokens)])
                        waiting = [(doc, own, end - tokens, end)] if tokens else []
                at += len(texts)
        if waiting:
            yield packed(waiting)
    return run


def pack_documents(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence: ``id_col``, start and length in
    the document's ids, ids_crc32 of the piece, doc_tokens, sequence_id, and the piece's
    offset in the sequence; with ``with_ids`` also its ids.

    A document's ids are those of its text and an end id; a null or empty text has the end
    id alone. Sequences hold at most ``capacity`` tokens. Rows with a null id or that
    repeat an id are packed as documents of their own; other columns are ignored. An empty
    input gives no rows."""
    kind = df.schema[id_col].dataType.simpleString()
    schema = ("id " + kind + ", start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
              + ", ids array<bigint>" * with_ids)
    rows = df.select(F.col(id_col), F.col(text_col)).mapInArrow(_packer(tokenizer_file, capacity, with_ids), schema)
    return rows.withColumnRenamed("id", id_col)
