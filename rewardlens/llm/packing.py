"""Packing of documents into as few training sequences as possible.

Lengths are whole numbers up to the sequence length, so what there is to pack fits in a short table of
counts, however many documents there are. The plan is made on that table by linear grouping: large
pieces are sorted into groups of equal size and rounded up to the longest of their group, the fullest
combinations of these few sizes are chosen, the real pieces take their places, and small pieces fill what
is left by best fit. Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.chunks import encoder, slices
from rewardlens.llm.storage import stored

# Groups of large pieces; a piece is small up to this share of a sequence.
GROUPS = 256
SMALL_SHARE = 1 / 3


def fullest(room: int, sizes: list[int], counts: list[int]) -> list[int]:
    """Numbers of the groups whose sizes fill ``room`` best, using no group more often than it has pieces."""
    via = {0: ()}
    for group, size in enumerate(sizes):
        for _ in range(min(counts[group], room // size)):
            more = {used + size: (*groups, group) for used, groups in via.items() if used + size <= room and used + size not in via}
            if not more:
                break
            via |= more
            if room in via:
                return list(via[room])
    return list(via[max(via)])


def plan(counts: dict[int, int], room: int) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, the lengths in each) for ``counts`` pieces of each length, at most ``room`` in a sequence."""
    small = int(room * SMALL_SHARE)
    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > small]
    each = -(-sum(n for _, n in large) // GROUPS) if large else 1
    queues: list[deque[tuple[int, int]]] = []
    left = 0
    for length, n in large:
        while n:
            if not left:
                queues.append(deque())
                left = each
            take = min(n, left)
            queues[-1].append((length, take))
            n, left = n - take, left - take
    sizes, stock = [queue[0][0] for queue in queues], [sum(n for _, n in queue) for queue in queues]

    runs: list[tuple[int, list[int]]] = []
    while any(stock):
        first = next(group for group, n in enumerate(stock) if n)
        stock[first] -= 1
        groups = [first, *fullest(room - sizes[first], sizes, stock)]
        stock[first] += 1
        times = min(stock[group] // groups.count(group) for group in groups)
        for group in groups:
            stock[group] -= times
        while times:  # the real lengths take the places of the rounded ones
            heads = [queues[group][0] for group in set(groups)]
            same = min([times, *(n // groups.count(group) for group, (_, n) in zip(set(groups), heads, strict=True))])
            lengths = []
            for group in groups:
                length, n = queues[group].popleft()
                lengths.append(length)
                if n > max(same, 1):
                    queues[group].appendleft((length, n - max(same, 1)))
            runs.append((max(same, 1), lengths))
            times -= max(same, 1)

    space: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for n, lengths in runs:
        space[room - sum(lengths)].append((n, lengths))
    rooms = sorted(space)
    for length in sorted((length for length in counts if length <= small), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            free = rooms[at] if at < len(rooms) else room
            times, lengths = space[free].pop() if at < len(rooms) else (-(-n // (room // length)), [])
            if at < len(rooms) and not space[free]:
                del rooms[at]
            fit = min(free // length, n)
            use = min(times, n // fit)
            for amount, more in ((times - use, 0), (use, fit)):
                if amount:
                    rest = free - more * length
                    if not space[rest]:
                        insort(rooms, rest)
                    space[rest].append((amount, lengths + [length] * more))
            n -= use * fit
    return [run for some in space.values() for run in some]


def places(sequences: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length: rows (rank of the first piece, sequence of that piece, offset); later ranks go to later sequences."""
    used: dict[int, int] = defaultdict(int)
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    sequence = 0
    for n, lengths in sequences:
        offset = 0
        for length in lengths:
            rows[length].append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return {length: np.array(some, np.int64) for length, some in rows.items()}


def pieces(docs: DataFrame, tokenizer: str, end_token: int, room: int) -> DataFrame:
    """Documents as token pieces of at most ``room``: only longer documents are cut, and then the first piece is the short one.

    Beside doc_id, piece, start, length and ids_crc32, a piece has the number of its task and its rank among
    that task's pieces of the same length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = [0] * (room + 1), TaskContext.get().partitionId()
        for doc_ids, texts in slices(batches):
            rows = []
            for doc_id, tokens in zip(doc_ids.to_pylist(), encoder(tokenizer).ids(texts), strict=True):
                ids = np.append(tokens, np.uint32(end_token))
                ends = range((len(ids) - 1) % room + 1, len(ids) + 1, room)
                for piece, end in enumerate(ends):
                    start = max(0, end - room) if piece else 0
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end_token: int, room: int = 1024) -> DataFrame:
    """Place all documents, each ended by ``end_token``, in as few sequences of at most ``room`` tokens as the plan finds.

    Returns for each piece: doc_id, piece, start (its document's tokens before it), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), sequence_id and offset. Pieces fill a sequence without
    gaps from 0. An empty or NULL text is the end token alone; repeated rows are packed each for themselves.
    """
    cut = stored(pieces(docs, tokenizer, end_token, room), "pieces")
    by_task = cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    by_task = stored(by_task, "piece-counts")
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    where = places(plan(counts, room))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for one in np.unique(length).tolist():
                at = np.flatnonzero(length == one)
                runs = where[one][np.searchsorted(where[one][:, 0], rank[at], "right") - 1]
                sequence[at], offset[at] = runs[:, 1] + rank[at] - runs[:, 0], runs[:, 2]
            out = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(before, ["task", "length"]).withColumn("rank", F.col("nth") + F.col("before"))
    return ranked.mapInArrow(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
