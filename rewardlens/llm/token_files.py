"""Token-id files: documents in id order, as ids ranked by frequency in a byte-aligned code.

A file is a row of blocks. A block has four unsigned 64-bit counts (documents, tokens, distinct tokens,
data bytes), then the token ids from the most to the least frequent, the document ids, a byte for each
document that is 1 if its id is known, the tokens of each document, the control bytes, and the data.
Tokens are written as their place in the block's frequency order, in one to four bytes; two bits of a
control byte tell how many. So the commonest 256 tokens take a byte each, and numpy decodes a block with
one table lookup for each control byte.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.chunks import encoder, slices
from rewardlens.llm.storage import create, reopen, run_folder, stored

# For each control byte: which bytes of four 32-bit numbers are written.
WRITTEN = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = (fours << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    written = WRITTEN[control].reshape(-1, 4)[: len(numbers)]
    return control.tobytes(), numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[written].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`pack_numbers` wrote."""
    written = WRITTEN[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[written] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def write_block(file: BinaryIO, doc_ids: list[int | None], docs: list[np.ndarray]) -> None:
    """Append documents, given as arrays of token ids."""
    tokens = np.concatenate(docs)
    counts = np.bincount(tokens)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack_numbers(rank[tokens])
    file.write(np.array([len(docs), len(tokens), len(ranked), len(data)], "<u8").tobytes())
    file.write(ranked.astype("<u4").tobytes())
    file.write(np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes())
    file.write(np.array([doc_id is not None for doc_id in doc_ids], np.uint8).tobytes())
    file.write(np.array([len(doc) for doc in docs], "<u4").tobytes())
    file.write(control)
    file.write(data)


def read_blocks(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file with their token ids."""
    while head := file.read(32):
        docs, tokens, distinct, size = np.frombuffer(head, "<u8").tolist()
        ranked = np.frombuffer(file.read(4 * distinct), "<u4")
        doc_ids = np.frombuffer(file.read(8 * docs), "<i8").tolist()
        known = file.read(docs)
        ends = np.cumsum(np.frombuffer(file.read(4 * docs), "<u4"), dtype=np.int64)[:-1]
        control = file.read(-(-tokens // 4))
        ids = ranked[unpack_numbers(control, file.read(size), tokens)]
        for doc_id, here, part in zip(doc_ids, known, np.split(ids, ends), strict=True):
            yield doc_id if here else None, part


def write_token_files(docs: DataFrame, tokenizer: str, end_token: int, folder: str | None = None) -> DataFrame:
    """Encode whole texts, end each with ``end_token`` and write them in ascending order of doc_id.

    Returns a row for each file: part (its place in the order), path, documents and tokens. ``folder`` is a
    new or shared folder; files get names of their own, so those of a task that was lost are never read.
    A NULL id comes first; rows that repeat an id stay next to each other, in any order.
    """
    folder = folder or run_folder(docs.sparkSession, "token-files")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, documents, tokens = f"{folder}/{uuid.uuid4().hex}.tokens", None, 0, 0
        for doc_ids, texts in slices(batches):
            encoded = [np.append(ids, np.uint32(end_token)) for ids in encoder(tokenizer).ids(texts)]
            file = file or create(path)
            write_block(file, doc_ids.to_pylist(), encoded)
            documents, tokens = documents + len(encoded), tokens + sum(map(len, encoded))
        if file:
            file.close()
            row = {"part": TaskContext.get().partitionId(), "path": path, "documents": documents, "tokens": tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(written, "part long, path string, documents long, tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in token files: doc_id, start (tokens of all documents before it), n_tokens and ids_crc32.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit integers. ``files`` is what
    :func:`write_token_files` returned; every file is a task of its own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                with reopen(row["path"]) as file:
                    for doc_id, ids in read_blocks(file):
                        rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())})
                        start += len(ids)
                yield pa.RecordBatch.from_pylist(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
