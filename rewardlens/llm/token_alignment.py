"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

A text's tokens are cut into groups where tokens of both tokenizers end at the same byte. Most groups are a single
token on either side with the same bytes, and a table made once tells which ids have the same bytes. These are
counted in vectors as long as the vocabulary; only the other groups are shuffled as pairs of ids. Each chunk of
texts then gets back the counts of its own pairs.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rewardlens.llm.chunks import Encoder, byte_letters, ragged, slices
from rewardlens.llm.storage import stored

# Texts whose pairs are counted together, and aligned pieces that a worker keeps from chunk to chunk.
CHUNK_BYTES, KEPT_PIECES = 4 << 20, 150_000
COUNTS = "array<struct<id:bigint,n:bigint>>"


class Aligner(Encoder):
    """Aligns the byte-level tokenizer file at ``path`` with the SentencePiece model at ``other``.

    A text's pieces are aligned each for itself, as neither tokenizer joins what a single space parts.
    """

    def __init__(self, path: str, other: str):
        super().__init__(path)
        self.is_special = re.compile(r"(?!)")  # special tokens in a text are plain text
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = Tokenizer.from_file(path).get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(map(value.__getitem__, token))
        self.other = SentencePieceProcessor(model_file=other)
        names = self.other.id_to_piece(list(range(self.other.get_piece_size())))
        single = [self.other.is_byte(number) for number in range(len(names))]
        self.other_bytes = [bytes([int(name[1:-1], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in zip(names, single, strict=True)]
        # Bytes that are a piece of their own and a single byte's token count as the piece.
        by_bytes = {raw: number for number, raw in sorted(enumerate(self.other_bytes), key=lambda one: single[one[0]], reverse=True)}
        self.same = np.array([by_bytes.get(raw, -1) if raw else -1 for raw in self.bytes], np.int64)
        if any("▁" in name[1:] and name.strip("▁") for name in names):
            raise ValueError(f"{other} has tokens that go on after a space")

    def texts(self, texts: pa.Array) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        return super().texts(texts)

    def encode(self, pieces: list[str]) -> list[tuple[int, int, str, bytes]]:
        """For each piece, which is empty or begins with a space: tokens on either side, its groups as text, and its links.

        A link is the two tokens with which a group ends, as one number. Pieces whose tokens have other bytes give -1 tokens.
        """
        ours = super().encode(pieces)
        space = [self.other.piece_to_id("▁")]  # the model puts no space before an empty text
        theirs = [space if piece == " " else ids for piece, ids in zip(pieces, self.other.encode([piece[1:] for piece in pieces], num_threads=1), strict=True)]
        return [self.align(piece.encode(), np.frombuffer(a, "<u4").tolist(), b) for piece, a, b in zip(pieces, ours, theirs, strict=True)]

    def align(self, raw: bytes, ours: list[int], theirs: list[int]) -> tuple[int, int, str, bytes]:
        left, right = [self.bytes[one] for one in ours], [self.other_bytes[one] for one in theirs]
        if b"".join(left) != raw or b"".join(right) != raw:
            return -1, -1, "", b""
        groups, links = [], []
        at = start = other_start = end = other_end = 0
        for other_at, size in enumerate(map(len, right), 1):
            other_end += size
            while end < other_end:
                end += len(left[at])
                at += 1
            if end == other_end:
                groups.append(",".join(map(str, ours[start:at])) + "|" + ",".join(map(str, theirs[other_start:other_at])))
                links.append(ours[at - 1] << 32 | theirs[other_at - 1])
                start, other_start = at, other_at
        return len(ours), len(theirs), "".join(group + ";" for group in groups), np.array(links, "<i8").tobytes()


@functools.lru_cache(1)
def aligner(path: str, other: str) -> Aligner:
    """A Python worker keeps the aligner, with the pieces it has met, for its next tasks."""
    return Aligner(path, other)


def aligned(docs: DataFrame, path: str, other: str, chunk_bytes: int) -> DataFrame:
    """Each text's tokens, groups and links, with the number of its chunk; a chunk's first row has the chunk's counts.

    ``same`` lists the ids of single tokens that are one token with the same bytes on the other side, ``pairs`` all other links.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for ids, texts in slices(batches, chunk_bytes):
            tool = aligner(path, other)
            plain = texts.to_pylist()
            known, place, first = tool.texts(pc.binary_join_element_wise(" ", texts, ""))
            ours, theirs = (np.array([one[side] for one in known], np.int64) for side in (0, 1))
            links = np.frombuffer(b"".join(one[3] for one in known), "<i8")
            sizes = np.array([len(one[3]) // 8 for one in known], np.int64)
            starts = np.cumsum(sizes) - sizes
            rows = []
            for text, start, stop in zip(plain, first.tolist(), first[1:].tolist(), strict=False):
                at = place[start:stop]
                if not text or (ours[at] < 0).any():
                    rows.append((0, 0, 0, "", links[:0], links[:0]))
                    continue
                groups = "".join([known[i][2] for i in at.tolist()])
                own = links[ragged(starts[at], sizes[at])]
                same = tool.same[own >> 32] == own & 0xFFFFFFFF
                digest = sha256(groups[:-1].encode()).hexdigest()
                rows.append((ours[at].sum(), theirs[at].sum(), len(own), digest, own[same] >> 32, own[~same]))
            n_a, n_b, n_groups, digests, same, pairs = zip(*rows, strict=True)
            vector = np.bincount(np.concatenate(same), minlength=len(tool.same))
            ids_there = np.flatnonzero(vector)
            counts = [(ids_there, vector[ids_there]), np.unique(np.concatenate(pairs), return_counts=True)]
            columns = [pa.array([chunk] * len(rows)), ids, *(pa.array(column, pa.int64()) for column in (n_a, n_b, n_groups)), pa.array(digests)]
            columns += [pa.array([one.astype(np.int32) for one in same], pa.list_(pa.int32())), pa.array(pairs, pa.list_(pa.int64()))]
            for keys, times in counts:
                table = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(times, pa.int64())], ["id", "n"])
                ends = np.full(len(rows) + 1, len(keys), np.int32)
                ends[0] = 0
                columns.append(pa.ListArray.from_arrays(ends, table))
            yield pa.record_batch(columns, ["chunk", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "pairs", "same_counts", "pair_counts"])
            chunk += 1

    schema = f"chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same array<int>, pairs array<long>, same_counts {COUNTS}, pair_counts {COUNTS}"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)


def token_alignment(docs: DataFrame, path: str, other: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per text the tokens on both sides, their common groups, and how usual its links are in the corpus.

    Two tokens are linked where they end at the same byte. ``n_best`` counts the links whose pair is the most
    frequent of all pairs with the same token of ``other``, ties included; ``count_sum`` adds up the counts of all
    links. ``path`` is a byte-level tokenizer file, which reads a space and the text, and ``other`` a SentencePiece
    model, which puts the space there itself. A NULL or empty text has no tokens, and neither has one of which a
    tokenizer changes bytes. Repeated rows count as often as they come.
    """
    tool = aligner(path, other)
    rows = stored(aligned(docs, path, other, chunk_bytes), "aligned-texts")

    def counts(column: str) -> DataFrame:
        return rows.select("chunk", F.explode(column).alias("one")).select("chunk", "one.*")

    # As many rows as the vocabularies have ids, however large the corpus is.
    vector = np.zeros(len(tool.same), np.int64)
    for row in counts("same_counts").groupBy("id").agg(F.sum("n").alias("n")).collect():
        vector[row["id"]] = row["n"]
    total = stored(counts("pair_counts").groupBy("id").agg(F.sum("n").alias("total")), "pair-counts")
    best = np.zeros(len(tool.other_bytes), np.int64)
    for row in total.groupBy(F.col("id").bitwiseAND(F.lit(0xFFFFFFFF)).alias("other")).agg(F.max("total").alias("most")).collect():
        best[row["other"]] = row["most"]
    there = np.flatnonzero(vector)
    np.maximum.at(best, tool.same[there], vector[there])
    shared = docs.sparkSession.sparkContext.broadcast((vector, vector == best[tool.same], best))

    def scored(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        vector, is_best, best = shared.value
        order = np.argsort(known["id"].to_numpy())
        pairs, totals = known["id"].to_numpy()[order], known["total"].to_numpy()[order]
        n_best, count_sum = np.zeros(texts.num_rows, np.int64), np.zeros(texts.num_rows, np.int64)
        for column in ("same", "pairs"):
            lists = texts[column].combine_chunks()
            links = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(texts.num_rows), np.diff(lists.offsets.to_numpy()))
            if column == "same":
                times, top = vector[links], is_best[links]
            else:
                times = totals[np.searchsorted(pairs, links)]
                top = times == best[links & 0xFFFFFFFF]
            np.add.at(count_sum, owner, times)
            n_best += np.bincount(owner[top], minlength=texts.num_rows)
        out = texts.select(["doc_id", "n_a", "n_b", "n_groups"])
        return out.append_column("n_links", out["n_groups"]).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum)).append_column("groups_sha256", texts["groups_sha256"])

    known = counts("pair_counts").select(F.col("chunk").alias("for_chunk"), "id").join(total, "id")
    texts = rows.drop("same_counts", "pair_counts")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("chunk").cogroup(known.groupBy("for_chunk")).applyInArrow(scored, schema)
