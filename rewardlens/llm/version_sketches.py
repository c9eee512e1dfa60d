"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is added to one cell in each of
three parts of the table. Subtracting one fingerprint from another leaves only digests that differ; cells
with a single one give it away, which frees others, until the table is empty. If it can't be emptied it was
too small for the difference, and both texts are sketched again in a larger table.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Cells of a fingerprint in each of its three parts.
CELLS = 8
# How many times as large the next sketch is if one was too small.
GROWTH = 4
# A longer paragraph is cut after words that their own checksum marks, one in eight, so that an edit moves no other cut.
LONG_PARAGRAPH = 160


def paragraphs(text: str) -> list[str]:
    """Lines and sentences; long ones without such ends are cut further."""
    parts = []
    for line in text.replace(". ", ".\n").split("\n"):
        if len(line) <= LONG_PARAGRAPH:
            parts.append(line)
            continue
        words: list[str] = []
        for word in line.split(" "):
            words.append(word)
            if zlib.crc32(word.encode()) % 8 == 0:
                parts.append(" ".join(words))
                words = []
        parts.append(" ".join(words))
    return [part for part in parts if part]


def digests(text: str) -> np.ndarray:
    """A digest of each paragraph; a repeated one gets another digest each time."""
    seen: Counter[str] = Counter()
    found = []
    for part in paragraphs(text):
        found.append(xxh64_intdigest(part, seen[part]))
        seen[part] += 1
    return np.array(found, np.uint64)


def mixed(keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers from ``keys``, different ones for each ``salt``."""
    keys = (keys ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(20)


# A salt for each part of a sketch, and one for the checks.
PARTS = np.array([[0], [0x9E3779B97F4A7C15], [0x3C6EF372FE94F82A]], np.uint64)
CHECK = np.uint64(0xDAA66D2C7DDF743F)


class Sketch:
    """Counts, and sums of digests and of their checks, in three parts of ``cells`` cells."""

    def __init__(self, keys: np.ndarray, cells: int = CELLS, sign: np.ndarray | None = None):
        self.cells = cells
        self.count, self.keys, self.checks = np.zeros(3 * cells, np.int64), np.zeros(3 * cells, np.uint64), np.zeros(3 * cells, np.uint64)
        self.add(keys, np.ones(len(keys), np.int64) if sign is None else sign)

    def add(self, keys: np.ndarray, sign: np.ndarray) -> None:
        at = (mixed(keys, PARTS) % np.uint64(self.cells) + np.array([[0], [self.cells], [2 * self.cells]], np.uint64)).astype(np.int64).ravel()
        np.add.at(self.count, at, np.tile(sign, 3))
        np.bitwise_xor.at(self.keys, at, np.tile(keys, 3))
        np.bitwise_xor.at(self.checks, at, np.tile(mixed(keys, CHECK), 3))

    def minus(self, other: Sketch) -> Sketch:
        left = Sketch(self.keys[:0], self.cells)
        left.count, left.keys, left.checks = self.count - other.count, self.keys ^ other.keys, self.checks ^ other.checks
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """The digests in this difference that only the first and only the second sketch had; None if there are too many. Empties the sketch."""
        mine, theirs = [self.keys[:0]], [self.keys[:0]]
        for _ in range(3 * self.cells):
            pure = np.flatnonzero((np.abs(self.count) == 1) & (mixed(self.keys, CHECK) == self.checks))
            if not len(pure):
                break
            keys, first = np.unique(self.keys[pure], return_index=True)
            sign = self.count[pure[first]]
            mine.append(keys[sign > 0])
            theirs.append(keys[sign < 0])
            self.add(keys, -sign)
        if self.count.any() or self.keys.any():
            return None
        return np.concatenate(mine), np.concatenate(theirs)

    def text(self) -> str:
        """The sketch as a string; equal texts have equal strings."""
        raw = self.count.astype("<i4").tobytes() + self.keys.astype("<u8").tobytes() + self.checks.astype("<u8").tobytes()
        return base64.b64encode(raw).decode()


def difference(a: np.ndarray, b: np.ndarray, left: Sketch | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Digests that only ``a`` and only ``b`` has. ``left`` is the difference of their fingerprints, if these are known."""
    found = (left or Sketch(a).minus(Sketch(b))).peel()
    cells, both, sign = CELLS, np.concatenate([a, b]), np.repeat([1, -1], [len(a), len(b)])
    while found is None:
        cells *= GROWTH
        found = Sketch(both, cells, sign).peel()
    return found


def likeness(a: np.ndarray, b: np.ndarray, left: Sketch | None = None) -> float:
    """The share of paragraphs in both texts that the other one has too; 1 for two texts without any."""
    differing = sum(map(len, difference(a, b, left)))
    return 1 - differing / (len(a) + len(b)) if len(a) + len(b) else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in descending order of doc_id, dealt by ranges; each range ends with the document that follows it.

    Columns: range, doc_id, text and guest, which is true for the document that only follows. After the last
    document comes the first. Rows without an id come last.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("rank", F.coalesce("doc_id", F.lit(-(1 << 63))))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [part / count for part in range(1, count)] or [0.5]
    cuts = rows.agg(F.percentile_approx("rank", shares, 100 * count)).first()[0] or []
    bounds = F.array(*[F.lit(cut) for cut in sorted(set(cuts))]).cast("array<bigint>")
    rows = rows.withColumn("range", F.size(F.filter(bounds, lambda cut: cut < F.col("rank"))))
    tops = sorted((row["range"], row["top"]) for row in rows.groupBy("range").agg(F.max("rank").alias("top")).collect())
    also = {top: tops[(place + 1) % len(tops)][0] for place, (_, top) in enumerate(tops)}
    guests = docs.sparkSession.createDataFrame([*also.items()] or [(0, 0)], "rank long, also int")
    own = F.struct("range", F.lit(False).alias("guest"))
    other = F.struct(F.col("also").alias("range"), F.lit(True).alias("guest"))
    rows = rows.join(F.broadcast(guests), "rank", "left").withColumn("to", F.explode(F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, other))))
    dealt = rows.select("doc_id", "text", F.col("to.range").alias("range"), F.col("to.guest").alias("guest"), "rank").repartition(count, "range")
    return dealt.sortWithinPartitions("range", "guest", F.desc("rank")).select("doc_id", "text", "range", "guest")


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, whose last third is the start of the next document.

    The last floor(n_chars / 3) code points give way to as many from the start of the next document, or to all
    of it. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    how alike the fingerprint is to that of the edited version and of the next document. Repeated rows follow
    each other. An empty text has an empty sketch, which is like that of another empty text only.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    keys = digests(row["text"])
                    sketch = Sketch(keys)
                    if last and last[0]["range"] == row["range"] and not last[0]["guest"]:
                        doc, own, mine = last
                        text, cut = doc["text"], len(doc["text"]) // 3
                        edited = text[: len(text) - cut] + row["text"][:cut]
                        new = digests(edited)
                        other = Sketch(new)
                        sha = hashlib.sha256(edited.encode()).hexdigest()
                        rows.append((doc["doc_id"], len(text), sha, mine.text(), other.text(), likeness(own, new, mine.minus(other)), likeness(own, keys, mine.minus(sketch))))
                    last = row, keys, sketch
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)

    schema = pa.schema(dict(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()], strict=True)))
    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compared, kinds)
