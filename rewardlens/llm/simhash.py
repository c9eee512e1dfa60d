"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits belong together.

Fingerprints within ``radius`` bits agree on at least two of ``radius`` + 2 parts of their bits, so only
fingerprints that share two parts are compared. They are compared 64 at a time: a word holds the same bit
of 64 fingerprints, a vertical counter adds up the differences for all 64 at once, and a block of 64 is
left as soon as each of them is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rewardlens.llm.chunks import ragged, slices
from rewardlens.llm.storage import stored
from rewardlens.operators.graph import connected_components

SEED = 42
# Hashes whose bits are counted at once, comparisons made at once, and fingerprints of a bucket that meet in a task.
HASHES_AT_ONCE, BLOCKS_AT_ONCE, TILE = 1 << 15, 1 << 17, 4096
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str, shingle: int) -> int:
    """The bits that are set in over half the hashes of all ``shingle``-word runs of the lower-cased (A-Z) text; 0 without words."""
    words = text.encode().lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1 if words else np.zeros(0, np.int64)
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[shingle - 1 :] if len(words) > shingle else ends[-1:]).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_type: str = "long") -> DataFrame:
    """doc_id, as ``id_type``, and the 64-bit SimHash of each whole text, as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            found = np.array([simhash(text, shingle) for text in texts.to_pylist()], np.uint64)
            yield pa.record_batch([ids, pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast(id_type), "text").mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


def planes(prints: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Row b, column w: bit b of each of the up to 64 fingerprints from ``first[w]`` on."""
    table = np.zeros((len(first), 64), np.uint64)
    table[np.repeat(np.arange(len(first)), sizes), ragged(np.zeros_like(sizes), sizes)] = prints[ragged(first, sizes)]
    bits = np.unpackbits(table.view(np.uint8).reshape(len(first), 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).reshape(64, -1).view("<u8")


def near(vertical: np.ndarray, block: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each comparison of a fingerprint with a block: a bit for each member within ``radius`` bits."""
    out, open_ = np.zeros(len(block), np.uint64), np.arange(len(block))
    digits = [np.zeros(len(block), np.uint64) for _ in range((radius + 1).bit_length())]
    far = np.zeros(len(block), np.uint64)
    for bit in range(64):
        carry = vertical[bit, block] ^ (np.uint64(0) - (prints >> np.uint64(bit) & np.uint64(1)))
        for place, digit in enumerate(digits):
            digits[place], carry = digit ^ carry, digit & carry
        passed = ALL  # the counter stands at radius + 1
        for place, digit in enumerate(digits):
            passed = passed & (digit if radius + 1 >> place & 1 else ~digit)
        far |= carry | passed
        if bit % 8 == 7:
            going = far != ALL
            open_, block, prints, far = open_[going], block[going], prints[going], far[going]
            digits = [digit[going] for digit in digits]
    out[open_] = ~far
    return out


def merge(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give all that the links u-v connect the smallest label among them; a label is the place of a member."""
    while len(u):
        a, b = labels[u], labels[v]
        apart = a != b
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of equal key within ``radius`` bits, at most one for each. Keys are sorted."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    blocks = -(-sizes // 64)
    inside = ragged(np.zeros_like(blocks), blocks)
    first = np.repeat(starts, blocks) + 64 * inside
    filled = np.minimum(64, np.repeat(starts + sizes, blocks) - first)
    vertical = planes(prints, first, filled)
    labels = np.arange(len(keys))
    group_blocks, group_first = np.repeat(blocks, sizes), np.repeat(np.cumsum(blocks) - blocks, sizes)
    ends = np.cumsum(group_blocks)
    at = 0
    while at < len(keys):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCKS_AT_ONCE, "right")))
        row = np.repeat(np.arange(at, stop), group_blocks[at:stop])
        block = ragged(group_first[at:stop], group_blocks[at:stop])
        found = near(vertical, block, prints[row], radius)
        hit = np.flatnonzero(found)
        which, lane = np.nonzero(np.unpackbits(found[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        real = lane < filled[block[hit[which]]]
        merge(labels, row[hit[which[real]]], first[block[hit[which[real]]]] + lane[real])
        at = stop
    linked = np.flatnonzero(labels != np.arange(len(keys)))
    return linked, labels[linked]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that a chain of links reaches.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits; documents without words
    have fingerprint 0 and link like all others. A row without doc_id has no component and links nothing.
    Repeated rows are returned as often as they come.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    kinds = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).filter("first IS NOT NULL")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(groups(kinds, radius), "fingerprint", "left").select("doc_id", "fingerprint", component)


def groups(kinds: DataFrame, radius: int) -> DataFrame:
    """fingerprint and component_id, the smallest ``first`` that a chain of links reaches, for distinct fingerprints and values of ``first``."""
    kinds = stored(kinds, "distinct-fingerprints")
    count = radius + 2
    edges_at = [64 * part // count for part in range(count + 1)]
    masks = [((1 << edges_at[part + 1]) - (1 << edges_at[part])) for part in range(count)]
    signed = [int(np.uint64(masks[a] | masks[b]).astype(np.int64)) for a, b in combinations(range(count), 2)]
    shared = F.explode(F.array(*[F.struct(F.lit(i).alias("parts"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    keyed = kinds.select("fingerprint", "first", shared.alias("key"))
    # A bucket of many fingerprints is compared tile by tile, in as many tasks as there are pairs of tiles.
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = keyed.join(crowded, "key").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    group = F.xxhash64("key.parts", "key.bits", F.least("own", "other"), F.greatest("own", "other"))
    buckets = tiled.select(group.alias("bucket"), "fingerprint", "first").repartition("bucket").sortWithinPartitions("bucket")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = table["bucket"].to_numpy()
            full = int(np.argmax(keys == keys[-1])) if len(keys) else 0  # the last bucket may go on
            rest = table.slice(full)
            if full:
                yield found(table.slice(0, full))
        if rest is not None and rest.num_rows:
            yield found(rest)

    def found(table: pa.Table) -> pa.RecordBatch:
        docs_ = table["first"].to_numpy()
        u, v = links(table["bucket"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), radius)
        return pa.record_batch([pa.array(docs_[u]), pa.array(docs_[v])], ["u", "v"])

    pairs = stored(buckets.mapInArrow(linked, "u long, v long"), "links").distinct()
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    parts = connected_components(pairs, nodes.withColumn("label", F.col("node")))
    return kinds.join(parts, kinds["first"] == parts["node"], "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows without an id are in groups like all others, and stay only if no row of their group has one. Among rows
    with the same id, a hash of the text decides.
    """
    # An id and a text make a row's key; the hash tells a missing id from 0. The row itself is one value, so no name can clash.
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text", F.col("doc_id").isNull()).alias("digest"),
        F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
    )
    named = keyed.select(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "id", "digest").alias("doc_id"), "row.text")
    prints = stored(fingerprints(named, shingle, "struct<unnamed:boolean,id:bigint,digest:bigint>"), "fingerprints")
    kinds = prints.select("fingerprint", F.col("fingerprint").alias("first")).distinct()
    best = prints.join(groups(kinds, radius), "fingerprint").groupBy("component_id").agg(F.min("doc_id").alias("best"))
    kept = stored(best.select("best.id", "best.digest"), "kept-documents")
    return keyed.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
