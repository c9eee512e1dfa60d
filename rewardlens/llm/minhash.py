"""Near-duplicate documents by the share of word runs they have in common (Jaccard similarity).

Two permutations give all coordinates of a signature: the first puts each run at a place, and coordinate k is the
smallest value that the second one, shifted in a circle by k, has at these places. Texts that agree on a band of
coordinates are candidates if the lowest bits of all coordinates differ in few places. Chains of candidates make
clusters, and within a cluster the full sets are compared, as far as no link found before joins them already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from rewardlens.llm.chunks import ragged, slices
from rewardlens.llm.simhash import merge
from rewardlens.llm.storage import stored
from rewardlens.operators.graph import connected_components

# Places of the permutations, coordinates of a signature, and the bands that candidates may share. A pair at a
# similarity of 0.8 misses all bands with a chance of 3 in a million.
PLACES, COORDINATES = 1 << 20, 256
BANDS, ROWS = 24, 4
# Runs whose values are compared at once, members of a bucket, and word runs of a cluster that meet in a task.
RUNS_AT_ONCE, TILE, ROOM = 1 << 13, 4096, 1 << 21
MARKS = [f"mark{i}" for i in range(COORDINATES // 64)]
NODE = "struct<doc_id:bigint,text_key:bigint>"


def runs(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word runs of the text, A-Z lower-cased; of all its words if there are fewer."""
    words = text.encode().lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1 if words else np.zeros(0, np.int64)
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(words) - size + 1)].tolist()
    ends = (ends[size - 1 :] if len(words) > size else ends[-1:]).tolist()
    return np.array(sorted({xxh64_intdigest(joined[a:b]) for a, b in zip(starts, ends, strict=False)}), np.uint64)


@lru_cache(1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and the second one as a row of values for each place: its values from there on, in a circle."""
    random = np.random.default_rng(1)
    first, second = (random.permutation(PLACES).astype(np.uint32) for _ in range(2))
    return first, np.lib.stride_tricks.sliding_window_view(np.append(second, second[: COORDINATES - 1]), COORDINATES)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The coordinates of a set."""
    first, shifted = permutations()
    places = first[hashes % np.uint64(PLACES)]
    parts = [shifted[places[at : at + RUNS_AT_ONCE]].min(0) for at in range(0, len(places), RUNS_AT_ONCE)]
    return np.minimum.reduce(parts)


def bands(signatures: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signatures), BANDS))
    for row in range(ROWS):
        keys = (keys ^ signatures[:, row : BANDS * ROWS : ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        keys = keys ^ keys >> np.uint64(29)
    return keys


def marks(signatures: np.ndarray) -> np.ndarray:
    """The lowest bit of each coordinate."""
    return np.packbits(signatures & 1 == 1, axis=1).view(np.uint64)


def farthest(percent: int) -> int:
    """Differing marks that a pair at the least similarity exceeds about once in ten million cases."""
    share = (1 - percent / 100) / 2
    return math.ceil(COORDINATES * share + 6 * math.sqrt(COORDINATES * share * (1 - share)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never part rows of equal key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy()
            cut = int(np.argmax(keys == keys[-1]))
            if rest and (cut or rest[-1].column(key)[-1].as_py() != keys[0]):
                yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
                rest = []
            elif cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
            rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key, n_shingles, and of texts with words: a digest of the set, its bands and its marks."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            sets = [runs(text, size) for text in texts.to_pylist()]
            table = np.array([signature(one) if len(one) else np.zeros(COORDINATES, np.uint32) for one in sets])
            digests = pa.array([xxh3_128_digest(one.tobytes()) if len(one) else None for one in sets], pa.binary())
            keys = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands(table).ravel().view(np.int64)))
            columns = [ids, pa.array(list(map(len, sets)), pa.int64()), digests, keys, *map(pa.array, marks(table).view(np.int64).T)]
            yield pa.record_batch(columns, ["node", "n_shingles", "digest", "bands", *MARKS])

    node = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("node")
    schema = f"node {NODE}, n_shingles long, digest binary, bands array<long>, {', '.join(f'{mark} long' for mark in MARKS)}"
    return docs.select(node, "text").mapInArrow(sketched, schema)


def tables(table: pa.Table) -> np.ndarray:
    """The marks of all rows."""
    return np.stack([table[mark].to_numpy().view(np.uint64) for mark in MARKS], axis=1)


def candidates(kinds: DataFrame, limit: int) -> DataFrame:
    """Links (u, v) that connect all sets that share a band and differ in at most ``limit`` marks."""
    keyed = kinds.select("node", *MARKS, F.explode("bands").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    buckets = tiled(keyed.join(crowded, "key"), F.col("key"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            keys, bits = table["bucket"].to_numpy(), tables(table)
            labels, step, at = np.arange(len(keys)), 1, np.arange(len(keys) - 1)
            while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
                apart = at[labels[at] != labels[at + step]]
                close = apart[np.bitwise_count(bits[apart] ^ bits[apart + step]).sum(1) <= limit]
                merge(labels, close, close + step)
                step += 1
            yield links(table["node"], np.flatnonzero(labels != np.arange(len(keys))), labels)

    return buckets.mapInArrow(linked, f"u {NODE}, v {NODE}").distinct()


def tiled(rows: DataFrame, group: Column) -> DataFrame:
    """Rows by bucket: a group of several ``tiles`` has a bucket for each pair of tiles."""
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = rows.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    bucket = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return pairs.withColumn("bucket", bucket).drop("own", "other", "tiles").repartition("bucket").sortWithinPartitions("bucket")


def links(nodes: pa.ChunkedArray, rows: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Each of ``rows`` with the row that ``labels`` names for it."""
    u, v = nodes.take(pa.array(rows)).combine_chunks(), nodes.take(pa.array(labels[rows])).combine_chunks()
    return pa.record_batch([u, v], ["u", "v"])


def joined(sets: list[np.ndarray], bits: np.ndarray, known: np.ndarray, percent: int, limit: int) -> np.ndarray:
    """For each set one that it is linked to, maybe over others; members of equal ``known`` are linked already."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    labels, left = np.arange(len(sets)), np.arange(len(sets))
    while len(left):
        seed = left[0]
        queue = left[known[left] == known[seed]].tolist()
        left = left[known[left] != known[seed]]
        while queue and len(left):
            one = queue.pop()
            fits = 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
            near = left[fits & (np.bitwise_count(bits[left] ^ bits[one]).sum(1) <= limit)]
            if not len(near):
                continue
            values = flat[ragged(starts[near], sizes[near])]
            place = np.minimum(np.searchsorted(sets[one], values), sizes[one] - 1)
            shared = np.add.reduceat(sets[one][place] == values, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            near = near[100 * shared >= percent * (sizes[near] + sizes[one] - shared)]
            labels[near] = seed
            reached = np.isin(known[left], known[near])
            queue += left[reached].tolist()
            left = left[~reached]
    return labels


def verified(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the members (node, known, text, marks) of each bucket whose sets are at least ``percent`` alike."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            keys, bits = table["bucket"].to_numpy(), tables(table)
            parts = np.stack([part.to_numpy(zero_copy_only=False) for part in table["known"].combine_chunks().flatten()], axis=1)
            known = np.unique(parts.view("i8,i8").ravel(), return_inverse=True)[1]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
            labels = np.arange(len(keys))
            for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
                sets = [runs(text, size) for text in table["text"][start:stop].to_pylist()]
                labels[start:stop] = start + joined(sets, bits[start:stop], known[start:stop], percent, farthest(percent))
            yield links(table["node"], np.flatnonzero(labels != np.arange(len(keys))), labels)

    return members.mapInArrow(linked, f"u {NODE}, v {NODE}")


def components(pairs: DataFrame) -> DataFrame:
    """node and component, the smallest node that links lead to, for all nodes of ``pairs``."""
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return connected_components(pairs, nodes.withColumn("label", F.col("node")))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (whether that is the own one).

    Two documents are linked if 100 times their common ``size``-word runs are at least ``percent`` times all of
    theirs, each run counted once. A text with fewer words is one run; one without words, empty or NULL, is linked
    with nothing. A row without doc_id has no component, links nothing and is kept. Repeated rows are returned as
    often as they come; different texts under one doc_id are compared each for itself.
    """
    prints = stored(sketches(docs, size), "sketches")
    named = prints.filter("node.doc_id IS NOT NULL AND digest IS NOT NULL")
    first = F.min(F.struct("node", "n_shingles", "bands", *MARKS)).alias("first")
    kinds = stored(named.groupBy("digest").agg(first).select("digest", "first.*"), "distinct-sets")

    clusters = components(stored(candidates(kinds, farthest(percent)), "candidates"))
    members = kinds.join(clusters, "node").select("node", "n_shingles", *MARKS, F.col("component").alias("cluster"))
    tiles = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / ROOM).cast("int").alias("tiles"))
    members = stored(members.join(tiles, "cluster"), "cluster-members")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")

    def with_texts(rows: DataFrame) -> DataFrame:
        found = texts.join(rows, (texts["doc_id"] == rows["node.doc_id"]) & (texts["text_key"] == rows["node.text_key"]))
        return found.select("node", "known", "text", "bucket", *MARKS)

    # Every tile is compared with itself and with the cluster's first member, to which most belong.
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    tile = F.explode(F.when(F.col("node") == F.col("cluster"), F.expr("sequence(0L, tiles - 1L)")).otherwise(F.array(own)))
    once = members.select("*", F.col("node").alias("known"), tile.alias("tile")).withColumn("bucket", F.xxhash64("cluster", "tile"))
    pairs = stored(verified(with_texts(once).repartition("bucket").sortWithinPartitions("bucket"), size, percent), "links")
    parts = components(pairs)

    # Only clusters of several tiles that are not one component by now are compared tile by tile.
    wide = members.filter("tiles > 1").join(parts, "node", "left").withColumn("known", F.coalesce("component", "node")).drop("component")
    torn = wide.groupBy("cluster").agg(F.min("known").alias("least"), F.max("known").alias("most")).filter("least < most")
    wide = stored(wide.join(torn.select("cluster"), "cluster", "left_semi"), "wide-clusters")
    if not wide.isEmpty():
        more = verified(with_texts(tiled(wide, F.col("cluster"))).repartition("bucket").sortWithinPartitions("bucket"), size, percent)
        parts = components(stored(pairs.unionByName(more), "all-links"))

    found = kinds.join(parts, "node", "left").select("digest", F.coalesce("component", "node")["doc_id"].alias("component"))
    result = prints.join(found, "digest", "left")
    doc_id = F.col("node.doc_id")
    component = F.when(doc_id.isNotNull(), F.coalesce("component", doc_id))
    return result.select(doc_id.alias("doc_id"), "n_shingles", component.alias("component_id"), component.eqNullSafe(doc_id).alias("kept"))
