"""Manifests of document tables as hash trees, with a proof for every document.

A document's digest is a leaf of its source's tree, and the sources' roots are the leaves of one more tree.
Nodes are appended in order: every ``FAN`` neighbours make a run, and the digest of a run is a node of the level
above. A run of documents keeps one witness, the runs that its node is part of, which grows by a run whenever one
above it is complete. A task appends a block of neighbouring nodes; the roots of the blocks are appended in turn,
until each tree has a single root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.storage import stored
from rewardlens.operators.row_id import ordered_positions

# Nodes in a run, and levels that a task builds of a block.
FAN, LEVELS = 16, 3
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<run:string,at:int>>"
RUNS = f"tree string, number long, run string, above {WITNESS}, block long, root string"


def leaf(fields: list[Column]) -> Column:
    """The digest of a row: each value after its size in bytes and a colon, a NULL as a hyphen."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


class Block:
    """Part of a tree that grows node by node. The first block of a tree stops at a single node, since it may be all there is."""

    def __init__(self, number: int, levels: int):
        self.number, self.levels, self.root = number, levels, ""
        self.open: list[tuple[list[str], list[list[dict]]]] = [([], []) for _ in range(levels)]
        self.runs: list[tuple[str | None, list[dict]]] = []

    def append(self, digest: str, witnesses: list[dict] | list[list[dict]] = (), level: int = 0) -> None:
        """Add a node at the end of a level, with the witnesses of the runs below it."""
        self.root = digest
        if level < self.levels:
            digests, below = self.open[level]
            digests.append(digest)
            below.append(witnesses)
            if len(digests) == FAN:
                self.close(level)

    def close(self, level: int) -> None:
        """Complete a run: it goes into all witnesses below it, and its digest to the level above."""
        (digests, below), self.open[level] = self.open[level], ([], [])
        run = "".join(digests)
        for at, witnesses in enumerate(below):
            for witness in witnesses:
                witness.append({"run": run, "at": at})
        if not level:
            self.runs.append((run, []))
            below = [[self.runs[-1][1]]]
        self.append(sha256(run.encode()).hexdigest(), [witness for witnesses in below for witness in witnesses], level + 1)

    def finish(self) -> list[dict]:
        """Close what is open, and list the runs of the lowest level."""
        for level, (digests, _) in enumerate(self.open):
            higher = any(more for more, _ in self.open[level + 1 :])
            if digests and (self.number or higher or len(digests) > 1):
                self.close(level)
        first = self.number * FAN ** (self.levels - 1)
        return [{"number": first + at, "run": run, "above": above} for at, (run, above) in enumerate(self.runs or [(None, [])])]


def appended(nodes: DataFrame, levels: int) -> DataFrame:
    """The runs of ``nodes`` (tree, place, digest), with their witnesses inside their block; the block's root is in its first row.

    A tree of one node has a row without a run.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, None
        for batch in batches:
            rows = []
            for tree, number, digest in zip(*(batch.column(name).to_pylist() for name in ("tree", "block", "digest")), strict=True):
                if key != (tree, number):
                    rows += finished(key, block)
                    key, block = (tree, number), Block(number, levels)
                block.append(digest)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if block:
            yield pa.RecordBatch.from_pylist(finished(key, block), schema)

    def finished(key: tuple | None, block: Block | None) -> list[dict]:
        runs = block.finish() if block else []
        return [run | {"tree": key[0], "block": key[1], "root": None if at else block.root} for at, run in enumerate(runs)]

    step = pa.struct([("run", pa.string()), ("at", pa.int32())])
    schema = pa.schema([("tree", pa.string()), ("number", pa.int64()), ("run", pa.string()), ("above", pa.list_(step)), ("block", pa.int64()), ("root", pa.string())])
    blocks = nodes.withColumn("block", F.expr(f"place div {FAN**levels}"))
    return blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(build, RUNS)


def trees(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each round of appends, from the lowest up, and the root of each tree (tree, root)."""
    rounds = []
    while True:
        rounds.append(stored(appended(nodes, levels), "tree-runs"))
        nodes = rounds[-1].filter("root IS NOT NULL").select("tree", F.col("block").alias("place"), F.col("root").alias("digest"))
        if nodes.filter("place > 0").isEmpty():
            return rounds, nodes.select("tree", F.col("digest").alias("root"))


def own(run: str, place: Column) -> Column:
    """The witness's step for the node at ``place`` of a run; none in a tree of one node."""
    step = F.struct(F.col(run).alias("run"), (place % FAN).cast("int").alias("at"))
    return F.when(F.col(run).isNull(), F.array().cast(WITNESS)).otherwise(F.array(step))


def extended(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs, their witnesses carried on through all later rounds and then by ``beyond`` of their tree in ``tops``."""
    upper = None
    for runs in reversed(rounds):
        runs = runs.alias("r")
        if upper is None:
            further = tops.alias("u")
            on = F.expr("r.tree <=> u.tree")
            more = F.col("u.beyond")
        else:
            further = upper.alias("u")
            on = F.expr(f"r.tree <=> u.tree AND r.block div {FAN} = u.number")
            more = F.concat(own("u.run", F.col("r.block")), F.col("u.above"))
        upper = runs.join(further, on).select("r.tree", "r.number", "r.run", "r.block", F.concat("r.above", more).alias("above"), "u.subroot")
    return upper


def manifest(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """For each document its leaf, its source's subroot, the root of the whole table and its witness; and a check of ``received``.

    ``received`` is the text as it arrived, by default the text itself: folding its digest with the witness gives
    folded_root, and ``verified`` says whether that is the root. A witness lists, from the leaf up, the digests of
    each run (joined) and the place in it; proof_sha256 is the SHA-256 of all digests beside the own ones.
    Leaves are in order of doc_id, rows without one last, those that share one by digest; sources in byte order, a
    NULL source first. Repeated rows are leaves of their own. An empty table has no rows and no root.
    """
    fields = [F.col(name) for name in FIELDS]
    arrived = F.col("text") if received is None else received
    digests = docs.select("source", "doc_id", leaf(fields).alias("leaf"), F.when(~arrived.eqNullSafe(F.col("text")), leaf([*fields[:-1], arrived])).alias("other"))
    placed = ordered_positions(digests, ["doc_id", "leaf"], ["source"])
    places = F.explode(F.expr("sequence(_first, _first + _copies - 1)"))
    leaves = stored(placed.select(F.col("source").alias("tree"), "doc_id", "leaf", "other", places.alias("place")), "leaves")
    rounds, subroots = trees(leaves.select("tree", "place", F.col("leaf").alias("digest")), levels)

    sources = ordered_positions(subroots.withColumn("named", F.col("tree").isNotNull()), ["named", "tree"])
    sources = stored(sources.select(F.col("tree").alias("source"), F.col("root").alias("subroot"), F.col("_first").alias("place")), "subroots")
    top_rounds, roots = trees(sources.select(F.lit("").alias("tree"), "place", F.col("subroot").alias("digest")), levels)
    root = roots.first()
    nothing = roots.select("tree", F.array().cast(WITNESS).alias("beyond"), F.col("root").alias("subroot"))
    above = extended(top_rounds, nothing).drop("subroot")
    beyond = F.concat(own("run", F.col("place")), F.col("above"))
    tops = sources.join(above, F.expr(f"place div {FAN}") == F.col("number")).select(F.col("source").alias("tree"), "subroot", beyond.alias("beyond"))

    joined = leaves.alias("l").join(extended(rounds, tops).alias("w"), F.expr(f"l.tree <=> w.tree AND l.place div {FAN} = w.number"))
    proven = joined.select("doc_id", "leaf", "subroot", F.lit(root and root["root"]).alias("root"), F.concat(own("w.run", F.col("l.place")), F.col("above")).alias("witness"), "other")

    def before(step: Column) -> Column:
        return F.substring(step["run"], F.lit(1), step["at"] * HEX)

    def after(step: Column) -> Column:
        return F.substring(step["run"], (step["at"] + 1) * HEX + 1, F.length(step["run"]))

    folded = F.aggregate("witness", F.coalesce("other", "leaf"), lambda node, step: F.sha2(F.concat(before(step), node, after(step)), 256))
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(before(step), after(step))), "")
    checked = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"), "witness")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
