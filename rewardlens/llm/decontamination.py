"""Benchmark passages inside documents, also with small edits.

A passage may be changed by a share of its length. Cut into one piece more than it may have edits, at
least one piece stays whole, so a document without an exact piece can't have the passage. Around each
piece found, Myers' bit-parallel method gives the smallest edit distance of the passage to whole words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.chunks import filtered, slices

# Edits for each character of a passage.
EDIT_SHARE = 0.05
# A passage of fewer words is in many texts by chance, so it counts only where it is the whole text.
FEWEST_WORDS = 4
# Characters of passages that are searched for in one pass over the documents; it bounds each worker's memory.
PASSAGES_AT_ONCE = 8 << 20


def plain(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def distances(passage: str, text: str, from_start: bool = False) -> Iterator[int]:
    """After each letter of ``text``: the smallest edit distance of ``passage`` to any part that ends there, or to all so far."""
    size = len(passage)
    has: dict[str, int] = {}
    for place, letter in enumerate(passage):
        has[letter] = has.get(letter, 0) | 1 << place
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = every, 0, size
    for letter in text:
        same = has.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | from_start) & every, fall << 1 & every
        up, down = fall | ~((same | down) | rise) & every, rise & (same | down)
        yield distance


def closest(passage: str, text: str, edits: int, low: int = 0, high: int | None = None) -> tuple[int, int] | None:
    """The smallest distance, up to ``edits``, of ``passage`` to a part of ``text`` between two places, and where that part ends.

    Only parts of whole words count: they begin and end where no letter or digit goes on.
    """

    def parts_words(place: int) -> bool:
        return not text[max(0, place - 1) : place + 1].isalnum() or place in (0, len(text))

    window = text[low:high]
    ends = sorted((found, low + at) for at, found in enumerate(distances(passage, window), 1) if found <= edits and parts_words(low + at))
    best = None
    for least, end in ends:
        if best and best[0] <= least:
            break
        back = distances(passage[::-1], text[low:end][::-1], from_start=True)
        whole = [found for at, found in enumerate(back, 1) if found <= edits and parts_words(end - at)]
        if whole and (best is None or min(whole) < best[0]):
            best = min(whole), end
    return best


class Passages:
    """Finds test items in texts, each with up to ``share`` edits for a character."""

    def __init__(self, items: list[tuple[int | None, str]], share: float):
        self.items, self.share = items, share
        self.short: dict[str, list[int]] = {}
        at: dict[str, list[tuple[int, int]]] = {}
        for number, (_, passage) in enumerate(items):
            if passage.count(" ") + 1 < FEWEST_WORDS:
                self.short.setdefault(passage, []).append(number)
                continue
            count = int(len(passage) * share) + 1
            cuts = [len(passage) * part // count for part in range(count + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                at.setdefault(passage[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in at.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item in ``text``: its smallest distance, and where that part of the plain text ends."""
        found = {number: (0, len(text)) for number in self.short.get(text, ())}
        if not len(self.pieces):
            return found
        tried: set[tuple[int, int]] = set()
        for last, places in self.pieces.iter(text):
            for number, end in places:
                passage = self.items[number][1]
                start = last + 1 - end
                if (number, start) in tried or found.get(number, (1, 0))[0] == 0:
                    continue
                tried.add((number, start))
                edits = int(len(passage) * self.share)
                part = closest(passage, text, edits, max(0, start - edits), start + len(passage) + edits)
                if part and (number not in found or part[0] < found[number][0]):
                    found[number] = part
        return found


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The test items, read partition by partition, in lists of bounded size. Items without words are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna(subset=["text"]).distinct().toLocalIterator():
        if passage := plain(row["text"]):
            block.append((row["item_id"], passage))
            size += len(passage)
        if size >= PASSAGES_AT_ONCE:
            yield block
            block, size = [], 0
    yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """Every pair of a document and a test item that it contains: doc_id, item_id, distance, end.

    Case and white space don't count. ``distance`` is the smallest number of edits, ``end`` where that part
    ends in the lower-cased text with single spaces. Whole texts are searched for whole items, which begin and end
    with a word; an item of fewer than ``FEWEST_WORDS`` words counts only where it is all of a text. A repeated row
    gives its pairs again, and a NULL text or an empty benchmark none.
    """

    def search(items: list[tuple[int | None, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = searcher(shared, share)
            for ids, texts in slices(batches):
                rows = [
                    (doc_id, passages.items[number][0], distance, end)
                    for doc_id, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True)
                    for number, (distance, end) in passages.find(plain(text)).items()
                ]
                if rows:
                    columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                    yield pa.record_batch(columns, ["doc_id", "item_id", "distance", "end"])

        schema = "doc_id long, item_id long, distance long, end long"
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)

    pairs = None
    for items in blocks(benchmark):
        if items:
            pairs = search(items) if pairs is None else pairs.unionByName(search(items))
    return pairs if pairs is not None else docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance long, end long")


def without_passages(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no test item."""
    for items in blocks(benchmark):
        if items:
            docs = _without(docs, items, share)
    return docs


def _without(docs: DataFrame, items: list[tuple[int | None, str]], share: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def clean(texts: pa.Array) -> np.ndarray:
        passages = searcher(shared, share)
        return np.array([not passages.find(plain(text)) for text in texts.to_pylist()], bool)

    return filtered(docs, clean)


@functools.lru_cache(1)
def searcher(items: Broadcast, share: float) -> Passages:
    """A task builds the search for a block of items once."""
    return Passages(items.value, share)
