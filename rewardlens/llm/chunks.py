"""Byte-pair encoding of whole columns of text, in step for all words.

Byte-pair encoding joins, in every word, the neighbouring pair of lowest rank until no known pair is
left. Here the words of many documents lie in one flat array of symbols, and each word takes its own
lowest-ranked join in the same numpy step. What is left of a word are its tokens.

A tokenizer never joins what stands before a single space with what follows it, as long as neither side
is white space. Arrow cuts the texts there, and only pieces that were not seen before are encoded.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# How byte-level tokenizers split text if their file names no pattern of its own.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space with white space, or an end of the text, on both sides, where the text must not be cut.
UNSAFE_SPACE = r"(^|[\s\x0B\x1C-\x1F\x{85}\p{Z}]) ([\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"
NO_JOIN = np.iinfo(np.int32).max
# Encoded pieces that a worker keeps, about 80 MB, and the longest one kept.
KEPT_PIECES, KEPT_LENGTH = 400_000, 64
# Bytes of text, and words, that are worked on at once; they bound a worker's memory.
BYTES_AT_ONCE = 8 << 20
WORDS_AT_ONCE = 1 << 16
# Words of more bytes are joined by themselves: a step for all words would pass over them thousands of times.
LONG_WORD = 2000


def slices(batches: Iterator[pa.RecordBatch], size: int = BYTES_AT_ONCE) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first column and the texts (NULL as empty) of as many rows at a time as stay within ``size`` bytes, at least one."""
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right")))
            yield batch.column(0).slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def filtered(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose text (NULL as empty) ``keep`` says so."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = pa.array(range(batch.num_rows)), batch.column(at)
            masks = [keep(part) for _, part in slices([pa.record_batch([rows, texts], ["row", "text"])])]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *masks])))

    return docs.mapInArrow(kept, docs.schema)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next one from U+0100."""
    prints = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(byte if byte in prints else next(others)) for byte in range(256)]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class PairRanks:
    """Ranks of symbol pairs in a hash table with open addressing, looked up for whole arrays."""

    def __init__(self, pairs: np.ndarray):
        self.mask = (1 << (8 * len(pairs) + 1).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.rank = np.full(self.mask + 1, NO_JOIN, np.int32)
        left, slot = np.arange(len(pairs)), self.slots(pairs)
        while len(left):
            free = self.keys[slot] == -1
            taken, first = np.unique(slot[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[taken], self.rank[taken] = pairs[left[placed]], left[placed]
            left, slot = np.delete(left, placed), (np.delete(slot, placed) + 1) & self.mask

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B97F4A7C1 >> 29) & self.mask

    def __getitem__(self, pairs: np.ndarray) -> np.ndarray:
        slot = self.slots(pairs)
        keys = self.keys[slot]
        rank = np.where(keys == pairs, self.rank[slot], NO_JOIN)
        open_ = np.flatnonzero((keys != pairs) & (keys != -1))
        while len(open_):
            slot = (slot[open_] + 1) & self.mask if len(slot) == len(pairs) else (slot + 1) & self.mask
            keys = self.keys[slot]
            found = keys == pairs[open_]
            rank[open_[found]] = self.rank[slot[found]]
            going = ~found & (keys != -1)
            open_, slot = open_[going], slot[going]
        return rank


class Encoder:
    """Encodes texts as the byte-level tokenizer file at ``path`` does without adding special tokens.

    A special token that is written out in a text becomes that token, as is the tokenizers library's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splits = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = PairRanks(np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64))
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.byte = np.array([vocabulary[letter] for letter in byte_letters()], np.int64)
        self.last_byte = np.array([vocabulary[letter + suffix] for letter in byte_letters()], np.int64)
        pattern = next((x["pattern"]["Regex"] for x in splits if x["type"] == "Split"), BYTE_LEVEL_WORDS)
        self.word = regex.compile(pattern)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.is_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.normalizer = Tokenizer.from_file(path).normalizer
        # Whether a word of ASCII letters is just lower-cased.
        self.lowers = self.normalizer is not None and self.word.findall(self.normalizer.normalize_str(" Ab")) == ["ab"]
        self.kept: dict[str, bytes] = {}

    @functools.cached_property
    def rank_of(self) -> dict[int, int]:
        """The rank of each pair, for single look-ups."""
        used = self.ranks.keys != -1
        return dict(zip(self.ranks.keys[used].tolist(), self.ranks.rank[used].tolist(), strict=True))

    def joined_word(self, symbols: list[int]) -> list[int]:
        """Tokens of one long word, whose possible joins wait in a heap by rank and place."""
        rank_of, joined, count = self.rank_of, self.joined, len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        ranks = map(rank_of.get, (a << 32 | b for a, b in zip(symbols, symbols[1:], strict=False)))
        heap = [rank << 32 | at for at, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = divmod(heapq.heappop(heap), 1 << 32)
            gone = after[at]
            # Earlier joins may have taken one of the two symbols.
            if symbols[at] < 0 or gone == count or rank_of.get(symbols[at] << 32 | symbols[gone]) != rank:
                continue
            symbols[at], symbols[gone] = int(joined[rank]), -1
            after[at] = after[gone]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < count:
                    new = rank_of.get(symbols[left] << 32 | symbols[after[left]])
                    if new is not None:
                        heapq.heappush(heap, new << 32 | left)
        return [symbol for symbol in symbols if symbol >= 0]

    def joined_symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each non-empty word, and how many: all words but very long ones are joined in step."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.byte[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last_byte[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = np.flatnonzero(sizes > LONG_WORD)
        for word in long.tolist():
            tokens = self.joined_word(symbols[ends[word] + 1 - sizes[word] : ends[word] + 1].tolist())
            done.append((np.full(len(tokens), word), np.array(tokens)))
        if len(long):
            short = np.repeat(sizes <= LONG_WORD, sizes)
            symbols, owner = symbols[short], owner[short]
        while len(symbols):
            last = np.append(owner[1:] != owner[:-1], True)
            starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            pairs = symbols << 32
            pairs[:-1] |= symbols[1:]
            ranks = self.ranks[pairs]
            ranks[last] = NO_JOIN
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            keep = lowest != NO_JOIN
            done.append((owner[~keep], symbols[~keep]))
            at = np.flatnonzero(keep & (ranks == lowest))
            # Of joins that overlap, as in "aaa", every second one counts, from the left.
            number = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, number, 0))
            at = at[(number - run) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([part for part, _ in done] or [owner])
        symbols = np.concatenate([part for _, part in done] or [symbols])
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The tokens of each piece, as unsigned 32-bit integers."""
        words: list[str] = []
        counts: list[int] = []
        special: dict[int, int] = {}
        for piece in pieces:
            before = len(words)
            if self.normalizer is None and piece[1:].isalpha() and piece[0] == " ":
                words.append(piece)
            elif self.lowers and piece[1:].isalpha() and piece[0] == " " and piece.isascii():
                words.append(piece[1:].lower())
            elif self.is_special.search(piece) is None:
                words += self.word.findall(self.normalizer.normalize_str(piece) if self.normalizer else piece)
            else:
                place = 0
                for found in [*self.is_special.finditer(piece), None]:
                    part = piece[place : found.start() if found else None]
                    words += self.word.findall(self.normalizer.normalize_str(part) if self.normalizer else part)
                    if found:
                        special[len(words)] = self.special[found[0]]
                        words.append("x")
                        place = found.end()
            counts.append(len(words) - before)
        raw = list(map(str.encode, words))
        parts = [self.joined_symbols(raw[i : i + WORDS_AT_ONCE]) for i in range(0, len(raw), WORDS_AT_ONCE)]
        if not parts:
            return [b""] * len(pieces)
        tokens, sizes = (np.concatenate(part) for part in zip(*parts, strict=True))
        ends = np.append(0, np.cumsum(sizes))
        tokens[ends[list(special)]] = list(special.values())
        flat, ends = tokens.astype("<u4").tobytes(), (4 * ends[np.append(0, np.cumsum(counts))]).tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def texts(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Encoded distinct pieces, the number of the piece at each place, and the first place of each text and the end.

        A text's first piece has no space before it; a text that can't be cut safely is a single piece.
        """
        whole = pc.match_substring_regex(texts, UNSAFE_SPACE)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        coded = pc.dictionary_encode(lists.flatten())
        place = coded.indices.to_numpy(zero_copy_only=False).copy()
        own = pc.if_else(whole, texts, pc.list_element(lists, 0)).to_pylist() if len(texts) else []
        place[first[:-1]] = len(coded.dictionary) + np.arange(len(own))
        words = coded.dictionary.to_pylist()
        pieces = [*map(" ".__add__, words), *own]
        if "" in words:
            # Two spaces leave an empty piece between them. Both go to the piece that follows, as a tokenizer may join them.
            between = place == words.index("")
            between[first[1:] - 1] = False
            at = np.flatnonzero(between)
            doubled, number = np.unique(place[at + 1], return_inverse=True)
            place[at], place[at + 1] = len(pieces), len(pieces) + 1 + number
            pieces += ["", *(" " + pieces[one] for one in doubled.tolist())]
        known = list(map(self.kept.get, pieces))
        new = [number for number, tokens in enumerate(known) if tokens is None]
        if len(self.kept) + len(new) > KEPT_PIECES:
            self.kept.clear()
        for number, tokens in zip(new, self.encode([pieces[i] for i in new]), strict=True):
            known[number] = tokens
            if len(pieces[number]) <= KEPT_LENGTH:
                self.kept[pieces[number]] = tokens
        return known, place, first

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        known, place, first = self.texts(texts)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        return np.add.reduceat(sizes[place], first[:-1]) if len(texts) else first[:0]

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The tokens of each text."""
        known, place, first = self.texts(texts)
        for start, stop in zip(first.tolist(), first[1:].tolist(), strict=False):
            yield np.frombuffer(b"".join([known[i] for i in place[start:stop].tolist()]), "<u4")


@functools.lru_cache(1)
def encoder(path: str) -> Encoder:
    """The tokenizer at ``path``; a Python worker keeps it, with the pieces it has met, for its next tasks."""
    return Encoder(path)
