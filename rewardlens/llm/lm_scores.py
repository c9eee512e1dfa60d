"""Scores of documents under a language model of the corpus itself.

A word's probability mixes how often it follows the word before it with how often it occurs at all. All that
grows with the corpus stays in shards. Each task sends the words of its documents, once for each document, to
the shards of these words. How often the words before them occur is counted in shards of its own, and sent to
each shard that needs it. A shard counts the training documents among its words, builds its part of the model
as a trie, looks all of them up, and returns a partial sum for each document.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rewardlens.llm.chunks import slices
from rewardlens.llm.ngram_trie import Trie

# Groups of words, the most frequent of each of which may be dealt out.
GROUPS = 1 << 14
# Share of a prediction that comes from the word alone, and what absolute discounting takes off each count for new words.
ALONE, DISCOUNT = 0.6, 0.5
# A word with at least this share of all tokens is dealt out by its contexts too.
FREQUENT = 1 / 2048
# Pairs that are looked up at once.
AT_ONCE = 1 << 17
SEED = 42
END = np.uint64(xxh64_intdigest("\n", SEED))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def corpus_counts(docs: DataFrame, held_out: int, fold: int) -> tuple[int, int, dict[int, int]]:
    """Of the training texts: tokens, distinct tokens, and the frequent words with their counts."""
    training = docs.filter(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % held_out != fold)
    split = F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), r"[\x20\x09-\x0D]+")
    words = training.select(F.explode(split).alias("word")).filter("word != ''").groupBy(F.xxhash64("word").alias("word")).count()
    groups = words.groupBy(F.pmod("word", F.lit(GROUPS)).alias("group")).agg(
        F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("types"), F.max(F.struct("count", "word")).alias("top")
    )
    rows, ends = groups.collect(), training.count()
    tokens = sum(row["tokens"] for row in rows) + ends
    frequent = {row["top"]["word"] % (1 << 64): row["top"]["count"] for row in rows if row["top"]["count"] >= FREQUENT * tokens}
    return tokens, sum(row["types"] for row in rows) + (ends > 0), frequent | ({int(END): ends} if ends else {})


def packed(names: list[str], kind: pa.DataType, key: int, values: tuple) -> pa.RecordBatch:
    """A row of a key and of compressed arrays, which many small numbers take up far less room in than as rows."""
    return pa.record_batch([pa.array([key], kind), pa.array([zstandard.compress(pickle.dumps(values), 1)])], names)


def unpacked(raw: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(raw))


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The values of each key, of packed rows in the order of their keys."""
    rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    for key, some in groupby(rows, itemgetter(0)):
        yield key, (unpacked(raw) for _, raw in some)


def small(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max())))


def spread(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash."""
    return ((hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def score_documents(docs: DataFrame, held_out: int = 7, fold: int = 2) -> DataFrame:
    """Scores all whole texts; those whose CRC-32 of the id leaves ``fold`` modulo ``held_out`` teach the model nothing.

    Tokens are runs of characters other than white space, A-Z lower-cased, and one end. Returns doc_id, held_out,
    n_tokens, n_known (tokens that training texts have), train_tokens, base_score (log10 with add-one word counts)
    and score (the model's log10 probability of the text). Repeated rows are scored, and counted, each for itself.
    """
    total, types, frequent = corpus_counts(docs, held_out, fold)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = np.array(sorted(frequent), np.uint64)
    common_counts = np.array([frequent[word] for word in common.tolist()], np.int64)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Ids, which of them teach, and hashes of words; then of each word after another in a document: both, the document, how often, and the shard."""
        for ids, texts in slices(batches):
            lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
            flat = lists.flatten()
            coded = pc.dictionary_encode(flat)
            hashes = np.array([*(xxh64_intdigest(word, SEED) for word in coded.dictionary.to_pylist()), END], np.uint64)
            real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
            doc = np.append(np.asarray(pc.list_parent_indices(lists))[real], np.arange(len(texts)))
            word = np.append(coded.indices.to_numpy(zero_copy_only=False)[real], np.full(len(texts), len(hashes) - 1))
            order = np.argsort(doc, kind="stable")
            doc, word = doc[order], word[order].astype(np.int64)
            # A text starts after the end of another one.
            context = np.append(len(hashes) - 1, word[:-1])
            # A word, its context and the document make one number, so that a plain sort brings equal ones together.
            keys, count = np.unique((word * len(hashes) + context) * len(texts) + doc, return_counts=True)
            keys, doc = np.divmod(keys, len(texts))
            word, context = np.divmod(keys, len(hashes))
            split = np.isin(hashes, common)[word]
            shard = spread(hashes[word] + np.where(split, hashes[context], 0).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), shards)
            doc_ids = ids.to_pylist()
            teaches = np.array([zlib.crc32(str("" if doc_id is None else doc_id).encode()) % held_out != fold for doc_id in doc_ids])
            yield doc_ids, teaches, hashes, word, context, doc, count, shard

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """To the shard that counts a context: how often training texts have it here, and the shards that need its total."""
        for _, teaches, hashes, _, context, doc, count, shard in dealt(batches):
            learnt = teaches[doc]
            counts = np.bincount(context[learnt], count[learnt], len(hashes)).astype(np.int64)
            before, asker = np.divmod(np.unique(context * shards + shard), shards)
            home = spread(hashes[before], shards)
            order = np.argsort(home, kind="stable")
            before, asker = before[order], asker[order]
            bounds = np.searchsorted(home[order], np.arange(shards + 1))
            for number in np.flatnonzero(np.diff(bounds)).tolist():
                part = slice(bounds[number], bounds[number + 1])
                own, size = np.unique(before[part], return_counts=True)
                yield packed(["shard", "words"], pa.int32(), number, (hashes[own], *map(small, (counts[own], size, asker[part]))))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """To each shard that needs them: contexts and how often training texts have them."""
        for _, parts in by_key(batches):
            names, counts, sizes, askers = map(np.concatenate, zip(*parts, strict=True))
            names, place = np.unique(names, return_inverse=True)
            totals = np.bincount(place, counts).astype(np.int64)
            asker, place = np.divmod(np.unique(askers.astype(np.int64) * len(names) + np.repeat(place, sizes)), len(names))
            bounds = np.searchsorted(asker, np.arange(shards + 1))
            for number in np.flatnonzero(np.diff(bounds)).tolist():
                part = place[bounds[number] : bounds[number + 1]]
                yield packed(["shard", "words"], pa.int32(), number, (None, names[part], small(totals[part])))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId() << 40, 0
        for doc_ids, teaches, hashes, word, context, doc, count, shard in dealt(batches):
            order = np.argsort(shard, kind="stable")
            word, context, doc, count = (column[order] for column in (word, context, doc, count))
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            for number in np.flatnonzero(np.diff(bounds)).tolist():
                part = slice(bounds[number], bounds[number + 1])
                here, local = np.unique(doc[part], return_inverse=True)
                own, size = np.unique(word[part], return_counts=True)
                before, place = np.unique(context[part], return_inverse=True)
                numbers = map(small, (here, size, place, local, count[part]))
                yield packed(["shard", "words"], pa.int32(), number, (task + row, teaches[here], hashes[own], *numbers, hashes[before]))
            yield packed(["shard", "words"], pa.int32(), 0, (task + row, doc_ids))
            row += len(doc_ids)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in by_key(batches):
            parts, totals = [], []
            for part in some:
                if len(part) == 2:  # the ids of a group of documents only pass through
                    yield packed(["docs", "sums"], pa.int64(), part[0], part)
                else:
                    (totals if part[0] is None else parts).append(part)
            if parts:
                yield from scored(parts, totals)

    def scored(parts: list[tuple], totals: list[tuple]) -> Iterator[pa.RecordBatch]:
        groups = [(part[0], part[3]) for part in parts]
        offset = np.cumsum([0, *(len(here) for _, here in groups)])
        teaches = np.concatenate([part[1] for part in parts])
        # A frequent word is known in all shards, whether or not a training text sent it here.
        hashes, word = np.unique(np.concatenate([part[2] for part in parts] + [common]), return_inverse=True)
        word = np.repeat(word[: len(word) - len(common)], np.concatenate([part[4] for part in parts]))
        contexts, place = np.unique(np.concatenate([part[8] for part in parts]), return_inverse=True)
        starts = np.cumsum([0, *(len(part[8]) for part in parts)])
        context = np.concatenate([place[start:stop].astype(np.int32)[part[5]] for part, start, stop in zip(parts, starts, starts[1:], strict=False)])
        # Each context's total comes from the one shard that counts it; those that no training text has stay 0.
        context_total = np.zeros(len(contexts), np.int64)
        for _, names, counts in totals:
            context_total[np.searchsorted(contexts, names)] = counts
        doc = np.concatenate([part[6].astype(np.int32) + np.int32(start) for part, start in zip(parts, offset, strict=False)])
        count = np.concatenate([part[7] for part in parts])
        parts.clear()
        totals.clear()
        pairs, pair = np.unique(word * len(contexts) + context, return_inverse=True)
        del word, context, place

        pair_count = np.bincount(pair, count * teaches[doc], len(pairs))
        pair_word, pair_context = np.divmod(pairs, len(contexts))
        word_count = np.bincount(pair_word, pair_count, len(hashes))
        word_count[np.searchsorted(hashes, common)] = common_counts

        known, learnt = word_count > 0, pair_count > 0
        alone = (word_count - DISCOUNT) / max(1, total)
        mixed = ALONE * alone[pair_word[learnt]] + (1 - ALONE) * pair_count[learnt] / context_total[pair_context[learnt]]
        place = (np.cumsum(known) - 1)[pair_word[learnt]] * len(contexts) + pair_context[learnt]
        trie = Trie(hashes[known], np.log10(alone[known]), place.astype(np.uint64), np.log10(mixed), len(contexts))
        unknown = np.log10(DISCOUNT * types / total) if total else 0.0
        logs = np.concatenate([
            trie.score(hashes[pair_word[i : i + AT_ONCE]], pair_context[i : i + AT_ONCE], unknown, np.log10(ALONE)) for i in range(0, len(pairs), AT_ONCE)
        ])
        # After a context that no training text has, the word alone decides.
        logs -= np.log10(ALONE) * (context_total[pair_context] == 0)
        seen = word_count[pair_word]
        weights = (count, count * (seen > 0)[pair], count * np.log10(seen + 1)[pair], count * logs[pair])
        sums = np.array([np.bincount(doc, weight, offset[-1]) for weight in weights])
        for (docs_, here), start, stop in zip(groups, offset, offset[1:], strict=False):
            n_tokens, n_known, base, score = sums[:, start:stop]
            yield packed(["docs", "sums"], pa.int64(), docs_, (here, n_tokens.astype(np.uint32), n_known.astype(np.uint32), base, score.astype(np.float32)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in by_key(batches):
            yield added(list(parts))

    def added(parts: list[tuple]) -> pa.RecordBatch:
        doc_ids = next(part[1] for part in parts if len(part) == 2)
        sums = np.zeros((4, len(doc_ids)))
        for part in parts:
            if len(part) > 2:
                sums[:, part[0]] += part[1:]
        columns = [pa.array(doc_ids, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])]
        return pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "base", "score"])

    texts, message = docs.select(F.col("doc_id").cast("long"), "text"), "shard int, words binary"
    requests = texts.mapInArrow(asked, message).repartition(shards, "shard").sortWithinPartitions("shard")
    blocks = texts.mapInArrow(sent, message).unionByName(requests.mapInArrow(answered, message))
    gathered = blocks.repartition(shards, "shard").sortWithinPartitions("shard")
    partial = gathered.mapInArrow(summed, "docs long, sums binary").repartition(shards, "docs").sortWithinPartitions("docs")
    scores = partial.mapInArrow(whole, "doc_id long, n_tokens long, n_known long, base double, score double")
    return scores.select(
        "doc_id",
        (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % held_out == fold).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + types + 1)))).alias("base_score"),
        "score",
    )
