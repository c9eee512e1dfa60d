"""Hash-tree manifests, similar documents and token alignment against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rewardlens.llm import merkle, minhash, token_alignment
from rewardlens.llm.chunks import byte_letters


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf the runs on its way up with its place in them."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for start in starts:
            for at, leaves in enumerate(below[start : start + 16]):
                for one in leaves:
                    ways[one].append((nodes[start : start + 16], at))
        below = [sum(below[start : start + 16], []) for start in starts]
        nodes = [digest(*nodes[start : start + 16]) for start in starts]
    return nodes[0], ways


def plain_manifest(rows, received):
    by_source = {}
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        by_source.setdefault(row["source"], []).append(row)
    order = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))

    def leaf(row, text):
        return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))

    trees = [plain_tree([leaf(row, row["text"]) for row in by_source[source]]) for source in order]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    for source, (subroot, ways), top in zip(order, trees, tops, strict=True):
        for row, way in zip(by_source[source], ways, strict=True):
            node, siblings = leaf(row, received(row["text"])), []
            for run, at in [*way, *top]:
                siblings += run[:at] + run[at + 1 :]
                node = digest(*run[:at], node, *run[at + 1 :])
            yield row["doc_id"], (leaf(row, row["text"]), subroot, root, digest(*siblings), node, node == root)


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest(docs, levels):
    """With one level a task, trees take several rounds of appends."""
    source = F.expr("CASE WHEN doc_id % 3 = 0 THEN NULL WHEN doc_id % 50 = 1 THEN concat('é', doc_id) WHEN doc_id = 2 THEN '' ELSE 'a' END")
    table = docs.select("doc_id", "text", source.alias("source"), F.lit("en").alias("lang"), F.length("text").alias("n_chars"), F.lit(1).alias("tree"), F.lit(2).alias("root"))
    got = merkle.manifest(table, F.when(F.col("text").isNotNull(), F.regexp_replace("text", "^An", "an")), levels).collect()
    want = dict(plain_manifest(table.collect(), lambda text: "an" + text[2:] if text and text.startswith("An") else text))
    assert {row["doc_id"]: tuple(row[name] for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")) for row in got} == want
    assert len({row["verified"] for row in got}) == 2


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    one = merkle.manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert one["leaf"] == one["root"] == digest("1:1----") and one["proof_sha256"] == digest() and one["verified"]
    repeated = merkle.manifest(spark.createDataFrame([(None, "a", "x", 1, "t")] * 40 + [(7, "a", "x", 1, "t")], schema)).collect()
    assert len(repeated) == 41 and all(row["verified"] for row in repeated)
    assert len({row["root"] for row in repeated}) == 1 and len({row["leaf"] for row in repeated}) == 2


def word_runs(text, size):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, size):
    sets = {doc_id: word_runs(text, size) for doc_id, text in texts.items()}
    label = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {doc_id: new if one == old else one for doc_id, one in label.items()}
    return {doc_id: (len(sets[doc_id]), label[doc_id], label[doc_id] == doc_id) for doc_id in sets}


def chains(count):
    """Made up: each text differs from the one before it in two more words, so that only neighbours are alike."""
    words = [f"w{i}" for i in range(60)]
    for number in range(count):
        words[3 * number % 60] = f"n{number}"
        yield 20_000 - number, " ".join(words)


@pytest.mark.parametrize("room", [minhash.ROOM, 300])
def test_similar_documents(spark, docs, texts, room, monkeypatch):
    """With little room, clusters are compared tile by tile."""
    monkeypatch.setattr(minhash, "ROOM", room)
    monkeypatch.setattr(minhash, "TILE", minhash.TILE if room > 300 else 5)
    more = dict(chains(40))
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*more.items()], "doc_id long, text string"))
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"], row["kept"]) for row in minhash.similar_documents(both, size=2).collect()}
    want = plain_groups(texts | more, 2)
    assert got == want
    assert max(Counter(component for _, component, _ in want.values()).values()) > 10


def test_similar_documents_in_odd_rows(spark, empty):
    assert minhash.similar_documents(empty).count() == 0
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "A  b c"), (5, "x y z"), (9, "x y z"), (7, None), (8, " ")]
    got = minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert Counter((row["doc_id"], row["component_id"], row["kept"]) for row in got) == Counter(
        [(None, None, True), (3, 3, True), (3, 3, True), (5, 3, False), (5, 5, True), (9, 5, False), (7, 7, True), (8, 8, True)]
    )


def test_signatures_estimate_similarity():
    random = np.random.default_rng(0)
    for share in (0.5, 0.8, 0.95):
        common = int(2000 * share)
        values = random.integers(0, 1 << 63, 4000 - common).astype(np.uint64)
        a, b = minhash.signature(values[:2000]), minhash.signature(values[2000 - common :])
        assert abs(np.mean(a == b) - common / (4000 - common)) < 0.12


def test_whole_groups():
    keys = [1, 1, 2, 2, 2, 2, 3, 4, 4]
    batches = [pa.record_batch([pa.array(keys[at : at + 2], pa.int64())], ["key"]) for at in range(0, len(keys), 2)]
    parts = [table["key"].to_pylist() for table in minhash.whole_groups(iter(batches), "key")]
    assert sum(parts, []) == keys and sum(len({*part}) for part in parts) == 4


def plain_alignment(texts, ours, theirs):
    tokenizer, model = Tokenizer.from_file(ours), sentencepiece.SentencePieceProcessor(model_file=theirs)
    tokenizer.encode_special_tokens = True
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    groups = {}
    for doc_id, text in texts.items():
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        a_bytes = [bytes(value[letter] for letter in tokenizer.id_to_token(one)) for one in a]
        b_bytes = [bytes([int(model.id_to_piece(one)[1:-1], 16)]) if model.is_byte(one) else model.id_to_piece(one).replace("▁", " ").encode() for one in b]
        groups[doc_id] = []
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        a_ends, b_ends = (list(itertools.accumulate(map(len, side))) for side in (a_bytes, b_bytes))
        cuts = [(a_ends.index(end) + 1, b_ends.index(end) + 1) for end in sorted({*a_ends} & {*b_ends})]
        groups[doc_id] = [(a[i:k], b[j:m]) for (i, j), (k, m) in itertools.pairwise([(0, 0), *cuts])]
    links = {doc_id: [(left[-1], right[-1]) for left, right in some] for doc_id, some in groups.items()}
    count, best = Counter(itertools.chain(*links.values())), Counter()
    for (_, right), n in count.items():
        best[right] = max(best[right], n)
    for doc_id, some in groups.items():
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in some)
        sums = sum(len(left) for left, _ in some), sum(len(right) for _, right in some), len(some), len(some)
        own = links[doc_id]
        yield doc_id, (*sums, sum(count[link] == best[link[1]] for link in own), sum(count[link] for link in own), digest(written) if some else "")


def test_token_alignment(spark, docs, texts, empty):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    more = {20_000 + at: text for at, text in enumerate(["  a", "a ▁b", "a\nb\r\n c ", "<0x41> A <unk> <s>", "x  y  z "])}
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*more.items()], "doc_id long, text string"))
    got = {row["doc_id"]: tuple(row)[1:] for row in token_alignment.token_alignment(both, *files, chunk_bytes=1 << 16).collect()}
    assert got == dict(plain_alignment(texts | more, *files))
    assert token_alignment.token_alignment(empty, *files).count() == 0


def test_two_spaces_are_aligned_as_one_token(spark):
    """Made-up texts with letters that no token joins to a space, so that a tokenizer joins the two spaces instead."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = dict(enumerate(["23  Ⅷ and  Ⅷ", "a  ा b  c  ा", "end.  Next  one", "Ⅷ Ⅷ", "b  "]))
    rows = token_alignment.token_alignment(spark.createDataFrame([*texts.items()], "doc_id long, text string"), *files).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in rows} == dict(plain_alignment(texts, *files))
