"""Licenses, versions, language-model scores, toxicity, near duplicates and benchmark passages against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from conftest import data_root
from xxhash import xxh64_intdigest

from rewardlens.llm import lm_scores
from rewardlens.llm.decontamination import benchmark_passages, closest, without_passages
from rewardlens.llm.license_scan import COVER, GAP, NOTICES, PHRASES, license_labels
from rewardlens.llm.lm_scores import score_documents
from rewardlens.llm.ngram_trie import Rising
from rewardlens.llm.simhash import links, near_duplicates, without_near_duplicates
from rewardlens.llm.toxicity import distinct_rows, labelled_sample, toxicity, without_toxic
from rewardlens.llm.version_sketches import difference, digests, version_fingerprints


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_license_phrases(docs, texts):
    got = by_id(license_labels(docs))
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [place for place, _ in places]
        row = got[doc_id]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {*row["base_labels"].split(",")} <= {*row["labels"].split(","), ""} and 0 <= row["score"] <= 1


def test_license_notice_with_a_word_put_in(docs):
    assert [row["labels"] for row in license_labels(docs.filter("text LIKE '%free of any%'")).collect()] == ["mit"]


def test_license_notices_against_plain_search(spark):
    """Made up: notices with words replaced, put in and left out, some rows twice. A label needs enough of its runs near one place."""
    random = np.random.default_rng(3)
    rows = []
    for number in range(150):
        notice = list(NOTICES)[number % len(NOTICES)].split()
        for _ in range(random.integers(0, 5)):
            at = int(random.integers(len(notice)))
            notice[at : at + int(random.integers(2))] = ["w"] * int(random.integers(2))
        rows.append((number, " ".join(["x", "y"] * int(random.integers(5)) + notice + ["z"])))
    got = by_id(license_labels(spark.createDataFrame(rows + rows[:50], "doc_id long, text string")))
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words, labels = text.split(), set()
        for notice, label in [*PHRASES.items(), *NOTICES.items()]:
            own = notice.split()
            width = min(3, len(own))
            places = sorted({(i - j, j) for i in range(len(words) - width + 1) for j in range(len(own) - width + 1) if words[i : i + width] == own[j : j + width]})
            groups, last = [], None
            for start, at in places:
                if last is None or (start != last if notice in PHRASES else start - last > GAP):
                    groups.append(set())
                groups[-1].add(at)
                last = start
            cover = max((len({at + i for at in group for i in range(width)}) / len(own) for group in groups), default=0)
            if cover >= (1 if notice in PHRASES else COVER):
                labels.add(label)
        assert {*got[doc_id]["labels"].split(",")} - {""} == labels, text


def test_license_notices_of_ones_own(spark):
    notices = spark.createDataFrame([("You may cook, but not sell, this Soup.", "soup", False)], "text string, label string, phrase boolean")
    docs = spark.createDataFrame([(1, "you may cook but not sell this soup"), (2, "all rights reserved"), (3, None)], "doc_id long, text string")
    assert {row["doc_id"]: row["labels"] for row in license_labels(docs, notices).collect()} == {1: "soup", 2: "", 3: ""}


def test_license_phrases_in_a_very_long_text(spark):
    """Five million characters with a hundred thousand phrases."""
    text = "all rights reserved, and that is all there is to say. " * 100_000
    row = license_labels(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (1_100_000, 100_000, 0, 1_099_989)


def test_versions(docs, texts):
    got, order = by_id(version_fingerprints(docs)), sorted(texts, reverse=True)
    assert got.keys() == texts.keys()
    prints = {}
    for doc_id, following in zip(order, [*order[1:], order[0]], strict=True):
        text, row = texts[doc_id], got[doc_id]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + texts[following][:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = ({*digests(x).tolist()} for x in (text, edited, texts[following]))
        assert row["near_edited"] == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
        assert row["near_next"] == pytest.approx(2 * len(a & c) / (len(a) + len(c)) if a or c else 1)
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]


def test_difference_grows_the_sketch_until_it_fits():
    a, b = np.arange(1, 900, dtype=np.uint64), np.arange(500, 1200, dtype=np.uint64)
    mine, theirs = difference(a, b)
    assert sorted(mine.tolist()) == list(range(1, 500)) and sorted(theirs.tolist()) == list(range(900, 1200))


def test_language_model(docs, texts):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), "\n"] for i, text in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}

    def context(some, at):
        return some[at - 1] if at else "\n"

    words = Counter(word for i, some in tokens.items() if not held[i] for word in some)
    pairs = Counter((context(some, at), word) for i, some in tokens.items() if not held[i] for at, word in enumerate(some))
    after = Counter()
    for (before, _), n in pairs.items():
        after[before] += n
    total, types = sum(words.values()), len(words)

    def chance(before, word):
        """All unknown words together have one share."""
        alone = (words[word] - lm_scores.DISCOUNT if word in words else lm_scores.DISCOUNT * types) / total
        return lm_scores.ALONE * alone + (1 - lm_scores.ALONE) * pairs[before, word] / after[before] if before in after else alone

    for before in ("\n", next(iter(words)), "a word that no text has"):
        assert sum(chance(before, word) for word in [*words, None]) == pytest.approx(1)
    for i, row in by_id(score_documents(docs)).items():
        base = sum(math.log10((words[word] + 1) / (total + types + 1)) for word in tokens[i])
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(tokens[i]), total)
        assert row["n_known"] == sum(word in words for word in tokens[i]) and row["base_score"] == pytest.approx(base)
        score = sum(math.log10(chance(context(tokens[i], at), word)) for at, word in enumerate(tokens[i]))
        assert row["score"] == pytest.approx(score, abs=2e-4 * len(tokens[i]))


def test_each_word_is_a_context_of_its_own(spark):
    # Made-up words: among 40,000 different ones, many agree in any few bits of their hashes.
    texts = [" ".join(f"a{i} b{i}" for i in range(start, start + 100)) for start in range(0, 20_000, 100)]
    rows = by_id(score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    total = rows[0]["train_tokens"]
    taught = [i for i, row in rows.items() if not row["held_out"]]
    alone = lm_scores.ALONE * (1 - lm_scores.DISCOUNT) / total
    start = math.log10(alone + (1 - lm_scores.ALONE) / len(taught))
    end = math.log10(lm_scores.ALONE * (len(taught) - lm_scores.DISCOUNT) / total + 1 - lm_scores.ALONE)
    for i in taught:
        assert rows[i]["score"] == pytest.approx(start + 199 * math.log10(alone + 1 - lm_scores.ALONE) + end, abs=0.05)


@pytest.mark.parametrize("values", [[], [0], [7], [0, 1, 2, 3], [5, 2**40, 2**63 + 1, 2**64 - 1], [*range(0, 9000, 7)]])
def test_rising_numbers_are_found(values):
    numbers = np.array(values, np.uint64)
    asked = np.unique(np.concatenate([numbers, numbers + np.uint64(1), np.array([0, 3, 2**50], np.uint64)]))
    assert Rising(numbers).find(asked).tolist() == [values.index(x) if x in values else -1 for x in asked.tolist()]


def test_toxicity_on_held_out_documents(spark):
    # Made-up posts: the insult "zorgle..." is known from labels only.
    posts = [(i, f"word{i} plain{i * 7 % 50} " + ("zorglehead" if i % 10 == 0 else "idiot" if i % 10 == 1 else "nice day") + f" tail{i % 90}") for i in range(900)]
    docs = spark.createDataFrame([*posts, (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 < 2)) for i in range(900)], "doc_id long, toxic int")
    rows = by_id(toxicity(docs, labels))
    assert all(rows[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i in rows)
    assert [rows[i]["predicted"] for i in range(900)] == [int(i % 10 < 2) for i in range(900)] and rows[5000]["predicted"] == 0
    assert without_toxic(docs, labels).count() == 721
    untaught = by_id(toxicity(docs, labels.limit(0)))
    assert untaught[1]["predicted"] == 1 and untaught[2]["predicted"] == 0


def test_insults_of_all_languages_count_without_labels(spark):
    # Made-up posts.
    posts = ["you moron", "du Arschloch!", "quel connard.", "eres un gilipollas", "der nette Hund", "un retard de dix minutes"]
    docs = spark.createDataFrame([*enumerate(posts)], "doc_id long, text string")
    rows = by_id(toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert [rows[i]["predicted"] for i in range(6)] == [1, 1, 1, 1, 0, 0]


def test_shouting_that_goes_with_toxic_labels(spark):
    # Made-up posts that differ only in how they are written.
    def post(i):
        text = f"word{i} plain{i * 7 % 50} nice day tail{i % 90}"
        return text.upper() if i % 20 == 0 else text.replace(" ", "$$$ ") if i % 20 == 1 else text

    docs = spark.createDataFrame([(i, post(i)) for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 < 2)) for i in range(900)], "doc_id long, toxic int")
    rows = by_id(toxicity(docs, labels))
    assert [rows[i]["predicted"] for i in range(900)] == [int(i % 20 < 2) for i in range(900)]


def test_a_repeated_id_teaches_once(spark):
    docs = spark.createDataFrame([(i % 2 + 1, f"text {i}") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert [tuple(row) for row in labelled_sample(docs, labels, 1000).collect()] == [("text 0", 0), ("text 1", 1)]


def test_only_near_copies_teach_once():
    # Made-up word sets: the same long words are in many unrelated texts.
    common = {f"everywhere{i}" for i in range(12)}
    bags = [common | {f"w{row}x{i}" for i in range(30)} for row in range(20)]
    copies = [{*sorted(bag)[1:], "other"} for bag in bags]
    assert distinct_rows([*bags, *copies, {"a", "b"}, {"a", "c"}, {"b", "a"}]) == [*range(20), 40, 41]


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def components(prints, radius):
    """The smallest id that links reach, by visiting neighbours."""
    out = {}
    for start in sorted(prints):
        todo = [] if start in out else [start]
        while todo:
            here = todo.pop()
            out[here] = start
            todo += [i for i in prints if i not in out and (prints[i] ^ prints[here]).bit_count() <= radius and not out.update({i: start})]
    return out


def test_near_duplicates(docs, texts):
    prints = {i: simhash(text) for i, text in texts.items()}
    rows = by_id(near_duplicates(docs))
    assert {i: row["fingerprint"] % (1 << 64) for i, row in rows.items()} == prints
    assert {i: row["component_id"] for i, row in rows.items()} == components(prints, 2)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(row["doc_id"] for row in left.collect()) == sorted({*components(prints, 2).values()})


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: two that share an id, one of them with a copy under a smaller id, and copies without an id.
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd")
    rows = [(5, a), (5, b), (3, b), (None, c), (None, c), (None, a), (0, d), (None, d)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(left) == 4 and {*map(tuple, left)} == {(0, d), (3, b), (5, a), (None, c)}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_links_join_the_same_groups(radius):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (12, 90, 3), dtype=np.uint64), axis=2)
    prints = np.unique(base[:, None] ^ flips)
    u, v = links(np.zeros(len(prints), np.int64), prints, radius)
    group = {i: i for i in range(len(prints))}
    for a, b in zip(u.tolist(), v.tolist(), strict=True):
        group[a] = b
    assert group == components(dict(enumerate(prints.tolist())), radius)


def test_benchmark_passages(spark):
    # Made-up documents: an exact passage, one with a few letters changed, and one with too many.
    item = "the quick brown fox jumps over the lazy dog and then runs away from all of the other animals"
    near, far = item.replace("quick", "quack").replace("lazy", "lzy"), item.replace("brown fox jumps over", "green pig climbs under")
    rows = [(1, f"Before. {item.upper()}\n after"), (2, f"a {near} b"), (3, f"a {far} b"), (4, None), (5, ""), (6, item[:60])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(9, item), (9, item), (8, None), (None, "x")], "item_id long, text string")
    # The item "x" has no id, and is a letter of "fox" but the whole of one text.
    docs = docs.unionByName(spark.createDataFrame([(7, " X\n")], "doc_id long, text string"))
    found = {tuple(row)[:3] for row in benchmark_passages(docs, tests).collect()}
    assert found == {(1, 9, 0), (2, 9, 2), (7, None, 0)}
    assert sorted(row["doc_id"] for row in without_passages(docs, tests).collect()) == [3, 4, 5, 6]
    assert benchmark_passages(docs, tests.limit(0)).count() == 0


def edit_distance(a, b):
    row = [*range(len(b) + 1)]
    for i, letter in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (letter != other))
    return row[-1]


def test_closest_is_the_smallest_edit_distance_to_whole_words():
    assert closest("no", "i know a notebook. enough", 0) is None
    assert closest("no", "say no.", 0) == (0, 6)
    random = np.random.default_rng(5)
    for _ in range(300):
        text, passage = ("".join(random.choice(list("ab ."), size, p=[0.4, 0.3, 0.2, 0.1])) for size in (18, 6))
        cuts = [place for place in range(len(text) + 1) if place in (0, len(text)) or not text[place - 1 : place + 1].isalnum()]
        want = min(edit_distance(passage, text[a:b]) for a in cuts for b in cuts if a < b)
        got = closest(passage, text, 3)
        assert (got[0] if got else None) == (want if want <= 3 else None), (text, passage)


def test_passages_planted_in_documents(spark, texts):
    """Real texts with items put in, some with edits: those within the allowed share are found, and no others."""
    random, share = np.random.default_rng(6), 0.05
    sources = [text.split() for text in texts.values() if len(text.split()) > 80][:40]
    items = [(number, " ".join(words[20:32])) for number, words in enumerate(sources)]
    docs, want = [], set()
    for number, item in items:
        letters = list(item)
        for place in random.choice(len(letters), int(random.integers(0, 8)), replace=False):
            letters[place] = "#"
        docs.append((number, " ".join(["before", "it", "".join(letters), "after"])))
        if edit_distance(item.lower(), "".join(letters).lower()) <= int(len(item) * share):
            want.add(number)
    rows = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {row["doc_id"] for row in benchmark_passages(*rows, share).collect() if row["doc_id"] == row["item_id"]}
    assert got == want and 0 < len(want) < len(items)



@pytest.mark.parametrize("job", [license_labels, version_fingerprints, score_documents, near_duplicates, without_near_duplicates])
def test_no_documents(job, empty):
    assert job(empty).collect() == []


def test_odd_tables_run(spark):
    folder = data_root() / "odd"
    docs, labels, benchmark = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels", "benchmark"))
    rows = docs.count()
    assert toxicity(docs, labels).count() == score_documents(docs).count() == near_duplicates(docs).count() == version_fingerprints(docs).count() == rows
    assert benchmark_passages(docs, benchmark).count() >= 0
