"""Toxicity scores by weak supervision.

Many simple voters look for insults, and for words, word beginnings and kinds of shouting that go with toxic
labels. A generative model estimates from their agreement how often each is right, with voters that
repeat each other counting less, and gives every sampled document a probability. A linear classifier
over the same signs learns these probabilities and scores all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Container, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xxhash import xxh32_intdigest

from rewardlens.llm.chunks import filtered, slices

# Insults that vote from the start, whatever the labels say: common ones of English, German, French and Spanish
# that are hardly ever meant otherwise.
INSULTS = (
    *("idiot", "idiots", "moron", "morons", "stupid", "imbecile", "dumbass", "asshole", "assholes", "bastard", "bitch"),
    *("scum", "scumbag", "loser", "losers", "dickhead", "motherfucker", "fucker", "wanker", "cunt", "whore", "douchebag"),
    *("dimwit", "halfwit", "shithead", "idioten", "arschloch", "arschlöcher", "wichser", "hurensohn", "schlampe", "fotze"),
    *("vollidiot", "trottel", "dummkopf", "schwachkopf", "drecksau", "missgeburt", "mistkerl", "abschaum", "blödmann"),
    *("connard", "connards", "connasse", "salope", "salaud", "enculé", "imbécile", "abruti", "crétin", "enfoiré", "pétasse"),
    *("idiote", "trouduc", "idiota", "idiotas", "imbécil", "estúpido", "estúpida", "gilipollas", "cabrón", "pendejo"),
    *("puta", "hijueputa", "maricón", "malnacido"),
)
# Labelled documents that the voters and the classifier learn from, at most, unless the caller says otherwise.
LABELLED_SAMPLE = 6_000
# A new voter must be in so many toxic documents, in such a share of them, and so many times as often as in clean ones.
SUPPORT, SHARE, LIFT = 4, 0.01, 100.0
# Share of their distinct words that two near copies have in common.
NEAR_COPY = 0.8
# Kinds of shouting, by patterns whose matches are counted in the text as it was written: a name that no word can
# have, what is counted, out of what, and the least share.
SHOUTING = (
    ("mostly capitals", r"\p{Lu}", r"\p{L}", 0.5),
    ("marks after many words", r"[!?#$%&*@]{2,}", r"\S+", 0.2),
)
# Letters of the word beginnings that are features beside whole words.
STEMS = range(3, 9)


def features(word: str) -> set[str]:
    """A word as its own feature, and its beginnings."""
    return {word, *(word[:size] + "*" for size in STEMS if len(word) > size)}


def words(text: str) -> set[str]:
    """The distinct lower-cased words of a text, without punctuation around them."""
    return {word.strip(PUNCTUATION) for word in text.lower().split()} - {""}


PUNCTUATION = ".,;:!?\"'()[]{}|*%$&#-_"


def shouting(texts: pa.Array, names: Container[str]) -> dict[str, np.ndarray]:
    """For each kind of shouting in ``names``: which texts have it."""
    found = {}
    for name, pattern, of, share in SHOUTING:
        if name in names:
            some, every = (pc.count_substring_regex(texts, x).to_numpy(zero_copy_only=False) for x in (pattern, of))
            found[name] = (some > 0) & (some >= share * every)
    return found


def label_model(votes: np.ndarray, prior: float) -> np.ndarray:
    """Probability of being toxic for each row of 0/1 ``votes``, by expectation maximization without labels.

    A voter that stays silent says nothing; that all are silent is a vote of its own. Voters that agree more
    than the estimated truth explains share their weight where they vote together.
    """
    silent = ~votes.any(1)
    belief = np.where(silent, prior / 10, 0.9)
    for _ in range(25):
        toxic, clean = belief.sum() + 1, (1 - belief).sum() + 1
        hit, slip = (belief @ votes + 0.5) / toxic, ((1 - belief) @ votes + 0.05) / clean
        residual = votes - (belief[:, None] * hit + (1 - belief)[:, None] * slip)
        spread = np.sqrt((residual**2).mean(0)) + 1e-9
        together = np.clip((residual.T @ residual) / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        quiet = np.log((belief[silent].sum() + 0.5) / toxic) - np.log(((1 - belief)[silent].sum() + 0.5) / clean)
        evidence = np.where(silent, quiet, (votes * np.log(hit / slip) / np.maximum(votes @ together, 1)).sum(1))
        belief = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def distinct_rows(bags: list[Collection[str]]) -> list[int]:
    """Rows whose words are not nearly the same as those of an earlier row that stays.

    Only rows that share one of three samples of their long words are compared, as near copies do; of short texts,
    those with the same words.
    """
    alike: dict[tuple[int, int], list[int]] = defaultdict(list)
    rows = []
    for row, bag in enumerate(bags):
        hashes = [xxh32_intdigest(word) for word in bag if len(word) > 6]
        if len(hashes) < 8:
            signs = {(3, xxh32_intdigest(" ".join(sorted(bag))))}
        else:
            signs = {(0, min(hashes)), (1, max(hashes)), (2, min(x * 0x9E3779B1 % (1 << 32) for x in hashes))}
        own = set(bag)
        if not any(near_copies(own, bags[other]) for other in set().union(*(alike[sign] for sign in signs))):
            rows.append(row)
            for sign in signs:
                alike[sign].append(row)
    return rows


def near_copies(a: set[str], b: Collection[str]) -> bool:
    """Whether two texts share at least NEAR_COPY of the distinct words that either has."""
    fewer, more = sorted((len(a), len(b)))
    return fewer >= NEAR_COPY * more and (both := len(a.intersection(b))) >= NEAR_COPY * (fewer + more - both)


def train(texts: list[str], toxic: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of features, and the bias, from labelled texts. Of texts that are near copies, one counts."""
    if not len(texts):
        return dict.fromkeys(INSULTS, 6.0), -3.0
    same: dict[str, str] = {}
    bags = [tuple(same.setdefault(word, word) for word in words(text)) for text in texts]
    own = distinct_rows(bags)
    toxic = toxic[own]
    n_bad, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    least = max(SUPPORT, SHARE * n_bad)
    # Only signs that are in enough toxic texts can become voters; the many others are not kept for each text.
    often = Counter()
    for row, label in zip(own, toxic, strict=True):
        often.update(set().union(*map(features, bags[row])) if label else ())
    often = {*INSULTS, *(name for name, n in often.items() if n >= least)}
    signs = {word: some for word in same if (some := features(word) & often)}
    found = [set().union(*(signs[word] for word in bags[row] if word in signs)) for row in own]
    for name, loud in shouting(pa.array([texts[row] for row in own], pa.large_string()), {kind[0] for kind in SHOUTING}).items():
        for row in np.flatnonzero(loud).tolist():
            found[row].add(name)
    seen, bad = Counter(), Counter()
    for some, label in zip(found, toxic, strict=True):
        seen.update(some)
        bad.update(some if label else ())
    new = [name for name, n in bad.items() if n >= least and n / n_bad >= LIFT * (seen[name] - n + 0.5) / n_clean]
    voters = dict.fromkeys([*INSULTS, *sorted(new)])
    number = {name: place for place, name in enumerate(voters)}
    votes = np.zeros((len(found), len(number)))
    for row, some in enumerate(found):
        votes[row, [number[name] for name in some & number.keys()]] = 1
    belief = label_model(votes, n_bad / (n_bad + n_clean))
    # Logistic regression on the beliefs, by Newton steps; a penalty keeps the weights small.
    inputs = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.append(np.full(len(number), 0.1), 1e-3)
    weights = np.zeros(len(penalty))
    for _ in range(15):
        score = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = inputs.T @ (inputs * (score * (1 - score) + 1e-4)[:, None]) + np.diag(penalty)
        weights += np.clip(np.linalg.solve(curve, inputs.T @ (belief - score) - penalty * weights), -2, 2)
    return dict(zip(number, weights[:-1].tolist(), strict=True)), float(weights[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, held_out: int = 5, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """Text and label of up to ``sample`` documents, none of them held out; the same ones each time.

    Of rows that repeat an id, the first text in alphabetical order counts.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().distinct()
    known = known.filter(F.crc32(F.col("doc_id").cast("string")) % held_out != 0)
    known = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")
    return rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id", "toxic").select("text", "toxic")


class Scorer:
    """The trained classifier, for columns of text."""

    def __init__(self, docs: DataFrame, labels: DataFrame, held_out: int, sample: int):
        known = labelled_sample(docs, labels, held_out, sample).toPandas()
        self.weights, self.bias = train(known["text"].fillna("").tolist(), known["toxic"].to_numpy(dtype=np.int64))
        self.signs = {name[:3] for name in self.weights}

    def scores(self, texts: pa.Array) -> np.ndarray:
        lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        coded = pc.dictionary_encode(lists.flatten())
        marks = {
            place: some
            for place, word in enumerate(coded.dictionary.to_pylist())
            if (plain := word.strip(PUNCTUATION))[:3] in self.signs and (some := features(plain) & self.weights.keys())
        }
        row, place = np.asarray(pc.list_parent_indices(lists)), coded.indices.to_numpy(zero_copy_only=False)
        known = np.zeros(len(coded.dictionary), bool)
        known[list(marks)] = True
        in_text: dict[int, set[str]] = defaultdict(set)
        for at in np.flatnonzero(known[place]).tolist():
            in_text[row[at]] |= marks[place[at]]
        for name, loud in shouting(texts, self.weights).items():
            for at in np.flatnonzero(loud).tolist():
                in_text[at].add(name)
        sums = np.full(len(texts), self.bias)
        for number, some in in_text.items():
            sums[number] += sum(self.weights[name] for name in sorted(some))
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def toxicity(docs: DataFrame, labels: DataFrame, held_out: int = 5, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of at least 0.5) for each row.

    Documents whose CRC-32 of the id is a multiple of ``held_out`` never teach the model, and at most ``sample``
    others do. An empty or NULL
    text gets the score of a text without any sign; without labels only the built-in insults count.
    """
    scorer = Scorer(docs, labels, held_out, sample)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            yield pa.record_batch([ids, pa.array(scorer.scores(texts))], ["doc_id", "score"])

    scores = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
    mod = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % held_out == 0
    return scores.select("doc_id", mod.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, held_out: int = 5, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not predicted to be toxic."""
    scorer = Scorer(docs, labels, held_out, sample)
    return filtered(docs, lambda texts: scorer.scores(texts) < 0.5)
