"""Toxicity scores by weak supervision.

Many voters look at a text: each entry of a lexicon and each of a few patterns votes "toxic" where it
occurs and abstains elsewhere. The lexicon is a short list of insults, and the words and word stems
that labelled texts show to be used in toxic ones, whatever their language. A generative label model estimates how often every voter, the
human label among them, is right, and how far voters repeat each other; from that follows a
probability for each text of the training sample. A linear classifier learns these probabilities
from the votes and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.near_dup import near_duplicates
from firmlens.llm.text_arrays import blocks, byte_values, runs, span_hashes, utf8

INSULTS = (
    "clown", "coward", "creep", "degenerate", "disgusting", "dumb", "dumbass", "fool", "freak",
    "garbage", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "moron", "parasite",
    "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless",
)
# Threats and dismissals, in RE2 syntax.
PATTERNS = (
    r"(?i)\b(kill|hurt|destroy) (you|yourself)\b",
    r"(?i)\b(shut up|go to hell|drop dead|get lost)\b",
    r"(?i)\b(hate|despise) (you|them|all of you)\b",
)
# Labelled texts the model is fitted on at most.
TRAINING_TEXTS = 20_000
# Toxic texts that a mined word or stem is in at least.
LEAST_TEXTS = 3
# Lengths in bytes of the stems; 0 stands for the whole word.
STEMS = (0, 4, 5, 6, 7, 8, 9, 10)

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class ToxicityModel:
    entries: np.ndarray  # hashes of the lexicon's words and stems
    weights: np.ndarray  # one per entry, one per pattern, then the intercept

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        evidence = votes(texts, self.entries) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))


def word_entries(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, hash) of all words, then of the stems of each length; a stem is shorter than its word.

    Words are runs of letters; A-Z count as a-z.
    """
    data, offsets = utf8(texts)
    starts, ends = runs(_LETTERS[data], offsets)
    owner, values = np.searchsorted(offsets, starts, side="right") - 1, byte_values(data, lower=True)
    for length in STEMS:
        longer = ends - starts > length
        last = starts[longer] + length if length else ends
        # A word and an equal stem are different entries.
        yield owner[longer], span_hashes(values, starts[longer], last) ^ np.uint64(length > 0)


def votes(texts: pa.Array, entries: np.ndarray) -> np.ndarray:
    """1 where a text holds an entry or pattern."""
    order = np.argsort(entries)
    found = np.zeros((len(texts), len(entries) + len(PATTERNS)))
    for owner, hashes in word_entries(texts):
        place = np.minimum(np.searchsorted(entries[order], hashes), len(entries) - 1)
        hit = entries[order][place] == hashes
        found[owner[hit], order[place[hit]]] = 1
    for i, pattern in enumerate(PATTERNS):
        matches = pc.fill_null(pc.match_substring_regex(texts, pattern), False)
        found[:, len(entries) + i] = matches.to_numpy(zero_copy_only=False)
    return found


def posterior_labels(votes_: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The label model: each text's probability of being toxic, from all votes and its human label.

    Expectation maximisation over one hidden class per text. Only cast votes and the human label are
    evidence, abstaining is none. Where voters are correlated within a class, they share one's weight.
    """
    voters = np.column_stack([votes_, labels])
    toxic = np.clip(labels.astype(float), 0.05, 0.95)
    # The share of toxic texts is taken from the human labels: votes in one direction can't tell it.
    prior = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    for _ in range(rounds):
        rates, together = [], 1e-9 * np.eye(voters.shape[1])
        for share in (1 - toxic, toxic):
            rates.append((share @ voters + 0.5) / (share.sum() + 1))
            apart = voters - share @ voters / share.sum()
            together += (apart * share[:, None]).T @ apart
        spread = np.sqrt(np.diag(together))
        correlation = np.abs(together / np.outer(spread, spread))
        weight = 1 / np.where(correlation > 0.3, correlation, 0).sum(axis=0)
        weight[-1] = 1  # people judge on their own
        clean, dirty = rates
        evidence = voters * np.log(dirty / clean)
        evidence[:, -1] += (1 - labels) * np.log((1 - dirty[-1]) / (1 - clean[-1]))
        toxic = 1 / (1 + np.exp(-np.clip(evidence @ weight + prior, -30, 30)))
    return toxic


def fit_linear(votes_: np.ndarray, targets: np.ndarray, seeds: int, rounds: int = 500) -> np.ndarray:
    """Logistic regression, drawn towards "any of the first ``seeds`` words is toxic".

    The curvature is never above a quarter of the inputs' products, so these steps can't overshoot.
    """
    inputs = np.column_stack([votes_, np.ones(len(votes_))])
    prior = np.zeros(inputs.shape[1])
    prior[:seeds], prior[-1] = 5, -3
    weights = prior.copy()
    step = np.linalg.inv(inputs.T @ inputs / 4 + 0.1 * np.eye(len(weights)))
    for _ in range(rounds):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        weights -= step @ (inputs.T @ (expected - targets) + 0.1 * (weights - prior))
    return weights


def _mined_entries(sample: DataFrame) -> np.ndarray:
    """Hashes of the words and stems that labelled texts show to be used mainly in toxic ones.

    Copies of one text would make all its words look toxic, so of each group of near-duplicates one
    text with each label counts. An entry is taken if chance alone would hardly give any entry that much
    evidence, however rare it is. Of entries that occur in the same texts the longest stem is taken, or
    else the word.
    """
    groups = near_duplicates(sample).select(F.col("doc_id").alias("_id"), "component_id").dropDuplicates(["_id"])
    different = sample.join(groups, F.col("doc_id") == F.col("_id")).dropDuplicates(
        ["component_id", "toxic"]).persist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                toxic = part.column("toxic").to_numpy().astype(np.int64)
                texts = part.column("key").to_numpy()
                for length, (owner, hashes) in zip(STEMS, word_entries(part.column("text"))):
                    if not len(hashes):
                        continue
                    hashes, owner = np.unique(np.stack([hashes, owner.astype(np.uint64)]), axis=1)
                    owner = owner.astype(np.int64)
                    entries, first, n = np.unique(hashes, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entries.view(np.int64)), pa.array(n), pa.array(np.add.reduceat(toxic[owner], first)),
                         pa.array(np.bitwise_xor.reduceat(texts[owner], first)),
                         pa.array(np.full(len(n), length))], ["entry", "n", "bad", "texts", "length"])

    share = different.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        different.unpersist()
        return np.zeros(0, np.uint64)
    counted = different.select("toxic", "text", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(
        run, "entry bigint, n bigint, bad bigint, texts bigint, length bigint").groupBy("entry").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.bit_xor("texts").alias("texts"),
        F.max("length").alias("length")).filter(F.col("bad") >= LEAST_TEXTS)
    # Equal sets of texts have equal sums of their keys.
    groups = counted.groupBy("n", "bad", "texts").agg(
        F.max_by("entry", F.struct("length", "entry")).alias("entry")).persist()
    n, bad = F.col("n"), F.col("bad")
    # The log-likelihood ratio of the entry's own share of toxic texts to the share among all texts.
    evidence = bad * F.log(bad / n / share) + F.when(
        n > bad, (n - bad) * F.log((n - bad) / n / (1 - share))).otherwise(0.0)
    telling = groups.filter((bad >= 0.85 * n) & (evidence > float(np.log(max(groups.count(), 1)))))
    mined = np.array(sorted(r["entry"] for r in telling.select("entry").collect()), np.int64)
    groups.unpersist()
    different.unpersist()
    return mined.view(np.uint64)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic 0 or 1) are known.

    At most ``max_texts`` labelled ids take part, chosen by a hash; their votes, a small matrix, are
    fitted on the driver. Null labels and null texts are left out. Without labels the built-in list
    of insults decides.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    sample = (docs.select("doc_id", "text").filter("text is not null")
              .join(F.broadcast(chosen), "doc_id")).persist()
    insults = next(word_entries(pa.array(INSULTS)))[1]
    mined = _mined_entries(sample)
    entries = np.concatenate([insults, mined[~np.isin(mined, insults)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = votes(part.column("text"), entries).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array([row.tobytes() for row in found], pa.binary())],
                    ["toxic", "votes"])

    rows = sample.select("toxic", "text").mapInArrow(run, "toxic int, votes binary").collect()
    sample.unpersist()
    voters = len(entries) + len(PATTERNS)
    found = np.array([np.frombuffer(row["votes"], bool) for row in rows]).reshape(-1, voters).astype(float)
    human = np.array([row["toxic"] for row in rows], float)
    targets = posterior_labels(found, human) if len(rows) else human
    return ToxicityModel(entries, fit_linear(found, targets, len(INSULTS)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(part.column("text")))],
                    ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield part.filter(pa.array(model.score(part.column("text")) < limit))

    return docs.mapInArrow(run, docs.schema)
