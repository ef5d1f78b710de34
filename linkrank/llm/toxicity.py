"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for each term, every term has a small vector; the product of
two terms' vectors is the weight of their meeting in one text. So a pair such as
an insult and a group's name can count for more than the sum of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import chunks, hashed_words
from linkrank.session import work_dir

#: Hash buckets for words and for their first bytes, and how many bytes those are.
BUCKETS, PREFIX = 1 << 18, 5
#: Texts are scored about this many bytes at a time.
CHUNK = 1 << 20


def hashed_terms(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text number, bucket`` of the terms in texts given with their numbers: each word and each word's beginning."""
    for keys, data, offsets in chunks(texts, CHUNK, 64):
        starts, words, beginnings = hashed_words(data, PREFIX)
        rows = np.array(keys)[np.searchsorted(offsets, starts, side="right") - 1]
        size = np.uint64(BUCKETS)
        buckets = np.concatenate([words % size, beginnings % size + size]).astype(np.int64)
        yield np.concatenate([rows, rows]), buckets


@dataclass
class FactorizationMachine:
    """Weights over selected buckets; ``feature`` maps each bucket to its row or to -1."""

    feature: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        found = [np.empty(0, np.int64)]
        width = max(len(self.linear), 1)
        for rows, buckets in hashed_terms((i, t.as_py()) for i, t in enumerate(texts) if t.is_valid):
            features = self.feature[buckets]
            known = features >= 0
            found.append(np.unique(rows[known] * width + features[known]))
        rows, features = np.divmod(np.unique(np.concatenate(found)), width)
        total = np.full(len(texts), self.bias) + np.bincount(rows, self.linear[features], len(texts))
        for factor in self.factors.T:
            values = factor[features]
            total += (np.bincount(rows, values, len(texts)) ** 2 - np.bincount(rows, values**2, len(texts))) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def marking_terms(found: DataFrame, toxic: bool, most: int = 1024, deviations: float = 5.0) -> list[int]:
    """The terms that texts of one class hold more often than the others by at least ``deviations`` standard errors.

    ``found`` has ``_toxic`` and the distinct ``terms`` of each text. The strongest come first, at most ``most``."""
    marked = (F.col("_toxic") == int(toxic)).cast("int").alias("marked")
    texts, own = found.select(marked).agg(F.count(F.lit(1)), F.coalesce(F.sum("marked"), F.lit(0))).first()
    if not 0 < own < texts:
        return []
    counts = found.select(marked, F.explode("terms").alias("term")).groupBy("term").agg(F.sum("marked").alias("hits"), F.count(F.lit(1)).alias("total"))
    hits, others, rate = F.col("hits"), F.col("total") - F.col("hits"), F.col("total") / texts
    error = F.sqrt(rate * (1 - rate) * (1 / own + 1 / (texts - own))) + 1e-12
    strong = counts.where("hits >= 4").select("term", ((hits / own - others / (texts - own)) / error).alias("lift")).where(F.col("lift") >= deviations)
    return [r["term"] for r in strong.orderBy(F.desc("lift"), "term").limit(most).collect()]


def telling_terms(found: DataFrame) -> list[int]:
    """The terms that mark toxic texts, and those that mark the harmless ones among the texts that hold such a term."""
    raising = marking_terms(found, True)
    suspects = found.where(F.arrays_overlap("terms", F.lit(raising).cast("array<int>")))
    return raising + [term for term in marking_terms(suspects, False) if term not in raising]


def fit(chosen: list[int], rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, size: int = 4, steps: int = 200) -> FactorizationMachine:
    """Fit by gradient descent (Adam) on the log loss, from distinct ``text number, bucket`` pairs of the ``chosen`` buckets."""
    feature = np.full(2 * BUCKETS, -1, np.int64)
    feature[chosen] = np.arange(len(chosen))
    x = np.zeros((len(toxic), len(chosen)), np.float32)
    x[rows, feature[buckets]] = 1
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    start = np.random.default_rng(3).normal(0, 0.05, (len(chosen), size))
    weights = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(chosen)), start]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1 if len(chosen) else 1):
        bias, linear, factors = weights
        sums = x @ factors
        total = bias + x @ linear + ((sums**2).sum(1) - x @ (factors**2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) / len(toxic)
        pull = x.T @ error
        slopes = [error.sum(keepdims=True), pull + 1e-4 * linear, x.T @ (error[:, None] * sums) - pull[:, None] * factors + 1e-4 * factors]
        for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(feature, float(weights[0][0]), weights[1], weights[2])


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = 3000) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents of either class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column; rows with a null are left out. A document with
    several labels counts once, as toxic if one of them says so. Without labels of both classes
    every text gets about the share of toxic ones. Only telling terms leave Spark."""
    chosen = labels.select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("_toxic")).where("_id is not null and _toxic is not null")
    chosen = chosen.groupBy("_id").agg(F.max("_toxic").alias("_toxic"))
    either = [chosen.where(F.col("_toxic") == toxic_or_not).orderBy(F.xxhash64("_id"), "_id").limit(sample) for toxic_or_not in (0, 1)]
    chosen = either[0].union(either[1])

    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        own = [np.empty(0, np.int64)]
        own += [np.unique(r * 2 * BUCKETS + b) for r, b in hashed_terms((i, t.as_py()) for i, t in enumerate(texts) if t.is_valid)]
        rows, buckets = np.divmod(np.unique(np.concatenate(own)), 2 * BUCKETS)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(buckets.astype(np.int32)))

    work_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("_id"), F.lower(F.col(text)).cast("binary").alias("_text"))
    found = rows.join(F.broadcast(chosen), "_id").select("_toxic", terms("_text").alias("terms")).checkpoint()
    telling = telling_terms(found)
    known = F.array_intersect("terms", F.lit(telling).cast("array<int>"))
    found = found.select("_toxic", known.alias("terms")).toArrow()
    lists = found["terms"].combine_chunks()
    numbers = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit(telling, numbers, lists.flatten().to_numpy().astype(np.int64), found["_toxic"].to_numpy() > 0)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Probability between 0 and 1 that a text is toxic; a null or empty text has the score of no terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(F.lower(text).cast("binary"))
