"""A text quality classifier on learned subword embeddings.

Each word is read as itself and its character n-grams, hashed into a table of
learned vectors.  A document's vector is the mean over its words, and a softmax
turns it into class probabilities.  Vectors and output weights are learned
together by stochastic gradient descent in numpy.  A word that repeats the one
before it is read as one special word, so stuttering texts can be told apart
whatever they repeat.

The model is linear in the word vectors.  So for scoring, the table is reduced
to one number per bucket, and a text's score is the mean over its words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as

AGAIN = "\n"  # no word holds white space
BUCKETS = 1 << 17
MEMO_WORDS = 400_000


def features(word: str) -> list[int]:
    """Buckets of a word and of its character trigrams, edges marked."""
    data = b"<%b>" % word.encode("utf-8", "surrogatepass")
    grams = {data[i : i + 3] for i in range(len(data) - 2)} if word != AGAIN else ()
    return sorted({crc32(gram) % BUCKETS for gram in (b"=" + data, *grams)})


def read_words(text: str | None) -> list[str]:
    words = (text or "").split()
    return [AGAIN if word == last else word for word, last in zip(words, ["", *words])]


@dataclass(frozen=True)
class QualityModel:
    """``weights[b]`` is what bucket b adds to the log odds of class 1."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from text to the probability of class 1; texts without words get the bias alone."""
        memo: dict[str, float] = {}
        weights, bias = self.weights, self.bias

        def score(text: str | None) -> float:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            words = read_words(text)
            for word in set(words).difference(memo):
                buckets = features(word)
                memo[word] = float(np.add.reduce(weights[buckets]) / len(buckets))  # a mean without its checks
            odds = bias + (sum(map(memo.__getitem__, words)) / len(words) if words else 0.0)
            return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return score


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the weight of each in the mean over its words."""
    weights: Counter[int] = Counter()
    words = Counter(read_words(text))
    for word, count in words.items():
        buckets = features(word)
        for bucket in buckets:
            weights[bucket] += count / len(buckets)
    return np.array([*weights], dtype=np.int64), np.array([*weights.values()]) / max(1, words.total())


def train(
    texts: list[str | None], labels: list[int], size: int = 12, steps: int = 20_000, rate: float = 0.5, seed: int = 7
) -> QualityModel:
    """Fit vectors of ``size`` numbers per bucket and a two-class softmax on
    them, in ``steps`` steps of one document each and at a falling rate."""
    docs = [document_features(text) for text in texts]
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output, bias = np.zeros((size, 2)), np.zeros(2)
    target = np.eye(2)
    order = np.concatenate([rng.permutation(len(docs)) for _ in range(-(-steps // len(docs)))])[:steps] if docs else []
    for step, doc in enumerate(order):
        buckets, weights = docs[doc]
        mean = weights @ table[buckets]
        odds = mean @ output + bias
        chance = np.exp(odds - odds.max())
        error = rate * (1 - step / steps) * (chance / chance.sum() - target[labels[doc]])
        table[buckets] -= np.outer(weights, output @ error)
        output -= np.outer(mean, error)
        bias -= error
    return QualityModel(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def held_out(row_id: Column) -> Column:
    """A third of the rows, by the CRC-32 of the id as text; models never learn from them."""
    return F.crc32(row_id.cast("string").cast("binary")) % 3 == 1


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chars: int = 100_000,
    max_total_chars: int = 50_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn from labelled documents that are not held out.

    At most ``max_documents`` of them reach the driver, those first by a hash
    of the id, none longer than ``max_chars`` and together no longer than
    ``max_total_chars``; the model is fitted there.
    Rows without a label are left out.  Without any labels the model gives
    every text 0.5."""
    known = columns_as(labels, labelled=id_col, label=label_col).where(F.col("label").isin(0, 1))
    chosen = (
        known.where(~held_out(F.col("labelled")))
        .groupBy("labelled")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(max_documents)
    )
    texts = columns_as(docs, doc_id=id_col, text=text_col).where(F.char_length("text") <= max_chars)
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sample = (
        texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .groupBy("doc_id")  # an id that repeats counts once
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
        .withColumn("chars", F.sum(F.char_length("text")).over(so_far))  # max_documents rows at most
        .where(F.col("chars") <= max_total_chars)
        .orderBy("doc_id")
        .collect()
    )
    return train([row.text for row in sample], [row.label for row in sample])


def score_quality(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of class 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()  # keeps the words it has seen for the whole partition
        for texts in batches:
            yield pd.Series([of(text) for text in texts], dtype=float)

    return score(text)
