"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees words, word beginnings and
punctuation, and in addition the probabilities of the categories before it. While fitting,
those probabilities come from models that did not see the document (out-of-fold), so later
links learn to trust them exactly as much as they deserve.

The chain is fitted on a bounded sample of labelled documents and applied to every whole
text in one scan. Spark counts the sample's features and picks the strongest; only those
reach the driver, which fits the models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import spans
from wardbook.session import saved

SAMPLE_PER_CLASS = 2500  # labelled documents taken for each combination of labels
FEATURES = 3000  # strongest text features per category
LEAST_STRENGTH = 2.5
FOLDS = 3
BEGINNINGS = (4, 5, 6)  # bytes

KINDS = np.ones(256, np.uint8)
KINDS[:128] = [0 if spans.SPACE[b] else 1 if chr(b).isalnum() else 2 for b in range(128)]
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, 64-bit feature) of every word, word beginning and run of punctuation, with repeats."""
    start, end, row = spans.runs(KINDS[data], at)
    found = np.empty((len(BEGINNINGS) + 1, len(start)), np.uint64)
    for i, j in spans.portions(start, end):
        running, a, b = spans.sums(LOWER[data[start[i]:end[j - 1]]]), start[i:j] - start[i], end[i:j] - start[i]
        found[0, i:j] = spans.span_hash(running, a, b)
        for k, n in enumerate(BEGINNINGS, 1):
            found[k, i:j] = spans.span_hash(running, a, np.minimum(a + n, b)) ^ np.uint64(n)
    return np.tile(row, len(found)), found.ravel()


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One linear model: weights of text features in ascending order, of earlier probabilities, and a constant."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, rows: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probability per text; (rows, features) are distinct pairs, ``earlier`` has a column per previous link."""
        score = self.constant + earlier @ self.earlier
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            hit = self.features[at] == features
            score = score + np.bincount(rows[hit], self.weights[at[hit]], len(earlier))
        return _sigmoid(score)


def fit_link(rows: np.ndarray, features: np.ndarray, earlier: np.ndarray, label: np.ndarray, steps: int = 150) -> Link:
    """Regularised logistic regression on the features that tell the classes apart best."""
    n, positive = len(label), label.sum()
    constant = float(np.log((positive + 0.5) / (n - positive + 1.5)))
    if positive in (0, n):
        return Link(np.zeros(0, np.uint64), np.zeros(0), np.zeros(earlier.shape[1]), constant)
    names, which = np.unique(features, return_inverse=True)
    inside = np.bincount(which, label[rows], len(names))
    total = np.bincount(which, minlength=len(names))
    a, b = inside + 0.5, total - inside + 0.5
    odds = np.log(a / (positive + 1 - a)) - np.log(b / (n - positive + 1 - b))
    strength = np.where((total >= 3) & (np.abs(odds) > 1.5), np.abs(odds) / np.sqrt(1 / a + 1 / b), 0)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    chosen = chosen[strength[chosen] > LEAST_STRENGTH]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    use = place[which] >= 0
    r, c, k = rows[use], place[which[use]], len(chosen)
    w, slope = np.zeros(k + earlier.shape[1]), np.zeros(k + earlier.shape[1])
    balance = np.where(label == 1, n / (2 * positive), n / (2 * (n - positive)))
    constant = 0.0
    for _ in range(steps):  # adaptive gradient steps
        error = balance * (_sigmoid(np.bincount(r, w[c], n) + earlier @ w[k:] + constant) - label)
        gradient = np.concatenate([np.bincount(c, error[r], k), earlier.T @ error]) + 0.3 * w
        slope += gradient ** 2
        w -= 0.3 * gradient / np.sqrt(slope + 1e-9)
        constant -= 4 * error.mean()
    return Link(names[chosen], w[:k], w[k:], constant)


def fit_chain(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[Link]:
    """A link per column of ``labels``; each is fitted on out-of-fold probabilities of the columns before it."""
    n, links, earlier = len(labels), [], np.zeros((len(labels), 0))
    for label in labels.T.astype(float):
        links.append(fit_link(rows, features, earlier, label))
        held_out = np.zeros(n)
        for f in range(FOLDS if len(links) < labels.shape[1] else 0):
            seen = fold != f
            new = np.cumsum(seen) - 1
            part = fit_link(new[rows[seen[rows]]], features[seen[rows]], earlier[seen], label[seen])
            held_out[~seen] = part.probability(rows, features, earlier)[~seen]
        earlier = np.column_stack([earlier, held_out])
    return links


def labelled_sample(documents: DataFrame, labels: DataFrame, categories: Sequence[str], per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(text, categories...) of up to ``per_class`` labelled documents for each combination of labels, in hashed order."""
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    # Of a class with more labels only the lowest hashes, about twice as many as wanted, are put in order.
    sizes = known.groupBy(*categories).agg(F.count(F.lit(1)).alias("_size"))  # a row for each combination
    low = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= 2 * per_class / F.col("_size")
    order = Window.partitionBy(*categories).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.join(F.broadcast(sizes), list(categories)).where(low).withColumn("_n", F.row_number().over(order)).where(
        F.col("_n") <= per_class).drop("_n", "_size")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def strongest_features(sample: DataFrame, categories: Sequence[str]) -> np.ndarray:
    """The features of ``sample`` (features, fold, categories...) that any link may choose, in ascending order.

    For each category these are the strongest on all documents and, where later links need
    its out-of-fold probabilities, on those outside each fold.
    """
    fits = [(c, None) for c in categories] + [(c, f) for c in categories[:-1] for f in range(FOLDS)]
    inside = lambda f: F.lit(True) if f is None else F.col("fold") != f
    sums = [a for i, (c, f) in enumerate(fits) for a in (F.count_if(inside(f)).alias(f"n{i}"), F.count_if(inside(f) & (F.col(c) == 1)).alias(f"yes{i}"))]
    sizes = sample.agg(*sums).first()
    counts = saved(sample.select("fold", *categories, F.explode("features").alias("feature")).groupBy("feature").agg(*sums).where("n0 >= 3"), "feature-counts")
    found = []
    for i in range(len(fits)):
        a, b = F.col(f"yes{i}") + 0.5, F.col(f"n{i}") - F.col(f"yes{i}") + 0.5
        yes, no = sizes[f"yes{i}"], sizes[f"n{i}"] - sizes[f"yes{i}"]
        odds = F.abs(F.log(a / (yes + 1 - a)) - F.log(b / (no + 1 - b)))
        strength = F.when((F.col(f"n{i}") >= 3) & (odds > 1.5), odds / F.sqrt(1 / a + 1 / b))
        strong = counts.select("feature", strength.alias("strength")).where(F.col("strength") > LEAST_STRENGTH - 1e-6)
        found.append(strong.orderBy(F.desc("strength"), "feature").limit(FEATURES + 100).select("feature"))
    return np.unique(np.array([r.feature for part in found for r in part.collect()], np.int64).view(np.uint64))


def fit(documents: DataFrame, labels: DataFrame, categories: Sequence[str]) -> list[Link]:
    """The chain for 0/1 columns of ``labels`` (doc_id, categories...), in this order."""
    @F.arrow_udf("array<long>")
    def distinct_features(column: pa.Array) -> pa.Array:
        out = []
        for _, data, at in spans.slices(column):
            row, feature = text_features(data, at)
            order = np.lexsort((feature, row))
            row, feature = row[order], feature[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
            sizes = np.bincount(row[new], minlength=len(at) - 1)
            out.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), feature[new].view(np.int64)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    fold = F.pmod(F.xxhash64(F.lit(FOLDS), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    sample = saved(labelled_sample(documents, labels, categories).select(distinct_features("text").alias("features"), fold, *categories), "labelled-features")
    strong = strongest_features(sample, categories)

    @F.arrow_udf("array<long>")
    def only_strong(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy()
        keep = np.isin(values.view(np.uint64), strong)
        ends = np.append(0, np.cumsum(keep))[np.append(0, np.cumsum(column.value_lengths().to_numpy()))]
        return pa.ListArray.from_arrays(ends.astype(np.int32), values[keep])

    sample = sample.select(only_strong("features").alias("features"), "fold", *categories).toArrow()
    column = sample["features"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    target = np.column_stack([sample[c].to_numpy() for c in categories])
    return fit_chain(np.repeat(np.arange(len(target)), sizes), column.flatten().to_numpy().view(np.uint64), target,
                     sample["fold"].to_numpy())


def judge_toxicity(documents: DataFrame, labels: DataFrame, categories: Sequence[str] = ("unfit", "toxic"),
                   threshold: float = 0.5) -> DataFrame:
    """``documents`` plus ``p_<category>`` for each category and ``toxic``.

    ``toxic`` is true where the last category's probability reaches ``threshold``. A null or
    empty text has no features and gets false. Labels that are null or belong to no document
    are left out of fitting; without any labels nothing is toxic. Equal texts get equal
    answers; columns named like the new ones are replaced.
    """
    links = fit(documents, labels, categories)
    watched = np.unique(np.concatenate([link.features for link in links]))
    quick = np.zeros(1 << 20, bool)  # most features of a text are of no interest to any link
    quick[watched & np.uint64((1 << 20) - 1)] = True

    @F.arrow_udf("array<double>")
    def probabilities(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), len(links)))
        for first, data, at in spans.slices(column):
            row, feature = text_features(data, at)
            keep = quick[feature & np.uint64((1 << 20) - 1)]
            row, feature = row[keep], feature[keep]
            keep = np.isin(feature, watched)
            pairs = np.unique(np.column_stack([row[keep].astype(np.uint64), feature[keep]]), axis=0)
            found, rows = np.zeros((len(at) - 1, 0)), pairs[:, 0].astype(np.int64)
            for link in links:
                found = np.column_stack([found, link.probability(rows, pairs[:, 1], found)])
            out[first:first + len(at) - 1] = found
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, len(links), dtype=np.int32), out.ravel())

    judged = documents.drop("toxic", *[f"p_{c}" for c in categories]).withColumn("_p", probabilities("text"))
    judged = judged.withColumns({f"p_{c}": F.get("_p", F.lit(i)) for i, c in enumerate(categories)})
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return judged.withColumn("toxic", has_words & (F.col(f"p_{categories[-1]}") >= threshold)).drop("_p")
