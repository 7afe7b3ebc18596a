"""Gradient-boosted trees over large tables, grown from sums per bin.

Measures are cut at quantiles and texts are numbered, so that a reading is a few small
integers.  These stay in memory in blocks.  For each level of a tree, every task adds up
the residuals of its blocks by node and bin; only these sums leave the tasks, and their
size doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

LEARNING_RATE = 0.1
BINS = 32
LEAST_GAIN = 1e-9
TREES_TO_REPEAT = 10  # at most so many are applied again one by one after a lost executor


@dataclass
class Binning:
    """How each feature becomes a bin: by cuts (measures) or by its place in a list
    (categories).  The last bin of a feature is for null and for unknown categories."""

    cuts: dict[str, np.ndarray]
    categories: dict[str, pa.Array]

    def __post_init__(self):
        self.sizes = [len(cuts) + 2 for cuts in self.cuts.values()] + [len(known) + 1 for known in self.categories.values()]
        self.starts = np.cumsum([0, *self.sizes])

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """A row for each feature and a column for each reading, numbered through all features."""
        found = []
        for name, cuts in self.cuts.items():
            values = batch[name].to_numpy(zero_copy_only=False).astype(float)
            found.append(np.where(np.isnan(values), len(cuts) + 1, np.searchsorted(cuts, values)))
        for name, known in self.categories.items():
            found.append(pc.fill_null(pc.index_in(batch[name], known, skip_nulls=True), len(known)).to_numpy())
        return (np.stack(found) + self.starts[:-1, None]).astype(np.int32)


def fit_binning(rows: DataFrame, measures: list[str], categories: list[str]) -> Binning:
    """Cuts at equally frequent values and all categories, from one pass over ``rows``."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*(F.percentile_approx(c, shares).alias(c) for c in measures), *(F.sort_array(F.collect_set(c)).alias(c) for c in categories)).first()
    kinds = {"int": pa.int32(), "string": pa.string()}
    return Binning(
        {c: np.unique(np.array(found[c] or [], float)) for c in measures},
        {c: pa.array(found[c], kinds[dict(rows.dtypes)[c]]) for c in categories},
    )


@dataclass
class Tree:
    """For each level, the feature that every node asks for and the bins that go right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray | None = None

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each reading has reached on the last level."""
        count = bins.shape[1]
        node, readings = np.zeros(count, np.int64), np.arange(count)
        for features, right in self.levels:
            asked = bins.ravel().take((features * count).take(node) + readings)
            node = 2 * node + right.ravel().take(node * right.shape[1] + asked)
        return node


def margins(trees: list[Tree], bins: np.ndarray) -> np.ndarray:
    return sum((tree.values.take(tree.nodes(bins)) for tree in trees), np.zeros(bins.shape[1]))


def residual_sums(tree: Tree, block: tuple[np.ndarray, np.ndarray, np.ndarray], width: int) -> np.ndarray:
    """The number of readings and the sum of their residuals, by node and bin."""
    bins, signs, margin = block
    residuals = 2 * signs / (1 + np.exp(2 * signs * margin))
    nodes = 2 ** len(tree.levels)
    first, sums = tree.nodes(bins) * width, np.zeros((2, nodes * width))
    for feature in bins:
        at = first + feature
        sums += np.bincount(at, minlength=nodes * width), np.bincount(at, residuals, nodes * width)
    return sums.reshape(2, nodes, width)


def grow(tree: Tree, sums: np.ndarray, binning: Binning) -> None:
    """Add a level: each node gets the split that leaves the least variance.

    Measures are split at a cut, categories between those of lower and of higher mean.
    """
    _, nodes, width = sums.shape
    features, right, values = np.zeros(nodes, np.int64), np.zeros((nodes, width), bool), np.zeros((nodes, 2))
    for node in range(nodes):
        all_n, all_s = sums[:, node, : binning.starts[1]].sum(axis=1)
        if not all_n:
            continue
        values[node], best = all_s / all_n, LEAST_GAIN
        for feature, (start, end) in enumerate(zip(binning.starts, binning.starts[1:])):
            count, total = sums[:, node, start:end]
            means = np.divide(total, count, out=np.full(len(total), np.inf), where=count > 0)
            order = np.argsort(means, kind="stable") if feature >= len(binning.cuts) else np.arange(end - start)
            n, s = np.cumsum(count[order]), np.cumsum(total[order])
            places = np.flatnonzero((n > 0) & (n < all_n))
            if not len(places):
                continue
            n, s = n[places], s[places]
            gains = s**2 / n + (all_s - s) ** 2 / (all_n - n) - all_s**2 / all_n
            at = np.argmax(gains)
            if gains[at] > best:
                best, features[node], right[node] = gains[at], feature, False
                right[node, start + order[places[at] + 1 :]] = True
                values[node] = s[at] / n[at], (all_s - s[at]) / (all_n - n[at])
    tree.levels.append((features, right))
    tree.values = values.ravel()


def fit_trees(rows: DataFrame, label: str, binning: Binning, max_iter: int, max_depth: int) -> list[Tree]:
    """Trees whose summed values are half the log odds of ``label`` being 1."""
    width = int(binning.starts[-1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = 2 * batch[label].to_numpy(zero_copy_only=False) - 1
            yield pa.RecordBatch.from_pydict({"bins": [binning.bins(batch).tobytes()], "signs": [signs.astype("i1").tobytes()]})

    def block(row: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signs = np.frombuffer(row["signs"], "i1")
        return np.frombuffer(row["bins"], "<i4").reshape(-1, len(signs)), signs, np.zeros(len(signs))

    names = [*binning.cuts, *binning.categories, label]
    first = rows.select(*names).mapInArrow(binned, "bins binary, signs binary").rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)
    current, past, trees = first, [], []
    while len(trees) < max_iter:
        tree = Tree([])
        for depth in range(max_depth):
            sums = current.map(lambda block, tree=tree: residual_sums(tree, block, width))
            grow(tree, sums.fold(np.zeros((2, 2**depth, width)), np.add), binning)
            while past:
                past.pop().unpersist()
        tree.values *= LEARNING_RATE if trees else 1.0
        trees.append(tree)
        if current is not first:
            past.append(current)
        start, new = (first, list(trees)) if len(trees) % TREES_TO_REPEAT == 0 else (current, [tree])
        current = start.map(lambda b, new=new: (b[0], b[1], b[2] + margins(new, b[0]))).persist(StorageLevel.MEMORY_AND_DISK)
    for blocks in (*past, current, first):
        blocks.unpersist()
    return trees


def predict(rows: DataFrame, key: str, binning: Binning, trees: list[Tree], name: str) -> DataFrame:
    """``key`` and the probability of each row, as ``name``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = 1 / (1 + np.exp(-2 * margins(trees, binning.bins(batch))))
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(chance)], names=[key, name])

    return rows.select(key, *binning.cuts, *binning.categories).mapInArrow(scored, f"{key} {dict(rows.dtypes)[key]}, {name} double")
