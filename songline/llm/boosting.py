"""Gradient-boosted trees, learnt from a table of examples and applied to arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class BoostedTrees:
    """A sum of regression trees that gives the log-odds of a label of 1.

    A tree of depth d is complete: ``features`` and ``cuts`` hold its 2**d - 1 tests, level by level,
    and ``leaves`` its 2**d values. A row goes right where its feature exceeds the cut.
    """

    rounds: int = 60
    depth: int = 3
    rate: float = 0.3
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Learn from arrays of features and labels of 0 or 1; see ``learn``."""
        examples = zip(rows.tolist(), labels.astype(bool).tolist())
        return self.learn(SparkSession.builder.getOrCreate().createDataFrame(list(examples), "features array<double>, label boolean"))

    def learn(self, examples: DataFrame) -> BoostedTrees:
        """Learn from all rows of ``(features, label)``; each round corrects what is still wrong."""
        rows = examples.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
        model = GBTClassifier(maxIter=self.rounds, maxDepth=self.depth, stepSize=self.rate, seed=0).fit(rows)
        lines = iter(model.toDebugString.splitlines())
        weights = iter(model.treeWeights)
        # The model's sums are half the log-odds.
        self.trees = [self.tree(lines, 2 * next(weights)) for line in lines if line.strip().startswith("Tree ")]
        return self

    def tree(self, lines: Iterator[str], weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next tree of a model's description, made complete."""
        inner = 2 ** self.depth - 1
        features, cuts, leaves = np.zeros(inner, np.int64), np.zeros(inner), np.zeros(inner + 1)

        def read(node: int, width: int) -> None:
            words = next(lines).strip(" )").split()
            if words[0] == "Predict:":
                first = (node + 1) * width - len(leaves)
                leaves[first:first + width] = weight * float(words[1])
                return
            features[node], cuts[node] = int(words[2]), float(words[4])  # If (feature 3 <= 2.5)
            read(2 * node + 1, width // 2)
            next(lines)  # Else
            read(2 * node + 2, width // 2)

        read(0, len(leaves))
        return features, cuts, leaves

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a label of 1 for each row."""
        scores = np.zeros(len(rows))
        for features, cuts, leaves in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
            scores += leaves[node - len(features)]
        return 1 / (1 + np.exp(-scores))
