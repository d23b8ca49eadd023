"""Decision trees trained with MLlib and converted to SQL expressions."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Tiny samples are replicated to at least this size so that no tree gets an empty bootstrap sample.
_MIN_DRAWS = 32


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Tree:
    """A split on ``feature`` at ``value``, or a leaf whose ``value`` is the probability of label 1."""

    value: float
    feature: str | None = None
    low: Self | None = None
    high: Self | None = None

    @classmethod
    def from_dict(cls, node: dict) -> Self:
        """Deserialise a tree from the output of ``dataclasses.asdict``."""
        children = [cls.from_dict(node[side]) for side in ("low", "high") if node[side]]
        return cls(node["value"], node["feature"], *children)

    def sql(self) -> str:
        """Return a SQL expression for the tree's prediction."""
        if self.feature is None:
            return f"{self.value!r}D"
        return f"if({self.feature} <= {self.value!r}D, {self.low.sql()}, {self.high.sql()})"

    def paths(
        self, prefix: tuple[Condition, ...] = ()
    ) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each descendant node."""
        if self.feature is not None:
            for above, child in ((False, self.low), (True, self.high)):
                path = (*prefix, Condition(self.feature, above, self.value))
                yield path
                yield from child.paths(path)


def fit_random_forest(
    sample_df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Tree]:
    """Fit a random forest to the 0/1 ``label`` of a bounded sample. Return no trees if it is empty.

    The variance of a binary label is half its Gini impurity, so these regression trees are
    equivalent to classification trees with probabilities in their leaves.
    """
    n_rows = sample_df.count()
    if n_rows == 0:
        return []
    labels = explode(
        array_repeat(col("label").cast("double"), -(-_MIN_DRAWS // n_rows))
    )
    train_df = sample_df.select(*features, labels.alias("label")).coalesce(1)
    train_df = train_df.sortWithinPartitions(*features, "label")
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    forest = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        featureSubsetStrategy="sqrt",
        seed=seed,
    ).fit(assembled_df)
    return [
        _parse_tree(_NODE.finditer(tree.toDebugString), features)
        for tree in forest.trees
    ]


def _parse_tree(nodes: Iterator[re.Match], features: Sequence[str]) -> Tree:
    feature_index, threshold, leaf_value = next(nodes).groups()
    if leaf_value is not None:
        return Tree(float(leaf_value))
    low = _parse_tree(nodes, features)
    high = _parse_tree(nodes, features)
    return Tree(float(threshold), features[int(feature_index)], low, high)
