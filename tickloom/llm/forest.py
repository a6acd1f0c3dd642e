"""A random forest trained with Spark ML and evaluated with built-in array functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    split,
    transform,
    when,
)

from tickloom.storage.workspace import materialize, new_scratch_path

NUM_TREES = 24
MAX_DEPTH = 10


class Split(NamedTuple):
    """A tree node: values <= ``threshold`` go to ``low``, others to ``high``. A leaf is its fraction of positives."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class Forest:
    trees: tuple[Split | float, ...]

    def scores(self, column: str) -> Column:
        """Return the mean tree prediction for each feature array in an array column, without exploding it.

        Nodes are stored in literal arrays and traversed by a small expression. Thousands of nested conditions
        would take longer to plan than to execute.
        """
        nodes: list[tuple] = []
        roots, depths = zip(*(_flatten_tree(tree, nodes) for tree in self.trees))
        feature, value, left, right = map(
            _array_literal, zip(*nodes), ("int", "double", "int", "int")
        )

        def score(x: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return when(x[feature[node]] <= value[node], left[node]).otherwise(
                    right[node]
                )

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + value[aggregate(array_repeat(lit(0), max(depths)), root, descend)]
                )

            return aggregate(
                _array_literal(roots, "int"), lit(0.0), add_tree_score
            ) / len(roots)

        return transform(column, score)


def train_forest(
    examples: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 0,
) -> Forest:
    """Train on a bounded dataset of ``features`` (double arrays) and a boolean ``label`` with both classes present."""
    # Bootstrap samples are drawn per partition, so a fixed row order makes training reproducible.
    train_df = materialize(
        examples.repartition(1).sortWithinPartitions("features", "label"),
        "forest-examples",
    )
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("a forest needs both positive and negative examples")
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model = classifier.fit(
        train_df.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
    )

    # Python can only access the nodes and their class counts through the saved model.
    model_path = new_scratch_path(examples.sparkSession, "forest")
    model.save(model_path)
    nodes_by_tree: list[dict[int, Row]] = [{} for _ in range(num_trees)]
    for tree_id, node in (
        examples.sparkSession.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData")
        .collect()
    ):
        nodes_by_tree[tree_id][node.id] = node
    return Forest(tuple(_build_tree(nodes, 0) for nodes in nodes_by_tree))


def _build_tree(nodes: Mapping[int, Row], node_id: int) -> Split | float:
    node = nodes[node_id]
    if node.leftChild < 0:
        return round(node.impurityStats[1] / max(sum(node.impurityStats), 1), 4)
    condition = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
    return Split(
        *condition,
        _build_tree(nodes, node.leftChild),
        _build_tree(nodes, node.rightChild),
    )


def _flatten_tree(tree: Split | float, nodes: list[tuple]) -> tuple[int, int]:
    """Append nodes as (feature, value, left, right) and return the root index and depth. Leaves point to themselves."""
    if isinstance(tree, Split):
        (left, left_depth), (right, right_depth) = _flatten_tree(
            tree.low, nodes
        ), _flatten_tree(tree.high, nodes)
        nodes.append((tree.feature, tree.threshold, left, right))
        return len(nodes) - 1, max(left_depth, right_depth) + 1
    nodes.append((0, tree, len(nodes), len(nodes)))
    return len(nodes) - 1, 0


def _array_literal(values: Sequence[float], kind: str) -> Column:
    """Build an array from one string literal that Spark constant-folds, avoiding an expression per value."""
    return split(lit(" ".join(map(repr, values))), " ").cast(f"array<{kind}>")
