"""Fit tree ensembles with Spark ML and compile them to SQL expressions.

The resulting model is plain text: it can be stored, reviewed, and evaluated in a lambda function.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_random_forest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> str:
    """Fit a random forest and return SQL for the probability of `label`; 0 if the input is empty.

    With 0/1 labels, variance gives the same splits as Gini impurity and leaf means are probabilities.
    """
    forest = RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed)
    sum_sql = _fit_ensemble_sql(forest, examples, feature_cols)
    return f"({sum_sql}) / {num_trees}" if sum_sql else "0D"


def fit_boosted_trees(
    examples: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> str:
    """Fit boosted trees and return SQL for the probability of `label`; 0 if the input is empty."""
    gbt = GBTClassifier(maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=seed)
    margin_sql = _fit_ensemble_sql(gbt, examples, feature_cols)
    return f"1 / (1 + exp(-2 * ({margin_sql})))" if margin_sql else "0D"


def _fit_ensemble_sql(
    estimator, examples: DataFrame, feature_cols: Sequence[str]
) -> str | None:
    if examples.isEmpty():
        return None
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in feature_cols])
    )
    model = estimator.fit(
        examples.select(vector.alias("features"), F.col("label").cast("double"))
    )
    # The debug string lists the trees in sequence, with each tree's nodes in pre-order.
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return " + ".join(
        f"{weight}D * {_subtree_to_sql(nodes, feature_cols)}"
        for weight in model.treeWeights
    )


def _subtree_to_sql(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return f"{prediction}D"
    left = _subtree_to_sql(nodes, feature_cols)
    right = _subtree_to_sql(nodes, feature_cols)
    return f"if({feature_cols[int(feature_index)]} <= {threshold}D, {left}, {right})"
