"""Decision trees and random forests on MLlib, with their structure as rows.

MLlib grows trees from per-partition histograms of binned features: the data
stays distributed and only split statistics reach the driver. The helpers
here assemble features, fit, read a fitted tree's nodes (at most 2^(depth+1)
of them) and score a forest by majority vote of its trees.
"""

import json
import re

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.bayes import NaiveBayesModel

FEATURES = "features"
LABEL = "_label"
# Seed of every forest unless one is given: runs are reproducible.
FOREST_SEED = 20231
TREE_SEED = 20231


def assemble(df: DataFrame, features, label: str | None = None) -> DataFrame:
    """Adds a `features` vector (nulls are an error) and a double `_label` column."""
    out = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error").transform(df)
    if label is not None:
        out = out.withColumn(LABEL, F.col(label).cast("double"))
    return out


def fit_tree(assembled: DataFrame, max_depth: int = 5, impurity: str = "gini", max_bins: int = 32):
    """One classification tree: at least one row per child, no minimum gain."""
    return DecisionTreeClassifier(
        featuresCol=FEATURES, labelCol=LABEL, maxDepth=max_depth, impurity=impurity,
        maxBins=max_bins, minInstancesPerNode=1, minInfoGain=0.0, seed=TREE_SEED,
    ).fit(assembled)


def fit_forest(assembled: DataFrame, num_trees: int = 10, max_depth: int = 5, seed: int = FOREST_SEED,
               max_bins: int = 32):
    """A bagged forest of gini trees, each on a bootstrap sample, sqrt(features) tried per node."""
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, impurity="gini",
        maxBins=max_bins, bootstrap=True, subsamplingRate=1.0, featureSubsetStrategy="sqrt", seed=seed,
        # Rows remember their node in each tree instead of descending from the root for every level.
        cacheNodeIds=True, checkpointInterval=-1,
    ).fit(assembled)


def tree_predict(model, assembled: DataFrame, output: str = "prediction", max_depth: int | None = None) -> DataFrame:
    """Tree prediction as an integer class label, with `max_depth` that of the tree cut at this depth."""
    unused = {model.getParam(name): "" for name in ("predictionCol", "rawPredictionCol", "probabilityCol")}
    if max_depth is None:
        scored = model.copy({**unused, model.predictionCol: "_p"}).transform(assembled)
    else:
        classes = F.array(*map(F.lit, cut_leaf_classes(model, max_depth)))
        scored = model.copy({**unused, model.leafCol: "_leaf"}).transform(assembled)
        scored = scored.withColumn("_p", F.get(classes, F.col("_leaf").cast("int")))
    return scored.withColumn(output, F.col("_p").cast("int")).drop("_p", "_leaf")


def leaf_classes(model: RandomForestClassificationModel) -> list[list[int]]:
    """Class that each leaf of each tree predicts, leaves from left to right as MLlib numbers them."""
    trees = re.split(r"^\s*Tree \d+ ", model.toDebugString, flags=re.MULTILINE)[1:]
    return [[int(float(leaf)) for leaf in re.findall(r"Predict: (\S+)", tree)] for tree in trees]


def cut_leaf_classes(tree: DecisionTreeClassificationModel, max_depth: int) -> list[int]:
    """Class that each leaf of a tree gets when the tree is cut at a smaller depth.

    Trees grow level by level, so the cut tree is the one that a fit with this
    depth and the same seed gives. Only the nodes above the cut are visited.
    """

    def visit(node, depth: int) -> list[int]:
        below = node.numDescendants()
        if depth == max_depth or not below:
            # Every inner node has two children: n nodes below it are n / 2 + 1 leaves.
            return [int(node.prediction())] * (below // 2 + 1)
        return visit(node.leftChild(), depth + 1) + visit(node.rightChild(), depth + 1)

    return visit(tree._java_obj.rootNode(), 0)


def forest_votes(
    model: RandomForestClassificationModel, df: DataFrame, features, output: str = "prediction",
    max_depth: int | None = None,
) -> DataFrame:
    """Majority vote of the forest's trees (smallest class on ties) and its share of votes.

    `features` are the columns the forest was fitted on, in vector order; they
    are assembled unless `df` has their vector already. MLlib finds the leaf
    that a row reaches in each tree. The leaf's class, looked up in a constant
    array, is the tree's vote; `vote_share` is the winning class's votes over
    the number of trees. With `max_depth`, all trees are cut at this depth.
    """
    assembled = df if FEATURES in df.columns else assemble(df, features)
    unused = {model.getParam(name): "" for name in ("predictionCol", "rawPredictionCol", "probabilityCol")}
    scored = model.copy({**unused, model.leafCol: "_leaves"}).transform(assembled)
    classes = leaf_classes(model) if max_depth is None else [cut_leaf_classes(tree, max_depth) for tree in model.trees]
    table = F.from_json(F.lit(json.dumps(classes)), "array<array<int>>")
    leaves = vector_to_array("_leaves")
    votes = F.array(*[F.get(F.get(table, F.lit(tree)), F.get(leaves, F.lit(tree)).cast("int")) for tree in range(len(classes))])
    counts = [
        F.struct((len(classes) - F.size(F.array_remove("_votes", c))).alias("votes"), F.lit(-c).alias("class"))
        for c in range(model.numClasses)
    ]
    best = F.greatest(*counts)
    voted = scored.withColumn("_votes", votes).withColumn("_best", best)
    return voted.withColumns({output: -F.col("_best.class"), "vote_share": F.col("_best.votes") / len(classes)}).drop(
        "_leaves", "_votes", "_best", *({FEATURES} - set(df.columns))
    )


def tree_nodes(model: DecisionTreeClassificationModel, features, spark: SparkSession) -> DataFrame:
    """One row per node in preorder (root first, left before right).

    node_id, parent_id, depth, is_leaf, feature and threshold of internal nodes
    (rows with value <= threshold go left), prediction (majority class of the
    node's training rows) and n_rows.
    """
    rows = []

    def visit(node, parent, depth):
        node_id = len(rows)
        n_rows = int(round(node.impurityStats().count()))
        prediction = int(node.prediction())
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            rows.append([node_id, parent, depth, False, features[split.featureIndex()], float(split.threshold()),
                         prediction, n_rows])
            visit(node.leftChild(), node_id, depth + 1)
            visit(node.rightChild(), node_id, depth + 1)
        else:
            rows.append([node_id, parent, depth, True, None, None, prediction, n_rows])

    visit(model._java_obj.rootNode(), None, 0)
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "node_id int, parent_id int, depth int, is_leaf boolean, feature string, threshold double, "
        "prediction int, n_rows bigint",
    )


def pipeline_predict(model, df: DataFrame, features, label: str | None = None) -> DataFrame:
    """Assemble `features` and score unseen rows with a fitted tree, forest or naive Bayes model."""
    if isinstance(model, NaiveBayesModel):
        return df.withColumn("prediction", model.predict().cast("int"))
    if isinstance(model, RandomForestClassificationModel):
        return forest_votes(model, df, features)
    return tree_predict(model, assemble(df, features, label))
