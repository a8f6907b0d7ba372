"""Boosted-tree scoring bundles as Spark column expressions.

A bundle is two small tables: the model's inputs in order (with scaling
constants or category lists) and its trees as one row per node. Both are
model-sized and never grow with the data, so they are collected once
(their size is checked) and compiled into ordinary column expressions:

* input j: numeric ``(value - mean) / scale``; category: 0-based position of
  the value in the stored list, -1 when unlisted or NULL, scaled too if the
  feature has a scale; a feature the table lacks is 0 before scaling;
* each tree: nested ``CASE WHEN x < threshold`` from the root, a NULL input
  going left exactly when the node says ``missing_left``;
* margin: the sum of the reached leaf values (tree 0 holds the base log-odds);
  probability = 1 / (1 + e^-margin).

Scoring is then a single projection inside whole-stage code generation: no
shuffle, no Python worker, identical for batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.tables import SCHEMAS

MAX_MODEL_NODES = 1_000_000
MAX_MODEL_FEATURES = 100_000
#: The largest model that is compiled into one expression.
COMPILED_NODES = 4_000


@dataclass(frozen=True)
class ModelFeature:
    index: int
    name: str
    kind: str  # "numeric" or "category"
    mean: float | None = None
    scale: float | None = None
    categories: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Node:
    tree_id: int
    node_id: int
    feature_index: int | None
    threshold: float | None
    missing_left: bool | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    cover: float
    gain: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left_child is None or self.right_child is None


@dataclass
class TreeBundle:
    """Model inputs plus a tree ensemble in node-table form."""

    features: list[ModelFeature]
    nodes: list[Node]
    metadata: dict = field(default_factory=dict)

    # -- construction ---------------------------------------------------------
    @classmethod
    def from_tables(cls, features: DataFrame, trees: DataFrame) -> "TreeBundle":
        n_nodes = trees.count()
        n_feats = features.count()
        if n_nodes > MAX_MODEL_NODES or n_feats > MAX_MODEL_FEATURES:
            raise ValueError(f"model too large to compile: {n_nodes} nodes, {n_feats} features")
        feats = [
            ModelFeature(r["feature_index"], r["feature"], r["kind"], r["mean"], r["scale"],
                         tuple(r["categories"]) if r["categories"] is not None else None)
            for r in features.orderBy("feature_index").collect()
        ]
        nodes = [Node(**{k: r[k] for k in Node.__dataclass_fields__}) for r in trees.dropDuplicates(
            ["tree_id", "node_id"]).collect()]
        return cls(feats, nodes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeBundle":
        """Read a bundle saved with :meth:`save`; a missing folder is an error."""
        folder = folder.rstrip("/")
        if not _exists(spark, f"{folder}/features") or not _exists(spark, f"{folder}/trees"):
            raise FileNotFoundError(f"no model bundle at {folder}")
        feats = spark.read.schema(SCHEMAS["model_features"]).parquet(f"{folder}/features")
        trees = spark.read.schema(SCHEMAS["model_trees"]).parquet(f"{folder}/trees")
        return cls.from_tables(feats, trees)

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write the bundle to one self-contained folder (features/ and trees/)."""
        folder = folder.rstrip("/")
        self.features_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/features")
        self.trees_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/trees")
        return folder

    def features_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f.index, f.name, f.kind, f.mean, f.scale, list(f.categories) if f.categories is not None else None)
                for f in self.features]
        return spark.createDataFrame(rows, SCHEMAS["model_features"])

    def trees_frame(self, spark: SparkSession) -> DataFrame:
        rows = [tuple(getattr(n, k) for k in Node.__dataclass_fields__) for n in self.nodes]
        return spark.createDataFrame(rows, SCHEMAS["model_trees"])

    # -- structure ------------------------------------------------------------
    def trees(self) -> dict[int, dict[int, Node]]:
        """Each tree's nodes reachable from node 0, with malformed nodes made well defined.

        * a node missing a child, or pointing at an absent or enclosing node,
          is a leaf; a NULL leaf value counts as 0;
        * a split on no known feature sees a missing input, so every row takes
          its missing-value branch, and the split is replaced by that child;
        * a NULL threshold has nothing below it: present inputs go right;
        * a NULL ``missing_left`` sends missing inputs right; a NULL cover is 0.
        """
        raw: dict[int, dict[int, Node]] = {}
        for n in self.nodes:
            raw.setdefault(n.tree_id, {})[n.node_id] = n
        n_features = len(self.features)
        return {t: _well_formed(nodes, n_features) for t, nodes in raw.items()}

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    # -- compiled expressions -------------------------------------------------
    def input_sql(self, df_columns: list[str]) -> list[str]:
        """SQL for the transformed model inputs, in model order."""
        present = set(df_columns)
        return [_model_input_sql(f, f.name in present) for f in self.features]

    def margin_sql(self, inputs: list[str]) -> str:
        """SQL for the margin: the sum over trees of the reached leaf value."""
        terms = [f"({_tree_sql(t, 0, inputs)})" for _, t in sorted(self.trees().items()) if t]
        return " + ".join(terms) if terms else "0D"

    def with_inputs(self, df: DataFrame, prefix: str = "_x") -> tuple[DataFrame, list[str]]:
        """Append the transformed inputs as columns ``_x0, _x1, ...``."""
        names = [f"{prefix}{j}" for j in range(len(self.features))]
        exprs = [f"{e} AS {n}" for e, n in zip(self.input_sql(df.columns), names)]
        return df.selectExpr("*", *exprs), names

    def score(self, df: DataFrame, margin_col: str = "MARGIN", prob_col: str = "PROBABILITY") -> DataFrame:
        """Append the margin (log-odds) and default probability to each row.

        Generated code can't hold large ensembles; those are walked as arrays, for a batch of rows at a time,
        which adds the same leaves in the same order.
        """
        staged, names = self.with_inputs(df)
        if len(self.nodes) > COMPILED_NODES:
            scored = staged.withColumn(margin_col, walk_trees(self.trees())(*names))
        else:
            scored = staged.selectExpr("*", f"{self.margin_sql(names)} AS {margin_col}")
        return scored.withColumn(prob_col, probability(F.col(margin_col))).drop(*names)


def walk_trees(trees: dict[int, dict[int, Node]]) -> Callable[..., Column]:
    """A function of the model inputs, in order, that returns the margin."""
    flat = []
    for _, nodes in sorted(trees.items()):
        at = {node_id: i for i, node_id in enumerate(sorted(nodes))}  # the root comes first
        rows = [(-1, 0.0, False, i, i, n.leaf_value) if n.is_leaf else
                (n.feature_index, n.threshold, n.missing_left, at[n.left_child], at[n.right_child], 0.0)
                for n, i in ((nodes[node_id], i) for node_id, i in at.items())]
        flat.append(tuple(map(np.array, zip(*rows))))

    @F.arrow_udf("double")
    def margin(*inputs: pa.Array) -> pa.Array:
        values = np.stack([x.to_numpy(zero_copy_only=False) for x in inputs])
        missing = np.stack([x.is_null().to_numpy(zero_copy_only=False) for x in inputs])
        row, total = np.arange(values.shape[1]), np.zeros(values.shape[1])
        for feature, threshold, missing_left, left, right, value in flat:
            at = np.zeros(len(row), np.int64)
            while (feature[at] >= 0).any():
                f = feature[at]
                goes_left = np.where(missing[f, row], missing_left[at], values[f, row] < threshold[at])
                at = np.where(goes_left, left[at], right[at])
            total = total + value[at]
        return pa.array(total)

    return margin


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(x: float) -> str:
    if x != x:
        return "double('NaN')"
    if x in (float("inf"), float("-inf")):
        return "double('Infinity')" if x > 0 else "double('-Infinity')"
    return repr(float(x)) + "D"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _model_input_sql(f: ModelFeature, present: bool) -> str:
    if f.kind == "category":
        if not present:
            return "0D"
        cats = ", ".join(sql_string(v) for v in (f.categories or ()))
        arr = f"array({cats})" if cats else "CAST(array() AS ARRAY<STRING>)"
        code = f"CAST(coalesce(array_position({arr}, CAST({_q(f.name)} AS STRING)) - 1, -1) AS DOUBLE)"
        return code if f.scale is None else f"(({code} - {sql_double(f.mean or 0.0)}) / {sql_double(f.scale or 1.0)})"
    scale = f.scale if f.scale not in (None, 0) else 1.0
    mean = f.mean if f.mean is not None else 0.0
    if not present:
        return sql_double((0.0 - mean) / scale)
    return f"((CAST({_q(f.name)} AS DOUBLE) - {sql_double(mean)}) / {sql_double(scale)})"


def _tree_sql(nodes: dict[int, Node], node_id: int, inputs: list[str]) -> str:
    n = nodes[node_id]
    if n.is_leaf:
        return sql_double(float(n.leaf_value or 0.0))
    x = inputs[n.feature_index]
    below = f"{x} < {sql_double(n.threshold)}"
    go_left = f"({x} IS NULL OR {below})" if n.missing_left else below
    return (f"CASE WHEN {go_left} THEN {_tree_sql(nodes, n.left_child, inputs)} "
            f"ELSE {_tree_sql(nodes, n.right_child, inputs)} END")


def _well_formed(nodes: dict[int, Node], n_features: int) -> dict[int, Node]:
    out: dict[int, Node] = {}

    def leaf(n: Node) -> int:
        out[n.node_id] = Node(n.tree_id, n.node_id, None, None, None, None, None,
                              float(n.leaf_value or 0.0), float(n.cover or 0.0), None)
        return n.node_id

    def visit(node_id: int, path: frozenset) -> int | None:
        n = nodes.get(node_id)
        if n is None or node_id in path:
            return None
        kids = (n.left_child, n.right_child)
        if any(k is None or k not in nodes or k in path or k == node_id for k in kids):
            return leaf(n)
        inner = path | {node_id}
        if n.feature_index is None or not 0 <= n.feature_index < n_features:
            routed = visit(n.left_child if n.missing_left else n.right_child, inner)
            return routed if routed is not None else leaf(n)
        left, right = visit(n.left_child, inner), visit(n.right_child, inner)
        if left is None or right is None:
            return leaf(n)
        threshold = float("-inf") if n.threshold is None else float(n.threshold)
        out[node_id] = Node(n.tree_id, node_id, n.feature_index, threshold, bool(n.missing_left), left, right,
                            None, float(n.cover or 0.0), n.gain)
        return node_id

    root = visit(0, frozenset())
    if root is None:
        return {}
    if root != 0:
        # the root itself was a featureless split: the routed child stands in for it
        out[0] = replace(out[root], node_id=0)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def gain_importance(spark: SparkSession, bundle: TreeBundle, trees: DataFrame | None = None) -> DataFrame:
    """(feature, feature_index, importance): mean split gain per feature, summing to 1.

    Computed from the node table with one grouped aggregate; features never
    split on get 0.
    """
    trees = trees if trees is not None else bundle.trees_frame(spark)
    feats = bundle.features_frame(spark).select("feature_index", "feature")
    mean_gain = (trees.filter(F.col("left_child").isNotNull() & F.col("feature_index").isNotNull())
                 .groupBy("feature_index").agg(F.avg("gain").alias("mean_gain")))
    joined = feats.join(mean_gain, "feature_index", "left").withColumn(
        "mean_gain", F.coalesce("mean_gain", F.lit(0.0)))
    total = joined.agg(F.sum("mean_gain")).first()[0] or 0.0
    return joined.select(
        "feature", "feature_index",
        (F.col("mean_gain") / F.lit(total) if total else F.lit(0.0)).alias("importance"),
    )
