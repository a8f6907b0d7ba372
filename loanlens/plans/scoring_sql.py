"""DuckDB restatements of the fixed-model scoring, metric and encoding jobs.

Each constant is a query over the raw tables and the two model tables,
registered as views under their own names. The model is applied here by
walking the node table with a recursive query (one step per tree level),
which is independent of the library's compiled CASE expressions, so the
two formulations check each other.
"""

from __future__ import annotations

from loanlens.plans.etl_sql import FEATURE_TABLE_SQL, KEPT_COLUMNS, _STRINGS

# Long form of the feature table: one row per (row id, column) with the
# value as a number or as a string.
_LONG = "\nUNION ALL\n".join(
    f"SELECT rid, '{c}' AS name, NULL::DOUBLE AS num, CAST({c} AS VARCHAR) AS str FROM ft_rows" if c in _STRINGS
    else f"SELECT rid, '{c}' AS name, CAST({c} AS DOUBLE) AS num, NULL::VARCHAR AS str FROM ft_rows"
    for c in KEPT_COLUMNS
)

# Malformed model rows are read by fixed rules: a node missing a child (or
# pointing at an absent node or itself) is a leaf worth its value or 0; a split
# on no known feature sends every row down its missing-value branch; a NULL
# threshold sends present inputs right; a NULL missing_left counts as false;
# a NULL mean is 0 and a NULL or zero scale is 1.
SCORED_SQL = f"""
WITH RECURSIVE
ft_rows AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({FEATURE_TABLE_SQL})),
long_values AS MATERIALIZED ({_LONG}),
model_inputs AS MATERIALIZED (
    SELECT r.rid, f.feature_index,
           CASE WHEN f.kind = 'category' THEN
                    coalesce(list_position(f.categories, CASE WHEN v.name IS NULL THEN '0' ELSE v.str END) - 1, -1)
                ELSE (CASE WHEN v.name IS NULL THEN 0 ELSE v.num END - coalesce(f.mean, 0))
                     / coalesce(nullif(f.scale, 0), 1) END AS x
    FROM ft_rows r CROSS JOIN model_features f
    LEFT JOIN long_values v ON v.rid = r.rid AND v.name = f.feature
),
nodes AS MATERIALIZED (
    SELECT n.tree_id, n.node_id, n.feature_index, n.threshold, coalesce(n.missing_left, false) AS missing_left,
           n.left_child, n.right_child, coalesce(n.leaf_value, 0) AS leaf_value,
           n.left_child IS NULL OR n.right_child IS NULL OR n.left_child = n.node_id OR n.right_child = n.node_id
           OR NOT EXISTS (SELECT 1 FROM model_trees c WHERE c.tree_id = n.tree_id AND c.node_id = n.left_child)
           OR NOT EXISTS (SELECT 1 FROM model_trees c WHERE c.tree_id = n.tree_id AND c.node_id = n.right_child)
           AS is_leaf,
           n.feature_index IS NULL OR n.feature_index NOT IN (SELECT feature_index FROM model_features)
           AS featureless
    FROM model_trees n
),
walk AS (
    SELECT r.rid, t.tree_id, 0 AS node_id FROM ft_rows r CROSS JOIN (SELECT DISTINCT tree_id FROM model_trees) t
    UNION ALL
    SELECT w.rid, w.tree_id,
           CASE WHEN n.featureless OR i.x IS NULL THEN
                    CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END
                WHEN n.threshold IS NOT NULL AND i.x < n.threshold THEN n.left_child
                ELSE n.right_child END
    FROM walk w
    JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    LEFT JOIN model_inputs i ON i.rid = w.rid AND i.feature_index = n.feature_index
    WHERE NOT n.is_leaf
),
-- leaves are added left to right in tree order, so equal inputs give equal margins
margins AS (
    SELECT r.rid,
           coalesce(list_reduce(list(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE n.is_leaf),
                                lambda a, b: a + b), 0) AS margin
    FROM ft_rows r
    LEFT JOIN walk w ON w.rid = r.rid
    LEFT JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.is_leaf
    GROUP BY r.rid
)
SELECT r.SK_ID_CURR, r.TARGET, r.NAME_EDUCATION_TYPE, r.CODE_GENDER, m.margin AS MARGIN,
       1 / (1 + exp(-m.margin)) AS PROBABILITY
FROM ft_rows r JOIN margins m ON m.rid = r.rid
"""

PREDICT_PROBABILITY_SQL = f"SELECT SK_ID_CURR, MARGIN, PROBABILITY FROM ({SCORED_SQL})"

APPLY_THRESHOLD_SQL = f"""
SELECT SK_ID_CURR, PROBABILITY,
       CAST(PROBABILITY > 0.3 AS INTEGER) AS PREDICTION_03, CAST(PROBABILITY > 0.5 AS INTEGER) AS PREDICTION_05
FROM ({SCORED_SQL})
"""

_AT_THRESHOLDS = f"""
SELECT t.threshold, s.TARGET, CAST(s.PROBABILITY > t.threshold AS INTEGER) AS pred
FROM ({SCORED_SQL}) s CROSS JOIN (VALUES (0.3::DOUBLE), (0.5::DOUBLE)) t(threshold)
"""

ACCURACY_SQL = f"""
SELECT threshold, avg(CASE WHEN pred = TARGET THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({_AT_THRESHOLDS}) GROUP BY threshold
"""

F1_SCORE_SQL = f"""
SELECT threshold, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM (
    SELECT threshold,
           count(*) FILTER (WHERE pred = 1 AND TARGET = 1) AS tp,
           count(*) FILTER (WHERE pred = 1 AND TARGET = 0) AS fp,
           count(*) FILTER (WHERE pred = 0 AND TARGET = 1) AS fn
    FROM ({_AT_THRESHOLDS}) GROUP BY threshold
)
"""

# Pairs are counted per distinct probability: each positive row beats every
# negative row strictly below it and ties half of those at its own value.
_AUC_PARTS = f"""
WITH s AS ({SCORED_SQL}),
per_score AS (
    SELECT PROBABILITY AS p, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
    FROM s GROUP BY PROBABILITY
),
ranked AS (
    SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS neg_below
    FROM per_score
)
SELECT sum(pos * (neg_below + neg / 2.0)) AS wins, sum(pos) AS n_pos, sum(neg) AS n_neg FROM ranked
"""

ROC_AUC_SQL = f"""
SELECT CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS roc_auc,
       CAST(n_pos AS BIGINT) AS positives, CAST(n_neg AS BIGINT) AS negatives
FROM ({_AUC_PARTS})
"""

BATCH_SCORE_METRICS_SQL = f"""
SELECT a.n, a.accuracy, CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS roc_auc
FROM (SELECT count(*) AS n, avg(CASE WHEN CAST(PROBABILITY > 0.5 AS INTEGER) = TARGET THEN 1.0 ELSE 0.0 END)
             AS accuracy FROM ({SCORED_SQL})) a
CROSS JOIN ({_AUC_PARTS})
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS (SELECT TARGET, CAST(PROBABILITY > 0.5 AS INTEGER) AS pred FROM ({SCORED_SQL})),
per_class AS (
    SELECT CAST(c AS VARCHAR) AS label,
           count(*) FILTER (WHERE pred = c AND TARGET = c) AS hit,
           count(*) FILTER (WHERE pred = c) AS predicted,
           count(*) FILTER (WHERE TARGET = c) AS support
    FROM s CROSS JOIN (VALUES (0), (1)) k(c) GROUP BY c
),
classes AS (
    SELECT label,
           CASE WHEN predicted = 0 THEN 0.0 ELSE hit / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS recall, support
    FROM per_class
),
with_f1 AS (
    SELECT label, precision, recall,
           CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
           support
    FROM classes
),
total AS (SELECT count(*) AS n, avg(CASE WHEN pred = TARGET THEN 1.0 ELSE 0.0 END) AS acc FROM s)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM with_f1
UNION ALL
SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM total
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT CAST(n AS BIGINT) FROM total) FROM with_f1
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), (SELECT CAST(n AS BIGINT) FROM total) FROM with_f1
"""

# The curve walks distinct probabilities from the highest down; an interior
# point whose step from the previous point equals its step to the next one is
# dropped, then the (+inf, 0, 0) start is added.
ROC_CURVE_SQL = f"""
WITH s AS ({SCORED_SQL}),
per_score AS (
    SELECT PROBABILITY AS p, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
    FROM s GROUP BY PROBABILITY
),
cum AS (
    SELECT p, sum(pos) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
              sum(neg) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp
    FROM per_score
),
steps AS (
    SELECT p, tp, fp,
           lag(tp) OVER (ORDER BY p DESC) AS tp_prev, lag(fp) OVER (ORDER BY p DESC) AS fp_prev,
           lead(tp) OVER (ORDER BY p DESC) AS tp_next, lead(fp) OVER (ORDER BY p DESC) AS fp_next
    FROM cum
),
totals AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg FROM per_score)
SELECT 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT p, fp / n_neg, tp / n_pos
FROM steps CROSS JOIN totals
WHERE tp_prev IS NULL OR tp_next IS NULL
   OR NOT (tp - tp_prev = tp_next - tp AND fp - fp_prev = fp_next - fp)
"""

RISK_SEGMENT_SUMMARY_SQL = f"""
SELECT NAME_EDUCATION_TYPE, CODE_GENDER, count(*) AS n, count(*) FILTER (WHERE PROBABILITY > 0.5) AS high_risk,
       avg(PROBABILITY) AS mean_probability, avg(TARGET) AS default_rate
FROM ({SCORED_SQL}) GROUP BY NAME_EDUCATION_TYPE, CODE_GENDER
"""

# Mean gain over the raw node table's split rows (rows with a left child and
# a feature), per model feature, normalised to sum to one.
FEATURE_IMPORTANCE_SQL = """
WITH gains AS (
    SELECT feature_index, avg(gain) AS mean_gain FROM model_trees
    WHERE left_child IS NOT NULL AND feature_index IS NOT NULL GROUP BY feature_index
),
per_feature AS (
    SELECT f.feature, f.feature_index, coalesce(g.mean_gain, 0) AS mean_gain
    FROM model_features f LEFT JOIN gains g ON g.feature_index = f.feature_index
),
total AS (SELECT sum(mean_gain) AS t FROM per_feature)
SELECT feature, feature_index, CASE WHEN t = 0 OR t IS NULL THEN 0.0 ELSE mean_gain / t END AS importance
FROM per_feature CROSS JOIN total
"""

TOP_FEATURES_SQL = f"""
SELECT rank, feature, importance FROM (
    SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
    FROM ({FEATURE_IMPORTANCE_SQL})
) WHERE rank <= 20
"""

_NUMERIC = [c for c in KEPT_COLUMNS if c not in _STRINGS and c not in ("SK_ID_CURR", "TARGET")]
_CODED = [c for c in KEPT_COLUMNS if c in _STRINGS]

STANDARD_SCALE_SQL = f"""
WITH ft AS MATERIALIZED ({FEATURE_TABLE_SQL}),
moments AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _NUMERIC)} FROM ft)
SELECT SK_ID_CURR, TARGET,
       {", ".join(f"({c} - m_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}"
                  for c in _NUMERIC)}
FROM ft CROSS JOIN moments
"""

LABEL_ENCODE_SQL = f"""
WITH ft AS MATERIALIZED ({FEATURE_TABLE_SQL}),
{", ".join(f"d_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
           f"FROM (SELECT DISTINCT {c} AS v FROM ft WHERE {c} IS NOT NULL))" for c in _CODED)}
SELECT ft.SK_ID_CURR, {", ".join(f"d_{c}.code AS {c}" for c in _CODED)}
FROM ft {" ".join(f"LEFT JOIN d_{c} ON d_{c}.v = ft.{c}" for c in _CODED)}
"""

ORACLES: dict[str, str] = {
    "predict_probability": PREDICT_PROBABILITY_SQL,
    "apply_threshold": APPLY_THRESHOLD_SQL,
    "accuracy": ACCURACY_SQL,
    "f1_score": F1_SCORE_SQL,
    "roc_auc": ROC_AUC_SQL,
    "batch_score_metrics": BATCH_SCORE_METRICS_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "risk_segment_summary": RISK_SEGMENT_SUMMARY_SQL,
    "feature_importance": FEATURE_IMPORTANCE_SQL,
    "top_features": TOP_FEATURES_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "label_encode": LABEL_ENCODE_SQL,
}
