"""Training jobs and the two training recipes.

Recipe one (``run_baseline``): split, encode, SMOTE the training rows, scale on
the resampled rows, keep features a preliminary boosted model finds important,
fit a balanced logistic regression and grid-searched boosted trees, and compare
both on the test rows.

Recipe two (``run_tuned``): smoothed ratios, encode, scale, split, rebalance
the training rows (SMOTE to 30%, then undersample to 80%), and tune boosted
trees with an adaptive search scored on the test rows.

Each run saves one bundle that scores plain feature rows, and reports the
metrics of the bundle read back. The bundle is listed in a register, so models
can be compared without training them again.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import encoding, metrics, neighbours, sampling, training
from loanlens.operators.boosting import BoostParams, Fit, TrainingRows
from loanlens.operators.bundle import REPORT, Model, ModelBundle, model_inputs
from loanlens.operators.cleaning import string_columns
from loanlens.operators.features import KEY, LABEL, smoothed_ratio_sql
from loanlens.operators.trees import TreeBundle, gain_importance
from loanlens.plans.etl_jobs import feature_table
from loanlens.plans.prep_jobs import SEED
from loanlens.plans.scoring_jobs import score_metrics
from loanlens.session import current_path, durable, make_current, new_run_dir, publish
from loanlens.sources.csv_io import write_csv

SELECTION_TREES = 200
MIN_IMPORTANCE = 0.01
SPLIT = "split"


def _features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL, SPLIT)]


def encoded_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, encoding.LabelEncoder]:
    ft = feature_table(spark, data_dir)
    enc = encoding.LabelEncoder().fit(ft)
    return enc.transform(ft), enc


# -- single steps -----------------------------------------------------------

def smote(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Feature rows (categories coded) plus synthetic defaulters up to an even balance."""
    coded, enc = encoded_table(spark, data_dir)
    feats = _features(coded)
    out = neighbours.smote(coded.drop(KEY), feats, LABEL, target_ratio=1.0, seed=SEED,
                           integer_cols=tuple(enc.columns), exact=exact)
    return out.select(*feats, LABEL, "synthetic")


def smote_approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE accepting the first round of projection-band neighbour candidates."""
    return smote(spark, data_dir, exact=False)


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    marked = durable(sampling.stratified_split(df, 0.2, SEED))
    return marked.filter("split = 'train'").drop(SPLIT), marked.filter("split = 'test'").drop(SPLIT)


def rebalance_rows(train: DataFrame, feats: list[str], integer_cols: tuple[str, ...]) -> DataFrame:
    over = neighbours.smote(train, feats, LABEL, target_ratio=0.3, seed=SEED, integer_cols=integer_cols)
    over = durable(over)
    return sampling.undersample(over, 0.8, SEED)


@dataclass
class TunedMatrix:
    """Recipe two's rows: as the feature job left them, and as the model sees them, both with their split."""

    table: DataFrame
    matrix: DataFrame
    derived: dict[str, str]
    encoder: encoding.LabelEncoder
    scaler: encoding.StandardScaler

    def part(self, name: str) -> DataFrame:
        return self.matrix.where(F.col(SPLIT) == name).drop(SPLIT)

    def balanced(self) -> DataFrame:
        feats = _features(self.matrix)
        return rebalance_rows(self.part("train").drop(KEY), feats, tuple(self.encoder.columns)).select(*feats, LABEL, "synthetic")


def tuned_matrix(spark: SparkSession, data_dir: str) -> TunedMatrix:
    """Smoothed ratios, category codes and scaling, fitted on all rows of the feature table."""
    table = durable(sampling.stratified_split(feature_table(spark, data_dir), 0.2, SEED))
    derived = smoothed_ratio_sql(table)
    prepared = table.withColumns({c: F.expr(sql) for c, sql in derived.items()})
    prepared = prepared.select(*[c for c in prepared.columns if c not in (LABEL, SPLIT)], LABEL, SPLIT)
    encoder = encoding.LabelEncoder([c for c in string_columns(prepared) if c != SPLIT]).fit(prepared)
    scaler = encoding.StandardScaler([c for c in _features(prepared) if c not in encoder.columns]).fit(prepared)
    return TunedMatrix(table, durable(scaler.transform(encoder.transform(prepared))), derived, encoder, scaler)


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows oversampled to 30% of the majority, then the majority cut to 125% of the minority."""
    return tuned_matrix(spark, data_dir).balanced()


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression on the standardized numeric features."""
    ft = feature_table(spark, data_dir)
    scaler = encoding.StandardScaler().fit(ft)
    scaled = scaler.transform(ft)
    coef, intercept = training.train_logistic(scaled, scaler.columns)
    rows = [(k, v) for k, v in coef.items()] + [("intercept", intercept)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def train_boosted_trees(spark: SparkSession, data_dir: str,
                        params: BoostParams = BoostParams()) -> DataFrame:
    """A boosted-tree ensemble trained on the coded training rows, as a node table."""
    coded, _ = encoded_table(spark, data_dir)
    train, _ = _split(coded)
    model = training.train_boosted_trees(train, _features(coded), params, seed=SEED)
    return TreeBundle([], training.node_table(spark, model)).trees_frame(spark)


def _evaluate(scored: DataFrame, threshold: float) -> tuple[float, float, float]:
    m = metrics.threshold_metrics(scored, [threshold], LABEL, "PROBABILITY").first()
    acc = (m["tp"] + m["tn"]) / m["n"] if m["n"] else 0.0
    den = 2 * m["tp"] + m["fp"] + m["fn"]
    f1 = 2 * m["tp"] / den if den else 0.0
    auc = metrics.roc_auc(scored, LABEL, "PROBABILITY").first()["roc_auc"]
    return acc, f1, auc if auc is not None else 0.5


def _evaluated(bundle: ModelBundle, test: DataFrame) -> ModelBundle:
    """``bundle`` with the test metrics of each of its models filled in."""
    n = test.count()
    for model in bundle.models.values():
        scored = durable(bundle.score(test, model.name).select(LABEL, "PROBABILITY"))
        model.test_rows, (model.accuracy, model.f1, model.roc_auc) = n, _evaluate(scored, model.threshold)
    return bundle


def _register(recipe: str, data_dir: str) -> str:
    """Under which name the bundles that ``recipe`` trained on ``data_dir`` are published."""
    return f"models/{recipe}-{crc32(data_dir.rstrip('/').encode()):08x}"


def _registered(spark: SparkSession, bundle: ModelBundle, name: str) -> str:
    """Save ``bundle`` as the latest of its name."""
    folder = bundle.save(spark, new_run_dir(spark, name))
    make_current(spark, name, folder)
    return folder


# -- recipe one --------------------------------------------------------------

@dataclass
class TrainingRun:
    """What a recipe leaves behind: the saved bundle, every setting tried, and the scored test rows."""

    folder: str
    bundle: ModelBundle
    tried: DataFrame


def _important(spark: SparkSession, train: DataFrame, feats: list[str]) -> list[str]:
    """Features with a share of over ``MIN_IMPORTANCE`` in the gain of a first boosted model; the table is published."""
    rows = TrainingRows(train, feats, LABEL, seed=SEED)
    nodes = rows.nodes(rows.grow([Fit(BoostParams(n_estimators=SELECTION_TREES))])[0])
    bundle = TreeBundle(model_inputs(feats, encoding.LabelEncoder([]), encoding.StandardScaler([])), nodes)
    importance, _ = publish(gain_importance(spark, bundle), "baseline_importance")
    return [r.feature for r in importance.where(F.col("importance") > MIN_IMPORTANCE).orderBy("feature_index").collect()]


def run_baseline(spark: SparkSession, data_dir: str) -> TrainingRun:
    plain_train, plain_test = _split(feature_table(spark, data_dir).drop(KEY))
    encoder = encoding.LabelEncoder().fit(plain_train)
    coded = encoder.transform(plain_train)
    feats = _features(coded)
    resampled = durable(neighbours.smote(coded, feats, LABEL, target_ratio=1.0, seed=SEED,
                                         integer_cols=tuple(encoder.columns)).drop("synthetic"))
    scaler = encoding.StandardScaler(feats).fit(resampled)
    train = scaler.transform(resampled)
    selected = _important(spark, train, feats)
    folds = durable(sampling.stratified_folds(train, 3, SEED))
    scores, best, nodes = training.grid_search(folds, selected, "fold", seed=SEED)
    coefficients, intercept = training.train_logistic(train, selected)
    bundle = _evaluated(ModelBundle({}, model_inputs(selected, encoder, scaler), {
        "logistic_regression": Model("logistic_regression", 0.5, coefficients=coefficients | {"intercept": intercept}),
        "boosted_trees": Model("boosted_trees", 0.3, nodes=nodes)}), plain_test)
    curves = [metrics.roc_curve(bundle.score(plain_test, name)).withColumn("model", F.lit(name)) for name in bundle.models]
    publish(curves[0].unionByName(curves[1]), "baseline_roc")
    grid = spark.createDataFrame(
        [(p.max_depth, p.learning_rate, p.subsample, p.colsample, p.scale_pos_weight, f1, p == best) for p, f1 in scores],
        "max_depth int, learning_rate double, subsample double, colsample double, scale_pos_weight double, "
        "mean_f1 double, best boolean")
    return TrainingRun(_registered(spark, bundle, _register("baseline", data_dir)), bundle, grid)


def baseline_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the first recipe's logistic regression and boosted trees."""
    return run_baseline(spark, data_dir).bundle.report(spark).drop("threshold")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated F1 of all 48 boosted-tree settings of the first recipe; the best is refitted."""
    return run_baseline(spark, data_dir).tried


# -- recipe two --------------------------------------------------------------

def run_tuned(spark: SparkSession, data_dir: str) -> tuple[TrainingRun, DataFrame]:
    """Train and save recipe two's model; returns the run and the feature table with its split, scored by the saved bundle."""
    rows = tuned_matrix(spark, data_dir)
    feats = _features(rows.matrix)
    balanced = durable(rows.balanced())
    done, best, nodes = training.adaptive_search(balanced, rows.part("test"), feats, seed=SEED)
    bundle = _evaluated(ModelBundle(rows.derived, model_inputs(feats, rows.encoder, rows.scaler),
                                    {"tuned_trees": Model("tuned_trees", 0.5, nodes=nodes)}), rows.table.where("split = 'test'"))
    folder = _registered(spark, bundle, _register("tuned", data_dir))
    loaded = ModelBundle.load(spark, folder)
    scored = durable(loaded.score(rows.table, "tuned_trees"))
    publish(metrics.classification_report(scored.where("split = 'test'")), "tuned_classification_report")
    publish(gain_importance(spark, TreeBundle(loaded.inputs, loaded.models["tuned_trees"].nodes)), "tuned_importance")
    trials = spark.createDataFrame(
        [(i, p.n_estimators, p.max_depth, p.learning_rate, p.subsample, p.colsample, p.gamma, p.reg_lambda,
          p.scale_pos_weight, f1, i == best) for i, (p, f1) in enumerate(done)],
        "trial int, n_estimators int, max_depth int, learning_rate double, subsample double, colsample double, "
        "gamma double, reg_lambda double, scale_pos_weight double, f1 double, best boolean")
    return TrainingRun(folder, loaded, publish(trials, "tuned_trials")[0]), scored


def tuned_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the second recipe's tuned boosted trees, and its input count."""
    run, _ = run_tuned(spark, data_dir)
    return run.bundle.report(spark).select("test_rows", "accuracy", "f1", "roc_auc", F.lit(len(run.bundle.inputs)).alias("n_features"))


def adaptive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trials of the second recipe's adaptive search with their test F1."""
    return run_tuned(spark, data_dir)[0].tried


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train recipe two's model and score every applicant with the saved bundle; the scores are exported as CSV.

    Accuracy and ROC AUC over all rows are published beside the export.
    """
    scored = run_tuned(spark, data_dir)[1].select(KEY, LABEL, SPLIT, "PREDICTION", "PROBABILITY")
    path = new_run_dir(spark, "tuned_scores")
    exported = write_csv(scored, path)
    publish(score_metrics(exported), "tuned_scores_metrics")
    make_current(spark, "tuned_scores", path)
    return exported


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1 and ROC AUC of each model that recipe one last saved for ``data_dir``; it runs if there is none."""
    try:
        folder = current_path(spark, _register("baseline", data_dir))
    except FileNotFoundError:
        folder = run_baseline(spark, data_dir).folder
    return spark.read.schema(REPORT).parquet(f"{folder}/models").select("model", "accuracy", "f1", "roc_auc")
