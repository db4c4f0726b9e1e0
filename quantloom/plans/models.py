"""Model jobs: training, holdout evaluation, scoring, explanations, the
walk-forward evaluation and the model store.

Jobs build the feature table from the raw inputs, train on a shared-date split
and keep every prediction on the executors; only model parameters and small
summaries (scaler statistics, fold bounds) reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.models import contributions as shap
from quantloom.models import ensemble as ens
from quantloom.operators import features as ft
from quantloom.operators import metrics as m
from quantloom.operators import scoring as sc
from quantloom.operators import signals as sg
from quantloom.plans.evaluation import export_report
from quantloom.plans.features import features_table, load_features
from quantloom.session import checkpointed, run_path, table_path
from quantloom.sources.sinks import table_exists

KEY = ["symbol", "date"]
PROFILE = "daily"


def complete_features(spark: SparkSession, root: str) -> DataFrame:
    """All complete rows of the stored feature table, the newest day of each
    symbol included, which has no outcome yet: the rows to score."""
    return load_features(spark, root).dropna(subset=ft.BASE_FEATURES)


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete, labelled feature rows of the inputs as they are now, written
    out once, so model jobs start from a short lineage."""
    return checkpointed(ens.labelled_rows(features_table(spark, root), ft.BASE_FEATURES, ft.TARGETS))


def split(spark: SparkSession, root: str, train_end: str | None = None):
    """All complete rows, and their labelled ones before and after the split."""
    rows = complete_features(spark, root).persist()
    train, test, end = ens.time_split(ens.labelled_rows(rows, ft.BASE_FEATURES, ft.TARGETS), train_end)
    return rows, train, test, end


def _tag(df: DataFrame, end: str) -> DataFrame:
    return df.withColumn("split", F.when(F.col("date") <= F.lit(end).cast("date"), "train")
                         .otherwise("test"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Features centred and scaled by the training rows' mean and population
    deviation, for every row, tagged train or test."""
    rows, train, _, end = split(spark, root)
    scaler = ens.Scaler.fit(train, ft.BASE_FEATURES)
    z = scaler.transform(rows)
    return _tag(z.select(*KEY, *[f"{c}_z" for c in ft.BASE_FEATURES]), end)


def regime_model(spark: SparkSession, root: str) -> DataFrame:
    rows, train, _, end = split(spark, root)
    bundle = ens.fit_bundle(train, ft.BASE_FEATURES, PROFILE, members=[], with_move=False)
    out = ens.predict(bundle, ft.regime_labels(rows))
    return _tag(out.select(*KEY, "regime_label", "regime", "regime_probability", "regime_probs"), end)


def direction_ensemble(spark: SparkSession, root: str) -> DataFrame:
    rows, train, _, end = split(spark, root)
    bundle = ens.fit_bundle(train, ft.BASE_FEATURES, PROFILE, with_regime=False, with_move=False)
    out = ens.predict(bundle, rows)
    return _tag(out.select(*KEY, "member_probs", "direction_prob", "target_direction"), end)


def move_model(spark: SparkSession, root: str) -> DataFrame:
    rows, train, _, end = split(spark, root)
    bundle = ens.fit_bundle(train, ft.BASE_FEATURES, PROFILE, members=[], with_regime=False)
    out = ens.predict(bundle, rows)
    return _tag(out.select(*KEY, "expected_move", "target_return"), end)


def holdout_report(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Holdout direction, probability and move metrics. With one class the
    holdout AUC is 0; high confidence means p > 0.65 only."""
    cls = m.classification_metrics(preds, keys)
    auc = m.roc_auc(preds, keys, one_class=0.0)
    brier = m.brier_score(preds, keys)
    p = F.col("direction_prob")
    hc = (m.labelled(preds).groupBy(*keys).agg(
        F.avg(F.when(p > 0.65, ((p > 0.5) == (F.col("target_direction") == 1)).cast("double")))
        .alias("high_conf_accuracy"), F.count_if(p > 0.65).alias("high_conf_n")))
    corr = m.move_correlation(preds, keys)
    return (cls.join(auc, keys).join(brier, keys).join(hc, keys).join(corr, keys, "left"))


def train_and_holdout(spark: SparkSession, root: str, train_end: str | None = None) -> DataFrame:
    """Fit every model on the training period, then report holdout metrics
    per instrument and pooled; the fitted bundle is saved to the model store."""
    rows, train, test, end = split(spark, root, train_end)
    bundle = ens.fit_bundle(train, ft.BASE_FEATURES, PROFILE)
    ens.save_bundle(spark, bundle, table_path(spark, "models", root))
    preds = ens.predict(bundle, test).persist()
    per_symbol = holdout_report(preds, ["symbol"])
    pooled = holdout_report(preds.withColumn("symbol", F.lit("ALL")), ["symbol"])
    return per_symbol.unionByName(pooled).withColumn("train_end", F.lit(end).cast("date"))


def stored_bundle(spark: SparkSession, root: str) -> ens.Bundle:
    """The stored model bundle, trained and saved first if there is none."""
    path = table_path(spark, "models", root)
    if not all(table_exists(spark, f"{path}/{part}/_SUCCESS") for part in ("trees", "bundle_meta")):
        _, train, _, _ = split(spark, root)
        ens.save_bundle(spark, ens.fit_bundle(train, ft.BASE_FEATURES, PROFILE), path)
    return ens.load_bundle(spark, path)


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save a fitted bundle, load it back and score with both: the reloaded
    bundle must give the same predictions."""
    rows, train, _, _ = split(spark, root)
    bundle = ens.fit_bundle(train, ft.BASE_FEATURES, PROFILE)
    path = table_path(spark, "model_store_check", root)
    ens.save_bundle(spark, bundle, path)
    loaded = ens.load_bundle(spark, path)
    a = ens.predict(bundle, rows).select(*KEY, F.col("direction_prob").alias("p_fitted"),
                                         F.col("expected_move").alias("m_fitted"))
    b = ens.predict(loaded, rows).select(*KEY, F.col("direction_prob").alias("p_loaded"),
                                         F.col("expected_move").alias("m_loaded"))
    j = a.join(b, KEY)
    return j.withColumn("same", (F.abs(F.col("p_fitted") - F.col("p_loaded")) < 1e-12)
                        & (F.abs(F.col("m_fitted") - F.col("m_loaded")) < 1e-12)) \
            .withColumn("features", F.lit(",".join(loaded.features)))


def feature_contributions(spark: SparkSession, root: str) -> DataFrame:
    """TreeSHAP contributions of the first boosted direction model toward an
    up day, for every feature row."""
    bundle = stored_bundle(spark, root)
    rows = complete_features(spark, root)
    c = shap.contributions(rows, bundle.members["gbt_a"], bundle.features, KEY)
    names = F.array(*[F.lit(f) for f in bundle.features])
    return c.select(*KEY, "base_value", "log_odds",
                    F.map_from_arrays(names, F.col("contributions")).alias("contributions"))


def top_drivers(spark: SparkSession, root: str) -> DataFrame:
    bundle = stored_bundle(spark, root)
    rows = complete_features(spark, root)
    c = shap.contributions(rows, bundle.members["gbt_a"], bundle.features, KEY)
    return sc.top_drivers(shap.as_columns(c, bundle.features, KEY), bundle.features, 5, KEY)


def signal_records(bundle: ens.Bundle, rows: DataFrame) -> DataFrame:
    """Signal records of scored feature rows: bias, probability, move,
    confidence, regime and the top drivers of each row."""
    preds = ens.predict(bundle, rows)
    c = shap.contributions(rows, bundle.members["gbt_a"], bundle.features, KEY)
    drivers = sc.top_drivers(shap.as_columns(c, bundle.features, KEY), bundle.features, 5, KEY)
    p = preds.join(drivers, KEY, "left")
    p = p.withColumn("confidence", sc.confidence_score())
    return p.select(
        "symbol", F.col("date").alias("signal_date"),
        sc.bias_score().alias("bias_score"),
        F.bround("direction_prob", 4).alias("direction_probability"),
        F.bround(F.col("expected_move") * 100, 3).alias("expected_move_pct"),
        "confidence", sc.confidence_label("confidence").alias("confidence_label"),
        "regime", F.bround("regime_probability", 3).alias("regime_probability"),
        "bullish_drivers", "bearish_drivers",
        F.transform("member_probs", lambda x: F.bround(x, 4)).alias("member_probs"),
        F.lit(config.MODEL_VERSION).alias("model_version"))


def score_signals(spark: SparkSession, root: str) -> DataFrame:
    """Score every feature row with the stored models into signal records."""
    return signal_records(stored_bundle(spark, root), complete_features(spark, root))


def two_horizon_split(spark: SparkSession, root: str):
    """Labelled rows of the enhanced features, split after the first 80% of dates."""
    enhanced = with_weekly_end(ft.enhanced_features(load_features(spark, root)))
    rows = ens.labelled_rows(enhanced, ft.ENHANCED_FEATURES,
                             ["target_direction", "target_weekly_direction"]).persist()
    return ens.time_split(rows)


def with_weekly_end(rows: DataFrame) -> DataFrame:
    """Adds ``weekly_end``, the day whose close settles the five-day label."""
    return rows.withColumn("weekly_end", F.lead("date", 5).over(Window.partitionBy("symbol").orderBy("date")))


def settled_by(train: DataFrame, end: str) -> DataFrame:
    """Rows whose five-day label uses no return after ``end``."""
    return train.filter(F.col("weekly_end") <= F.lit(end).cast("date"))


def fit_horizon(train: DataFrame, label: str, profile: str, members: list[str] | None = None) -> ens.Bundle:
    return ens.fit_bundle(train, ft.ENHANCED_FEATURES, profile, label, with_regime=False, with_move=False,
                          members=members)


def two_horizon_predictions(spark: SparkSession, root: str, profile: str = "two_horizon"):
    """Test predictions of a daily and a weekly ensemble on the enhanced features."""
    train, test, end = two_horizon_split(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        daily, weekly = pool.map(lambda rows, label: fit_horizon(rows, label, profile), [train, settled_by(train, end)],
                                 ["target_direction", "target_weekly_direction"])
    d = ens.predict(daily, test).select(*KEY, "direction_prob", "target_direction", "target_return")
    w = ens.predict(weekly, test).select(*KEY, F.col("direction_prob").alias("weekly_prob"),
                                         F.col("target_weekly_direction").alias("weekly_direction"))
    return d, w, end


def horizon_agreement_report(daily: DataFrame, weekly: DataFrame, keys=("symbol",)) -> DataFrame:
    """Where daily and weekly probabilities agree in direction (both strictly
    on one side of 0.5; needs more than 10 rows) and where both are confident
    (> 0.6 or < 0.4; needs more than 5): count, share and daily accuracy.
    Pairs are matched on key and date."""
    keys = list(keys)
    j = daily.join(weekly, [*keys, "date"])
    p, q = F.col("direction_prob"), F.col("weekly_prob")
    agree = ((p > 0.5) & (q > 0.5)) | ((p < 0.5) & (q < 0.5))
    strong = ((p > 0.6) & (q > 0.6)) | ((p < 0.4) & (q < 0.4))
    hit = ((p > 0.5) == (F.col("target_direction") == 1)).cast("double")
    agg = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(agree).alias("agree_n"), F.avg(F.when(agree, hit)).alias("agree_accuracy"),
        F.count_if(strong).alias("strong_n"), F.avg(F.when(strong, hit)).alias("strong_accuracy"))
    return agg.select(
        *keys, "n", "agree_n", (F.col("agree_n") / F.col("n")).alias("agree_share"),
        F.when(F.col("agree_n") > 10, F.col("agree_accuracy")).alias("agree_accuracy"),
        "strong_n", (F.col("strong_n") / F.col("n")).alias("strong_share"),
        F.when(F.col("strong_n") > 5, F.col("strong_accuracy")).alias("strong_accuracy"))


def split_counts(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """Split count per feature of a tree model, from its node table."""
    trees, _ = shap.tree_tables(spark, model)
    counts = {}
    for t in trees:
        for f, _thr, left, _r, _c, _v in t.values():
            if left >= 0:
                counts[features[f]] = counts.get(features[f], 0) + 1
    rows = [(f, counts.get(f, 0)) for f in features]
    return spark.createDataFrame(rows, "feature string, splits bigint")


def top_features(spark: SparkSession, root: str, k: int = 20, profile: str = "two_horizon") -> DataFrame:
    """Features of the enhanced daily ensemble ranked by split count in its
    first boosted model (a top-k report)."""
    train, _, _ = two_horizon_split(spark, root)
    daily = fit_horizon(train, "target_direction", profile, members=["gbt_a"])
    counts = split_counts(spark, daily.members["gbt_a"], daily.features)
    return counts.orderBy(F.col("splits").desc(), "feature").limit(k)


def two_horizon_ensemble(spark: SparkSession, root: str, profile: str = "two_horizon") -> DataFrame:
    """Holdout report of the two-horizon ensembles: accuracy and AUC of both
    horizons, daily Brier score, the conviction sweep and the agreement."""
    d, w, end = two_horizon_predictions(spark, root, profile)
    d = d.persist()
    daily = (m.classification_metrics(d, ["symbol"]).join(m.roc_auc(d, ["symbol"]), "symbol")
             .join(m.brier_score(d, ["symbol"]), "symbol")
             .select("symbol", F.lit("daily").alias("horizon"), "n", "accuracy", "roc_auc",
                     "brier_score"))
    wk = w.withColumnRenamed("weekly_prob", "direction_prob").withColumnRenamed(
        "weekly_direction", "target_direction")
    weekly = (m.classification_metrics(wk, ["symbol"]).join(m.roc_auc(wk, ["symbol"]), "symbol")
              .select("symbol", F.lit("weekly").alias("horizon"), "n", "accuracy", "roc_auc",
                      F.lit(None).cast("double").alias("brier_score")))
    sweep = (m.conviction_sweep(d).groupBy("symbol").agg(F.collect_list(F.struct(
        "threshold", "n", "accuracy", "share")).alias("conviction")))
    agree = horizon_agreement_report(d, w)
    return (daily.unionByName(weekly).join(sweep, "symbol", "left")
            .join(agree.select("symbol", "agree_share", "agree_accuracy", "strong_share",
                               "strong_accuracy"), "symbol", "left")
            .withColumn("train_end", F.lit(end).cast("date")))


def walk_forward_predictions(spark: SparkSession, root: str, start: str = config.WALK_FORWARD_START,
                             parallelism: int = 6, profile: str = PROFILE) -> DataFrame:
    """Refit every model for each walk-forward fold on the rows before it,
    predict its test block and write the predictions of all folds as a table.

    Fold starts are shared by all instruments, so one pooled fit per fold
    trains on every instrument's earlier rows. The models of all folds grow
    together. The first fold decides how many trees its boosted models need, and
    the later ones are given as many.
    """
    rows = labelled_features(spark, root).persist()
    folds = sg.walk_forward_folds(rows, start).persist()
    bounds = sorted({(r["fold"], str(r["test_start"])) for r in
                     folds.select("fold", "test_start").distinct().collect()})  # fold list
    if not bounds:
        raise ValueError("no walk-forward fold has enough training and test rows")
    stride = config.WALK_FORWARD_BLOCK_DAYS
    parts = run_path(spark, "walk_forward")

    ends = [str(date.fromisoformat(test_start) - timedelta(days=1)) for _, test_start in bounds]
    bundles = ens.fit_bundles(rows, ends, ft.BASE_FEATURES, profile)

    def run(bound: tuple[int, str], bundle: ens.Bundle) -> None:
        fold, first_day = bound[0], F.lit(bound[1]).cast("date")
        test = rows.filter(F.col("date").between(first_day, F.date_add(first_day, stride)))
        ens.predict(bundle, test).select(*PREDICTION_COLS).write.parquet(f"{parts}/fold={fold}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(run, bounds, bundles))
    preds = (spark.read.parquet(parts).join(folds.select("symbol", "fold"), ["symbol", "fold"], "left_semi")
             .select("symbol", "fold", *PREDICTION_COLS[1:]))
    path = table_path(spark, f"walk_forward_predictions/{profile}_{start}", root)
    preds.write.mode("overwrite").partitionBy("fold").parquet(path)
    rows.unpersist()
    folds.unpersist()
    return spark.read.parquet(path).select(*preds.columns)


PREDICTION_COLS = ["symbol", "date", "member_probs", "direction_prob", "expected_move", "regime_probs", "regime",
                   "target_direction", "target_return"]


def walk_forward_evaluate(spark: SparkSession, root: str, start: str = config.WALK_FORWARD_START,
                          profile: str = PROFILE) -> DataFrame:
    """Metrics of every walk-forward fold, from models refitted for it on the
    inputs as they are now, and the ``summary`` of each metric over the symbol's
    folds. The predictions and a report are written as well."""
    folds = checkpointed(m.fold_metrics(walk_forward_predictions(spark, root, start, profile=profile)))
    summary = m.fold_summary(folds).persist()
    export_report(folds, summary, table_path(spark, f"walk_forward_report/{profile}_{start}", root),
                  {"start": start, "profile": profile, "test_days": config.WALK_FORWARD_BLOCK_DAYS})
    entries = F.collect_list(F.struct("metric", F.struct("mean", "std", "min", "max")))
    return folds.join(summary.groupBy("symbol").agg(F.map_from_entries(entries).alias("summary")), "symbol")
