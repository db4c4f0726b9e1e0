"""Model training and scoring on MLlib: regime classifiers, four-member
direction ensemble, move regressor, and the time split they train on.

Models pool every target instrument. Splits are on a shared date, so no
instrument's training rows postdate another's test rows. Training data is
persisted once before the iterative fits; everything else stays lazy.

Boosted models get as many trees as help on unseen data: a first fit leaves out
the newest fifth of the training dates and stops when another tree no longer
improves the predictions for them. The model is then fitted with that many trees
on all training rows. The number in the settings is the most it can have.

One training period is fitted by MLlib. For many periods, its small Spark jobs for
every level of every tree take too long; their tree models grow together instead,
by the same rules (see ``trees``).
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.models import trees as tm
from quantloom.operators.features import regime_labels

SEED = 42

# Learner settings: "daily" for next-day models, "two_horizon" for the pair of
# daily and weekly ensembles; "fast" has the same structure with few trees, for
# trying things out. "regime" is the model of one regime against all others.
PROFILES = {
    "daily": {
        "regime": dict(maxIter=200, maxDepth=4, stepSize=0.05),
        "logistic_c": 0.1, "logistic_iter": 1000,
        "gbt_a": dict(maxIter=300, maxDepth=5, stepSize=0.03, subsamplingRate=0.8,
                      featureSubsetStrategy="0.8", minInstancesPerNode=20),
        "forest": dict(numTrees=200, maxDepth=6, minInstancesPerNode=10),
        "gbt_b": dict(maxIter=200, maxDepth=4, stepSize=0.05),
        "move": dict(maxIter=300, maxDepth=5, stepSize=0.03),
    },
    "two_horizon": {
        "logistic_c": 0.05, "logistic_iter": 1000,
        "gbt_a": dict(maxIter=500, maxDepth=4, stepSize=0.02, subsamplingRate=0.7, minInstancesPerNode=30),
        "forest": dict(numTrees=300, maxDepth=5, minInstancesPerNode=15, featureSubsetStrategy="0.6"),
        "gbt_b": dict(maxIter=500, maxDepth=4, stepSize=0.02, subsamplingRate=0.7, minInstancesPerNode=5),
    },
    "fast": {
        "regime": dict(maxIter=10, maxDepth=4, stepSize=0.1),
        "logistic_c": 0.1, "logistic_iter": 100,
        "gbt_a": dict(maxIter=12, maxDepth=5, stepSize=0.1, subsamplingRate=0.8,
                      featureSubsetStrategy="0.8", minInstancesPerNode=20),
        "forest": dict(numTrees=30, maxDepth=6, minInstancesPerNode=10),
        "gbt_b": dict(maxIter=10, maxDepth=4, stepSize=0.1),
        "move": dict(maxIter=12, maxDepth=5, stepSize=0.1),
    },
}
MEMBERS = ["logistic", "gbt_a", "forest", "gbt_b"]
# Share of the training dates that decides on the number of trees, and the least
# relative gain there that another tree must bring.
HELD_OUT, LEAST_GAIN = 0.2, 0.02


def labelled_rows(features: DataFrame, feature_cols: list[str], targets: list[str]) -> DataFrame:
    """Rows with every target and every feature present."""
    return features.dropna(subset=list(targets) + list(feature_cols))


def split_date(rows: DataFrame, fraction: float = 0.8) -> str:
    """The shared split date: training takes the first ``fraction`` of the
    distinct dates. Only the distinct dates (bounded by the calendar) are
    ranked, in one small window."""
    dates = rows.select("date").distinct()
    w = Window.orderBy("date")
    ranked = dates.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy()))
    row = ranked.filter(F.col("_i") == F.floor(F.col("_n") * F.lit(fraction)) - 1).first()
    return str(row["date"])


def time_split(rows: DataFrame, train_end: str | None = None, fraction: float = 0.8):
    end = train_end or split_date(rows, fraction)
    d = F.lit(end).cast("date")
    return rows.filter(F.col("date") <= d), rows.filter(F.col("date") > d), end


@dataclass
class Scaler:
    """Centre and scale by training mean and population std (0 std -> 1)."""
    cols: list[str]
    mean: dict = field(default_factory=dict)
    std: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, cols: list[str]) -> "Scaler":
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = train.agg(*aggs).first()  # one row of 2 x len(cols) numbers
        mean = {c: float(row[f"m_{c}"] or 0.0) for c in cols}
        std = {c: (float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0) for c in cols}
        return cls(cols, mean, std)

    def transform(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": (F.col(c) - F.lit(self.mean[c])) / F.lit(self.std[c])
                               for c in self.cols})

    def to_json(self) -> str:
        return json.dumps({"cols": self.cols, "mean": self.mean, "std": self.std})

    @classmethod
    def from_json(cls, text: str) -> "Scaler":
        d = json.loads(text)
        return cls(d["cols"], d["mean"], d["std"])


def assemble(df: DataFrame, cols: list[str], out: str) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


@dataclass
class Bundle:
    """Fitted models with the ordered feature list. ``regimes`` has one model
    for each regime of the training rows."""
    features: list[str]
    scaler: Scaler
    members: dict = field(default_factory=dict)
    regimes: dict = field(default_factory=dict)
    move: object | None = None
    profile: str = "daily"
    label: str = "target_direction"

    def trees(self) -> dict[str, int]:
        """Number of trees of each boosted model."""
        models = {**{n: self.members[n] for n in self.members if n.startswith("gbt")},
                  **{f"regime {r}": model for r, model in self.regimes.items()}, "move": self.move}
        return {name: model.getNumTrees for name, model in models.items() if model is not None}

    def prepare(self, df: DataFrame) -> DataFrame:
        df = assemble(df, self.features, "features")
        z = [f"{c}_z" for c in self.features]
        return assemble(self.scaler.transform(df), z, "features_z")


def _classifier(name: str, prof: dict, n_train: int):
    if name == "logistic":
        return LogisticRegression(featuresCol="features_z", regParam=1.0 / (prof["logistic_c"] * n_train),
                                  elasticNetParam=0.0, standardization=False,
                                  maxIter=prof["logistic_iter"])
    if name == "forest":
        return RandomForestClassifier(seed=SEED, **prof["forest"])
    return GBTClassifier(seed=SEED, **prof[name])


def _boosted(learner, data: DataFrame, trees: int | None):
    """Fit with the given number of trees, or as many as help on held-out dates."""
    if trees is None:
        trial = learner.copy({learner.validationIndicatorCol: "held_out", learner.validationTol: LEAST_GAIN})
        trees = trial.fit(data).getNumTrees
    return learner.copy({learner.maxIter: trees}).fit(data)


def fit_bundle(train: DataFrame, feature_cols: list[str], profile: str = "daily",
               label: str = "target_direction", with_regime: bool = True,
               with_move: bool = True, members: list[str] | None = None, trees: dict[str, int] | None = None) -> Bundle:
    """Fit the scaler, the direction members, and optionally the regime and
    move models on one (persisted) training frame. ``trees`` gives boosted
    models, by their names in ``Bundle.trees``, a known number of trees."""
    prof = PROFILES[profile]
    train = train.persist()
    scaler = Scaler.fit(train, feature_cols)
    bundle = Bundle(feature_cols, scaler, profile=profile, label=label)
    held_out = F.col("date") > F.lit(split_date(train, 1 - HELD_OUT)).cast("date")
    used = ["features", "features_z", "held_out", F.col(label).cast("double").alias("label")]
    if with_move:
        used.append("target_return")
    if with_regime:
        used.append("regime_label")
    data = bundle.prepare(regime_labels(train) if with_regime else train).withColumn("held_out", held_out).select(*used).persist()
    n = data.count()
    known = trees or {}
    jobs = {}
    for name in MEMBERS if members is None else members:
        learner = _classifier(name, prof, max(n, 1))
        jobs[name] = partial(_boosted, learner, data, known.get(name)) if name.startswith("gbt") else partial(learner.fit, data)
    if with_regime:
        seen = {r["regime_label"] for r in data.select("regime_label").distinct().collect()}  # at most seven
        for name in (r for r in config.REGIMES if r in seen):
            one = data.withColumn("label", (F.col("regime_label") == name).cast("double"))
            jobs[f"regime {name}"] = partial(_boosted, GBTClassifier(seed=SEED, **prof["regime"]), one, known.get(f"regime {name}"))
    if with_move:
        jobs["move"] = partial(_boosted, GBTRegressor(seed=SEED, labelCol="target_return", **prof["move"]),
                               data.filter(F.col("target_return").isNotNull()), known.get("move"))
    # Independent fits run as concurrent Spark jobs on the same cached data.
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
        fitted = {name: job.result() for name, job in running.items()}
    bundle.move = fitted.pop("move", None)
    bundle.regimes = {r: fitted.pop(f"regime {r}") for r in config.REGIMES if f"regime {r}" in fitted}
    bundle.members = fitted
    data.unpersist()
    train.unpersist()
    return bundle


def _settings(name: str, how: dict, width: int, label: int, last_day: int) -> tm.Settings:
    kind = "forest" if "numTrees" in how else "regressor" if name == "move" else "classifier"
    share = float(how.get("featureSubsetStrategy", width ** -0.5 if kind == "forest" else 1))
    return tm.Settings(kind, label, last_day, how.get("numTrees") or how["maxIter"], how["maxDepth"], math.ceil(round(share * width, 6)),
                       how.get("minInstancesPerNode", 1), how.get("stepSize", 1.0), how.get("subsamplingRate", 1.0))


def _day(text: str) -> int:
    return (date.fromisoformat(text) - date(1970, 1, 1)).days


def fit_bundles(rows: DataFrame, ends: list[str], feature_cols: list[str], profile: str = "daily",
                label: str = "target_direction", with_regime: bool = True, with_move: bool = True,
                members: list[str] | None = None, trees: dict[str, int] | None = None) -> list[Bundle]:
    """One bundle for each of the ascending ``ends``, fitted on the rows up to that
    day. The first period that has a boosted model decides on its number of trees,
    and the first period alone on the bins of the features. These bundles predict;
    saving and explaining need one from ``fit_bundle``."""
    prof, members = PROFILES[profile], MEMBERS if members is None else members
    rows = rows.persist()
    labels = {"_direction": F.col(label).cast("double")}
    learners = {name: (prof[name], "_direction") for name in members if name != "logistic"}
    since = {}
    if with_move:
        labels["_return"] = F.col("target_return")
        learners["move"] = prof["move"], "_return"
    if with_regime:
        seen = {r["regime_label"]: str(r["since"]) for r in
                regime_labels(rows).groupBy("regime_label").agg(F.min("date").alias("since")).collect()}  # at most seven
        for i, name in enumerate(r for r in config.REGIMES if r in seen):
            labels[f"_regime{i}"] = (F.col("regime_label") == name).cast("double")
            learners[f"regime {name}"], since[f"regime {name}"] = (prof["regime"], f"_regime{i}"), seen[name]
    places, width = list(labels), len(feature_cols)
    wanted = {(end, name): _settings(name, how, width, places.index(target), _day(end))
              for end in ends for name, (how, target) in learners.items() if since.get(name, end) <= end}

    def linear(end: str) -> Bundle:
        train = rows.filter(F.col("date") <= F.lit(end).cast("date"))
        bundle = Bundle(feature_cols, Scaler.fit(train, feature_cols), profile=profile, label=label)
        if "logistic" in members:
            learner = LogisticRegression(featuresCol="features_z", regParam=1.0 / (prof["logistic_c"] * max(train.count(), 1)),
                                         elasticNetParam=0.0, standardization=False, maxIter=prof["logistic_iter"])
            bundle.members["logistic"] = learner.fit(bundle.prepare(train).select("features_z", labels["_direction"].alias("label")))
        return bundle

    # Independent fits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=5) as pool, ThreadPoolExecutor(max_workers=1) as forest_pool:
        bundles = [pool.submit(linear, end) for end in ends]
        first = rows.filter(F.col("date") <= F.lit(ends[0]).cast("date"))
        cuts = tm.cut_points(time_split(first, fraction=1 - HELD_OUT)[0], feature_cols)
        data = (regime_labels(rows) if with_regime else rows).withColumns(labels)
        blocks = tm.binned(data, feature_cols, places, cuts)
        forests = forest_pool.submit(tm.forests, blocks, {k: s for k, s in wanted.items() if s.kind == "forest"}, width, SEED)
        boosted = {k: s for k, s in wanted.items() if s.kind != "forest"}
        grown = _grown(rows, blocks, boosted, width, trees or {}) | forests.result()
        blocks.unpersist()
        bundles = {end: bundle.result() for end, bundle in zip(ends, bundles, strict=True)}
    models = {k: tm.TreeModel.fitted(wanted[k].kind, feature_cols, grown[k], cuts) for k in wanted}
    for end, bundle in bundles.items():
        bundle.members = {name: bundle.members.get(name) or models[end, name] for name in members}
        bundle.regimes = {r: models[end, f"regime {r}"] for r in config.REGIMES if (end, f"regime {r}") in models}
        bundle.move = models.get((end, "move"))
    rows.unpersist()
    return list(bundles.values())


def _grown(rows: DataFrame, blocks, models: dict, width: int, known: dict[str, int]) -> dict:
    """Trees of all boosted models, as many as known or as help on held-out dates."""
    trials, starts = {}, {}
    for (end, name), settings in models.items():
        if name not in known and name not in {tried for _, tried in trials}:
            if end not in starts:
                starts[end] = _day(split_date(rows.filter(F.col("date") <= F.lit(end).cast("date")), 1 - HELD_OUT))
            trials[end, name] = replace(settings, last_day=starts[end], checked_to=settings.last_day)
    helpful = {name: len(trees) for (_, name), trees in tm.boost(blocks, trials, width, SEED, LEAST_GAIN).items()}
    sized = {(end, name): replace(s, trees=(known | helpful)[name]) for (end, name), s in models.items()}
    return tm.boost(blocks, sized, width, SEED, LEAST_GAIN)


def up_probability(model, df: DataFrame, out: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction")


def predict(bundle: Bundle, df: DataFrame) -> DataFrame:
    """Member up-probabilities, their equal-weight mean, the expected move,
    and regime probabilities in the fixed regime order: each regime's own
    probability, divided by their sum (0 for a regime absent from training)."""
    out = bundle.prepare(df)
    names = list(bundle.members)
    for name in names:
        out = up_probability(bundle.members[name], out, f"p_{name}")
    out = out.withColumn("member_probs", F.array(*[F.col(f"p_{n}") for n in names]))
    out = out.withColumn("direction_prob", sum(F.col(f"p_{n}") for n in names) / F.lit(float(len(names))))
    if bundle.move is not None:
        out = bundle.move.transform(out).withColumnRenamed("prediction", "expected_move")
    if bundle.regimes:
        for name, model in bundle.regimes.items():
            out = up_probability(model, out, f"is_{name}")
        of_all = sum(F.col(f"is_{name}") for name in bundle.regimes)
        full = F.array(*[F.col(f"is_{name}") / of_all if name in bundle.regimes else F.lit(0.0) for name in config.REGIMES])
        out = out.withColumn("regime_probs", full).drop(*[f"is_{name}" for name in bundle.regimes])
        best = F.array_max("regime_probs")
        out = out.withColumns({
            "regime": F.element_at(F.array(*[F.lit(x) for x in config.REGIMES]),
                                   F.array_position("regime_probs", best).cast("int")),
            "regime_probability": best,
        })
    return out.drop("features", "features_z", *[f"{c}_z" for c in bundle.features],
                    *[f"p_{n}" for n in names])


MODEL_TYPES = {
    "logistic": LogisticRegressionModel, "gbt_a": GBTClassificationModel,
    "forest": RandomForestClassificationModel, "gbt_b": GBTClassificationModel,
}


def save_bundle(spark, bundle: Bundle, path: str) -> None:
    """Save every model with MLlib's writer and, last, the metadata (feature
    order, scaler, models) as a one-row JSON table beside them."""
    models = {**bundle.members, **{f"regimes/{name}": model for name, model in bundle.regimes.items()}}
    if bundle.move is not None:
        models["move"] = bundle.move
    for name, model in models.items():
        model.write().overwrite().save(f"{path}/{name}")
    meta = {"features": bundle.features, "scaler": bundle.scaler.to_json(), "members": list(bundle.members),
            "regimes": list(bundle.regimes), "has_move": bundle.move is not None,
            "profile": bundle.profile, "label": bundle.label}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/bundle_meta")


def load_bundle(spark, path: str) -> Bundle:
    meta = json.loads(spark.read.text(f"{path}/bundle_meta").first()[0])
    return Bundle(meta["features"], Scaler.from_json(meta["scaler"]),
                  {n: MODEL_TYPES[n].load(f"{path}/{n}") for n in meta["members"]},
                  {n: GBTClassificationModel.load(f"{path}/regimes/{n}") for n in meta["regimes"]},
                  GBTRegressionModel.load(f"{path}/move") if meta["has_move"] else None, meta["profile"], meta["label"])


__all__ = ["PROFILES", "Bundle", "fit_bundle", "fit_bundles", "predict", "time_split", "save_bundle",
           "load_bundle", "labelled_rows", "Scaler"]
