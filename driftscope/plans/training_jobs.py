"""Training, tuning, scoring and explanation jobs per model family.

The model frame is the composed preprocessing output of each family's
baseline rows, one vector per row (columns in name order), with the
numeric target, the seeded train/test split and cross-validation folds.
It is checkpointed once per session and table folder.
"""

from __future__ import annotations

import itertools
import json
import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftscope.functions.payload import nan_to_null, CATEGORICAL_FEATURES, json_number, max_probability, parse_payload
from driftscope.operators import evaluate as ev
from driftscope.operators import prep, train
from driftscope.operators import vectors as vec
from driftscope.plans import prep_jobs
from driftscope.plans.frames import DEFAULT_AS_OF, broadcast_small, distinct_predictions, family_members, registry, ts
from driftscope.session import materialize, work_dir
from driftscope.sources.model_store import ModelStore, StoredModel

KEY = "baseline_row_id"
FOLDS = 5
LEADERBOARD_ALGORITHMS = ("linear", "random_forest", "gradient_boosting")
_CACHE: dict = {}


def _cache_key(spark: SparkSession, root: str, name: str):
    return (spark.sparkContext.applicationId, root.rstrip("/"), name)


def _cached(spark, root, name, build):
    k = _cache_key(spark, root, name)
    if k not in _CACHE:
        _CACHE[k] = build()
    return _CACHE[k]


def model_frame(spark: SparkSession, root: str) -> tuple[DataFrame, dict, dict]:
    """(frame, feature names per family, task per family).

    frame: baseline_row_id, family, task, features (vector), label, split,
    fold (5 stratified folds of the train part) and cv_fold (5 stratified
    folds of all rows).
    """
    def build():
        chain = prep_jobs.fit_preprocessing(spark, root)
        names = prep_jobs.kept_columns(chain)
        vecs = prep_jobs.preprocessed_rows(spark, root, chain).select(
            KEY, "family", array_to_vector("values").alias("features"))
        rows = prep_jobs.split_rows(spark, root)
        split = prep.stratified_split(rows, ["family", "stratum"], KEY)
        train_part = split.where(F.col("split") == "train")
        folds = prep.fold_column(train_part, ["family", "stratum"], KEY, FOLDS).select(KEY, "fold")
        cv_folds = prep.fold_column(rows, ["family", "stratum"], KEY, FOLDS).select(KEY, F.col("fold").alias("cv_fold"))
        frame = (split.select(KEY, "family", "task", F.col("target").alias("label"), "split")
                 .join(vecs.drop("family"), KEY).join(folds, KEY, "left").join(cv_folds, KEY, "left"))
        frame = materialize(frame)
        tasks = {r["family"]: r["task"] for r in frame.select("family", "task").distinct().collect()}
        return frame, names, tasks, chain
    frame, names, tasks, _ = _cached(spark, root, "model_frame", build)
    return frame, names, tasks


def preprocessing_chain(spark: SparkSession, root: str) -> prep.PreprocessingChain:
    model_frame(spark, root)
    return _cached(spark, root, "model_frame", lambda: None)[3]


# ------------------------------------------------------------ leaderboard

def _leaderboard(spark: SparkSession, root: str):
    frame, names, tasks = model_frame(spark, root)

    def build():
        rows, best = [], {}
        for family in sorted(tasks):
            task = tasks[family]
            df = frame.where(F.col("family") == family)
            tr, te = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
            n_tr, n_te = tr.count(), te.count()
            jobs = []
            for algo in LEADERBOARD_ALGORITHMS:
                est = train.make_estimator(algo, task)
                jobs.append(lambda est=est: train.fit(est, tr))
                for f in range(FOLDS):
                    jobs.append(lambda est=est, f=f: train.score(train.fit(est, tr.where(F.col("fold") != f)),
                                                                 tr.where(F.col("fold") == f), task))
            results = train.parallel(jobs, workers=8)
            for i, algo in enumerate(LEADERBOARD_ALGORITHMS):
                chunk = results[i * (FOLDS + 1):(i + 1) * (FOLDS + 1)]
                model, folds = chunk[0], chunk[1:]
                ok = not isinstance(model, Exception) and not any(isinstance(x, Exception) for x in folds)
                name = "logistic_regression" if (algo == "linear" and task == "classification") else \
                    ("linear_regression" if algo == "linear" else algo)
                row = {"family": family, "algorithm": name, "num_train": n_tr, "num_test": n_te,
                       "train_score": train.score(model, tr, task) if ok else None,
                       "test_score": train.score(model, te, task) if ok else None,
                       "cv_mean": float(np.mean(folds)) if ok else None,
                       "cv_std": train.pop_std(folds) if ok else None}
                rows.append(row | {"model": model if ok else None})
                if ok:
                    best.setdefault(family, []).append((row["cv_mean"], name, model))
        best_models = {}
        for family, cands in best.items():
            cands.sort(key=lambda c: (-c[0], c[1]))
            best_models[family] = {"algorithm": cands[0][1], "model": cands[0][2], "task": tasks[family],
                                   "features": names[family]}
        for r in rows:
            r["is_best"] = r["family"] in best_models and best_models[r["family"]]["algorithm"] == r["algorithm"]
        return rows, best_models
    return _cached(spark, root, "leaderboard", build)


def best_models(spark: SparkSession, root: str) -> dict:
    return _leaderboard(spark, root)[1]


def train_model_leaderboard(spark: SparkSession, root: str, model_dir: str | None = None,
                            table: str | None = None) -> DataFrame:
    """Candidate algorithms per family with held-out and cross-validated scores."""
    rows, best = _leaderboard(spark, root)
    schema = ("family string, algorithm string, num_train bigint, num_test bigint, train_score double, "
              "test_score double, cv_mean double, cv_std double, is_best boolean")
    out = spark.createDataFrame([(r["family"], r["algorithm"], r["num_train"], r["num_test"], r["train_score"],
                                  r["test_score"], r["cv_mean"], r["cv_std"], r["is_best"]) for r in rows], schema)
    if model_dir:
        for family, b in best.items():
            b["model"].write().overwrite().save(f"{model_dir.rstrip('/')}/{family}/model")
        preprocessing_chain(spark, root).save(f"{model_dir.rstrip('/')}/preprocessing.json")
    if table:
        out.write.mode("overwrite").parquet(table)
    return out


def publish_models(spark: SparkSession, root: str, path: str, overwrite: bool = False) -> ModelStore:
    """Save every fitted candidate of the leaderboard, with its preprocessing."""
    (rows, _), (_, names, tasks), store = _leaderboard(spark, root), model_frame(spark, root), ModelStore(spark, path)
    chain = preprocessing_chain(spark, root)
    about = ("family", "algorithm", "test_score", "cv_mean")
    store.save({f"{r['family']}_{r['algorithm']}": StoredModel(r["model"], chain, {c: r[c] for c in about} | {
        "task": tasks[r["family"]], "features": list(names[r["family"]])}) for r in rows if r["model"] is not None}, overwrite)
    return store


def saved_model_registry(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Models of the store at ``path``, with their test score before and after loading."""
    store, (frame, _, _) = publish_models(spark, root, path or work_dir(spark, "model-store")), model_frame(spark, root)
    rows = []
    for name, registered_at, _ in store.names().collect():
        loaded = store.load(name)
        about = loaded.about
        test = frame.where((F.col("family") == about["family"]) & (F.col("split") == "test"))
        rows.append((name, about["family"], about["algorithm"], registered_at, about["test_score"],
                     train.score(loaded.model, test, about["task"])))
    return spark.createDataFrame(rows, "model_name string, family string, algorithm string, registered_at timestamp, "
                                       "test_score double, reloaded_test_score double")


def stored_best_models(spark: SparkSession, root: str, path: str | None = None) -> dict[str, StoredModel]:
    """Each family's best model by cross-validation, as loaded from a model store.

    Without ``path``, the leaderboard's models are saved to a new store first.
    """
    def load():
        store = ModelStore(spark, path) if path else publish_models(spark, root, work_dir(spark, "model-store"))
        best: dict[str, tuple] = {}
        for name, _, about in store.names().collect():
            about = json.loads(about)
            best.setdefault(about["family"], []).append((-about["cv_mean"], about["algorithm"], name))
        return {family: store.load(min(found)[2]) for family, found in best.items()}
    return load() if path else _cached(spark, root, "stored_best_models", load)


# ------------------------------------------------------------ model zoo

def _fit_table(spark, root, algorithms_for, extra=None) -> list[dict]:
    frame, names, tasks = model_frame(spark, root)
    out = []
    for family in sorted(tasks):
        task = tasks[family]
        df = frame.where(F.col("family") == family)
        tr, te = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
        algos = algorithms_for(task)
        models = train.parallel([lambda a=a: train.fit(train.make_estimator(a, task), tr) for a in algos], workers=8)
        n_tr, n_te = tr.count(), te.count()
        for a, m in zip(algos, models):
            row = {"family": family, "algorithm": a, "num_train": n_tr, "num_test": n_te, "model": m,
                   "task": task, "features": names[family]}
            if not isinstance(m, Exception):
                row["train_score"] = train.score(m, tr, task)
                row["test_score"] = train.score(m, te, task)
            out.append(row)
    return out


def linear_models(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Logistic regression per classification family; linear, ridge, lasso
    and elastic net per regression family."""
    fits = _cached(spark, root, "linear", lambda: _fit_table(
        spark, root, lambda t: ["logistic_regression"] if t == "classification"
        else ["linear", "ridge", "lasso", "elastic_net"]))
    rows = []
    for r in fits:
        m = r["model"]
        if isinstance(m, Exception):
            rows.append((r["family"], r["algorithm"].removesuffix("_regression"), r["num_train"], r["num_test"], None, None, None))
            continue
        coef = m.coefficients.toArray() if hasattr(m, "coefficients") else m.coefficientMatrix.toArray()[0]
        rows.append((r["family"], r["algorithm"].removesuffix("_regression"), r["num_train"], r["num_test"], r.get("test_score"),
                     float(m.intercept), {n: float(c) for n, c in zip(r["features"], coef)}))
        if model_dir:
            m.write().overwrite().save(f"{model_dir.rstrip('/')}/{r['family']}/{r['algorithm']}")
    return spark.createDataFrame(rows, "family string, algorithm string, num_train bigint, num_test bigint, "
                                       "test_score double, intercept double, coefficients map<string,double>")


TREE_ALGORITHMS = ("random_forest", "extra_trees", "gradient_boosting", "xgboost", "lightgbm")


def tree_ensembles(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Forest, extra trees, gradient boosting and its two presets per family."""
    fits = _cached(spark, root, "trees", lambda: _fit_table(spark, root, lambda t: list(TREE_ALGORITHMS)))
    rows = []
    for r in fits:
        rows.append((r["family"], r["algorithm"], r["num_train"], r["num_test"], r.get("train_score"),
                     r.get("test_score")))
        if model_dir and not isinstance(r["model"], Exception):
            r["model"].write().overwrite().save(f"{model_dir.rstrip('/')}/{r['family']}/{r['algorithm']}")
    return spark.createDataFrame(rows, "family string, algorithm string, num_train bigint, num_test bigint, "
                                       "train_score double, test_score double")


def kernel_svm_classifier(spark: SparkSession, root: str, folds: int = 3, components: int = 200) -> DataFrame:
    """Linear SVM on random Fourier features per classification family; C
    and gamma chosen by cross-validation on the train part."""
    frame, names, tasks = model_frame(spark, root)
    rows = []
    for family in sorted(f for f, t in tasks.items() if t == "classification"):
        df = frame.where(F.col("family") == family)
        tr, te = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
        d = len(names[family])
        var = tr.select(F.explode(vector_to_array("features")).alias("x")).agg(F.var_pop("x")).first()[0] or 1.0
        n_tr = tr.count()
        grid = list(itertools.product((0.1, 1.0, 10.0), ("scale", "0.01", "0.1")))

        def rff(data, gamma):
            g = 1.0 / (d * var) if gamma == "scale" else float(gamma)
            return data.withColumn("features", train.random_fourier_features(F.col("features"), d, g, components,
                                                                             keep_inputs=True))

        # Features per kernel width are computed once and reused by every C and fold.
        mapped = {g: materialize(rff(df, g).withColumn("fold", F.pmod(F.col("fold"), F.lit(folds))))
                  for g in ("scale", "0.01", "0.1")}

        def cv(c, gamma):
            est = train.make_estimator("linear_svc", "classification", {"regParam": 1.0 / (c * max(n_tr, 1))})
            data = mapped[gamma].where(F.col("split") == "train")
            scores = train.cv_scores(est, data, "classification", folds)
            return float(np.mean([s for s in scores if not isinstance(s, Exception)]))

        cvs = train.parallel([lambda c=c, g=g: cv(c, g) for c, g in grid], workers=3)
        best = max(((s, -i) for i, s in enumerate(cvs) if not isinstance(s, Exception)), default=None)
        if best is None:
            rows.append((family, None, None, None))
            continue
        c, gamma = grid[-best[1]]
        est = train.make_estimator("linear_svc", "classification", {"regParam": 1.0 / (c * max(n_tr, 1))})
        model = train.fit(est, mapped[gamma].where(F.col("split") == "train"))
        rows.append((family, float(c), gamma, train.score(model, mapped[gamma].where(F.col("split") == "test"),
                                                            "classification")))
    return spark.createDataFrame(rows, "family string, c double, gamma string, test_score double")


def knn_model(spark: SparkSession, root: str, k: int = 5, weights: str = "uniform") -> DataFrame:
    """k-nearest-neighbour prediction of every test row from the train rows."""
    frame, names, tasks = model_frame(spark, root)
    arr = vector_to_array("features")
    train_rows = frame.where(F.col("split") == "train").select(
        F.col(KEY).alias("vector_id"), arr.alias("embedding"), F.col("family").alias("model_name"),
        F.lit(None).cast("string").alias("category"), F.col("label").alias("_label"))
    test_rows = frame.where(F.col("split") == "test").select(
        F.col(KEY).alias("query_id"), arr.alias("embedding"), F.lit(k).alias("top_k"),
        F.lit("euclidean").alias("metric"), F.col("family").alias("model_name"),
        F.lit(None).cast("string").alias("category"))
    nn = vec.top_k(train_rows.drop("_label"), test_rows, use_filters=True)
    nn = nn.join(train_rows.select("vector_id", "_label"), "vector_id").join(
        frame.select(F.col(KEY).alias("query_id"), "family", "task"), "query_id")
    wt = F.lit(1.0) if weights == "uniform" else 1.0 / F.greatest(F.col("score"), F.lit(1e-12))
    reg = nn.groupBy("query_id", "family").agg((F.sum(wt * F.col("_label")) / F.sum(wt)).alias("_mean"),
                                                F.first("task").alias("task"))
    votes = nn.groupBy("query_id", "family", "_label").agg(F.sum(wt).alias("_v"))
    w = Window.partitionBy("query_id").orderBy(F.col("_v").desc(), F.col("_label").asc())
    top = votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("query_id", F.col("_label").alias("_vote"))
    out = reg.join(top, "query_id")
    return out.select(F.col("query_id").alias(KEY), "family",
                      F.when(F.col("task") == "classification", F.col("_vote")).otherwise(F.col("_mean")).alias("prediction"))


def hyperparameter_search(spark: SparkSession, root: str, mode: str = "grid", trials: int = 50,
                          model_dir: str | None = None) -> DataFrame:
    """Cross-validated search of random-forest trees and depth per family;
    the best setting is refitted on the whole train part."""
    frame, names, tasks = model_frame(spark, root)
    if mode == "grid":
        settings = list(itertools.product((20, 50, 100), (5, 10)))
    else:
        rng = np.random.default_rng(42)
        settings = sorted({(int(rng.integers(10, 101)), int(rng.integers(2, 11))) for _ in range(trials)})
    rows = []
    for family in sorted(tasks):
        task = tasks[family]
        tr = frame.where((F.col("family") == family) & (F.col("split") == "train"))
        res = train.parallel([lambda t=t, d=d: train.cv_scores(
            train.make_estimator("random_forest", task, {"numTrees": t, "maxDepth": d}), tr, task, FOLDS)
            for t, d in settings], workers=2)
        scored = []
        for (t, d), sc in zip(settings, res):
            if isinstance(sc, Exception):
                scored.append((t, d, None, None))
            else:
                scored.append((t, d, float(np.mean(sc)), train.pop_std(sc)))
        valid = [s for s in scored if s[2] is not None]
        best = min(valid, key=lambda s: (-s[2], s[0], s[1])) if valid else None
        for t, d, m, s in scored:
            rows.append((family, t, d, m, s, best is not None and (t, d) == best[:2]))
        if best and model_dir:
            model = train.fit(train.make_estimator("random_forest", task, {"numTrees": best[0], "maxDepth": best[1]}), tr)
            model.write().overwrite().save(f"{model_dir.rstrip('/')}/{family}/tuned_random_forest")
    return spark.createDataFrame(rows, "family string, trees int, max_depth int, cv_mean double, cv_std double, "
                                       "is_best boolean")


def cross_validated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold accuracy, precision, recall and F1 of each classification
    family's best algorithm, with mean, spread and a 95% interval."""
    frame, names, tasks = model_frame(spark, root)
    best = best_models(spark, root)
    rows = []
    for family in sorted(f for f, t in tasks.items() if t == "classification" and f in best):
        df = frame.where(F.col("family") == family)
        algo = best[family]["algorithm"]
        algo = "linear" if algo in ("logistic_regression", "linear_regression") else algo

        def fold(f):
            m = train.fit(train.make_estimator(algo, "classification"), df.where(F.col("cv_fold") != f))
            p = m.transform(df.where(F.col("cv_fold") == f)).select(F.lit(f).alias("f"), "label", "prediction")
            return ev.classification_metrics(ev.confusion_counts(p, ["f"]), ["f"]).first().asDict()

        res = train.parallel([lambda f=f: fold(f) for f in range(FOLDS)], workers=5)
        for metric, col in (("accuracy", "accuracy"), ("precision", "weighted_precision"),
                            ("recall", "weighted_recall"), ("f1", "weighted_f1")):
            vals = [r[col] for r in res if not isinstance(r, Exception)]
            m = float(np.mean(vals)) if vals else None
            s = train.pop_std(vals)
            rows.append((family, metric, vals, m, s, m - 1.96 * s if vals else None, m + 1.96 * s if vals else None))
    return spark.createDataFrame(rows, "family string, metric string, fold_scores array<double>, mean double, "
                                       "std double, ci_low double, ci_high double")


# ------------------------------------------------------------ robustness

def _numeric_mask(names: list[str]) -> list[bool]:
    return [n not in CATEGORICAL_FEATURES for n in names]


def noise_robustness(spark: SparkSession, root: str, sigmas=(0.01, 0.05, 0.1), seed: int = 42) -> DataFrame:
    """Unchanged-prediction share and accuracy lost under Gaussian input noise."""
    frame, names, tasks = model_frame(spark, root)
    best = best_models(spark, root)
    rows = []
    for family in sorted(f for f, t in tasks.items() if t == "classification" and f in best):
        model = best[family]["model"]
        mask = _numeric_mask(names[family])
        te = frame.where((F.col("family") == family) & (F.col("split") == "test"))
        clean = model.transform(te).select(KEY, "label", F.col("prediction").alias("_clean"))
        for sigma in sigmas:
            arr = vector_to_array("features")
            noisy = te.withColumn("features", array_to_vector(F.array(*[
                arr[i] + (sigma * train.hashed_normal(seed, F.col(KEY), F.lit(i), F.lit(sigma)) if mask[i] else F.lit(0.0))
                for i in range(len(mask))])))
            p = model.transform(noisy).select(KEY, F.col("prediction").alias("_noisy")).join(clean, KEY)
            r = p.agg(F.avg((F.col("_noisy") == F.col("_clean")).cast("double")).alias("u"),
                      F.avg((F.col("_clean") == F.col("label")).cast("double")).alias("ac"),
                      F.avg((F.col("_noisy") == F.col("label")).cast("double")).alias("an")).first()
            rows.append((family, float(sigma), r["u"], r["ac"], r["an"],
                         (r["ac"] - r["an"]) if r["ac"] is not None else None))
    return spark.createDataFrame(rows, "family string, sigma double, unchanged_share double, accuracy_clean double, "
                                       "accuracy_noisy double, accuracy_drop double")


def _score_col(task: str):
    return "accuracy" if task == "classification" else "r2"


def _score_df(pred: DataFrame, task: str) -> float | None:
    if task == "classification":
        return pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    r = ev.regression_metrics(pred.withColumn("_g", F.lit(1)), ["_g"], "label", "prediction").first()
    return r["r2"]


def permutation_importance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Score lost by each family's best model when one column is shuffled
    across the test rows (a seeded permutation), against true labels."""
    from driftscope.operators.ranks import positions
    frame, names, tasks = model_frame(spark, root)
    best = best_models(spark, root)
    rows = []
    for family in sorted(best):
        model, task = best[family]["model"], tasks[family]
        te = frame.where((F.col("family") == family) & (F.col("split") == "test")).select(KEY, "label", "features")
        base = _score_df(model.transform(te), task)
        arr = vector_to_array("features")
        by_id = positions(te.withColumn("_g", F.lit(1)), ["_g"], KEY).select(KEY, "label", "features",
                                                                            F.col("pos").alias("_p"))
        for i, name in enumerate(names[family]):
            perm = positions(te.withColumn("_g", F.lit(1)).withColumn("_h", F.xxhash64(F.lit(seed), F.lit(i), F.col(KEY))),
                             ["_g"], "_h", [KEY]).select(F.col("pos").alias("_p"), arr[i].alias("_donor"))
            x = by_id.join(perm, "_p")
            a = vector_to_array("features")
            x = x.withColumn("features", array_to_vector(F.array(*[
                F.col("_donor") if j == i else a[j] for j in range(len(names[family]))])))
            shuffled = _score_df(model.transform(x), task)
            rows.append((family, name, base, shuffled, (base - shuffled) if base is not None and shuffled is not None
                         else None))
    return spark.createDataFrame(rows, "family string, feature_name string, base_score double, "
                                       "shuffled_score double, importance double")


def model_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances (trees) or absolute coefficients (linear) of each
    family's best model, ranked."""
    best = best_models(spark, root)
    rows = []
    for family, b in sorted(best.items()):
        imp = train.feature_importances(b["model"], b["features"])
        ranked = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))
        rows += [(family, n, v, i + 1) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "family string, feature_name string, importance double, rank int")


# ------------------------------------------------------------ explanations

def _output_col(task: str):
    return (vector_to_array("probability")[1] if task == "classification" else F.col("prediction"))


def shapley_attributions(spark: SparkSession, root: str, permutations: int = 8, background_rows: int = 100,
                         seed: int = 42) -> DataFrame:
    """Sampled-permutation Shapley values of the best model's output (class-1
    probability or prediction) for every test row against background rows.

    Each (row, permutation) explodes into p + 1 hybrid inputs that are scored
    in one batch; marginal contributions are summed per (row, feature).
    """
    frame, names, tasks = model_frame(spark, root)
    best = best_models(spark, root)
    parts = []
    for family in sorted(best):
        model, task, p = best[family]["model"], tasks[family], len(names[family])
        fam = frame.where(F.col("family") == family)
        bg = (fam.where(F.col("split") == "train").withColumn("_h", F.xxhash64(F.lit(seed), F.col(KEY)))
              .orderBy("_h").limit(background_rows).select(F.row_number().over(Window.orderBy("_h")).alias("_b"),
                                                           vector_to_array("features").alias("_z")))
        nbg = bg.count()
        te = fam.where(F.col("split") == "test").select(KEY, vector_to_array("features").alias("_x"))
        perm = F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))).alias("_m")
        x = te.select(KEY, "_x", perm)
        # Permutation order: features sorted by a seeded hash per (row, m).
        order = F.transform(F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(p - 1)), lambda j: F.struct(
            F.xxhash64(F.lit(seed), F.col(KEY), F.col("_m"), j).alias("h"), j.alias("j")))), lambda s: s["j"])
        x = x.withColumn("_order", order).withColumn(
            "_b", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(KEY), F.col("_m")), F.lit(nbg)) + 1)
        x = x.join(F.broadcast(bg), "_b")
        x = x.select(KEY, "_m", "_x", "_z", "_order", F.explode(F.sequence(F.lit(0), F.lit(p))).alias("_k"))
        # Inputs: the first _k features of the order from x, the rest from z.
        hyb = F.transform(F.sequence(F.lit(0), F.lit(p - 1)), lambda j: F.when(
            F.array_position(F.slice("_order", 1, F.greatest(F.col("_k"), F.lit(1))), j) > 0,
            F.when(F.col("_k") > 0, F.col("_x")[j]).otherwise(F.col("_z")[j])).otherwise(F.col("_z")[j]))
        x = x.withColumn("features", array_to_vector(hyb))
        scored = model.transform(x).select(KEY, "_m", "_k", "_order", _output_col(task).alias("_f"))
        w = Window.partitionBy(KEY, "_m").orderBy("_k")
        contrib = scored.withColumn("_d", F.col("_f") - F.lag("_f").over(w)).where(F.col("_k") > 0)
        contrib = contrib.select(KEY, F.element_at("_order", F.col("_k")).alias("_j"), "_d")
        phi = contrib.groupBy(KEY, "_j").agg((F.sum("_d") / permutations).alias("shapley_value"))
        fx = scored.where(F.col("_k") == p).groupBy(KEY).agg(F.first("_f").alias("prediction"))
        base = model.transform(bg.select(array_to_vector("_z").alias("features"))).agg(
            F.avg(_output_col(task)).alias("base_value"))
        names_df = spark.createDataFrame([(i, n) for i, n in enumerate(names[family])], "_j int, feature_name string")
        out = phi.join(F.broadcast(names_df), "_j").join(fx, KEY)
        bval = base.first()["base_value"]
        parts.append(out.select(F.lit(family).alias("family"), KEY, "feature_name", "shapley_value",
                                F.lit(bval).alias("base_value"), "prediction"))
    res = parts[0]
    for q in parts[1:]:
        res = res.unionByName(q)
    return res


def local_surrogate_weights(spark: SparkSession, root: str, samples: int = 50, top: int = 10,
                            seed: int = 42) -> DataFrame:
    """Top weights of a locally weighted ridge surrogate per test row, fitted
    to perturbed copies scored by the best model."""
    frame, names, tasks = model_frame(spark, root)
    best = best_models(spark, root)
    parts = []
    for family in sorted(best):
        model, task, p = best[family]["model"], tasks[family], len(names[family])
        te = frame.where((F.col("family") == family) & (F.col("split") == "test")).select(
            KEY, vector_to_array("features").alias("_x"))
        x = te.select(KEY, "_x", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("_s"))
        noise = [F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(train.hashed_normal(seed, F.col(KEY), F.col("_s"), F.lit(j)))
                 for j in range(p)]
        x = x.withColumn("_d", F.array(*noise))
        x = x.withColumn("features", array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(p - 1)),
                                                                 lambda j: F.col("_x")[j] + F.col("_d")[j])))
        scored = model.transform(x).select(KEY, "_d", _output_col(task).alias("_y"))
        width = 0.75 * math.sqrt(p)
        fnames = names[family]

        def fit(pdf: pd.DataFrame) -> pd.DataFrame:
            d = np.stack(pdf["_d"].to_numpy())
            y = pdf["_y"].to_numpy(float)
            wts = np.exp(-(d ** 2).sum(axis=1) / width ** 2)
            a = np.hstack([np.ones((len(d), 1)), d])
            reg = np.eye(p + 1)
            reg[0, 0] = 0.0
            coef = np.linalg.solve(a.T @ (a * wts[:, None]) + reg, a.T @ (wts * y))[1:]
            order = sorted(range(p), key=lambda j: (-abs(coef[j]), fnames[j]))[:top]
            return pd.DataFrame({KEY: pdf[KEY].iloc[0], "rank": list(range(1, len(order) + 1)),
                                 "feature_name": [fnames[j] for j in order], "weight": [float(coef[j]) for j in order]})

        res = scored.groupBy(KEY).applyInPandas(fit, f"{KEY} long, rank int, feature_name string, weight double")
        parts.append(res.select(F.lit(family).alias("family"), KEY, "rank", "feature_name", "weight"))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


# ------------------------------------------------------------------ scoring

def score_rows(spark: SparkSession, root: str, rows: DataFrame, model_store: str | None = None) -> DataFrame:
    """Score rows (prediction_id, model_id, input_data, ...) with the stored best
    model of their model's family: score, probability_1, confidence."""
    best = stored_best_models(spark, root, model_store)
    fam = broadcast_small(registry(spark, root).select("model_id", "family"))
    x = rows.join(fam, "model_id").withColumn("_m", parse_payload("input_data")).where(F.col("_m").isNotNull())
    parts = []
    for family, b in sorted(best.items()):
        sub = x.where(F.col("family") == family).withColumn(
            "features", array_to_vector(b.preprocessing.row_features(family, b.about["features"], F.col("_m"))))
        scored = b.model.transform(sub)
        if b.about["task"] == "classification":
            prob = vector_to_array("probability")
            sel = [F.col("prediction").alias("score"), prob[1].alias("probability_1"), F.array_max(prob).alias("confidence")]
        else:
            sel = [F.col("prediction").alias("score"), F.lit(None).cast("double").alias("probability_1"),
                   F.lit(1.0).alias("confidence")]
        keep = [c for c in rows.columns if c not in ("input_data",)]
        parts.append(scored.select(*keep, "family", *sel))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_scoring(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 24,
                  scored_table: str | None = None, report_table: str | None = None, model_store: str | None = None) -> DataFrame:
    """Score a day of logged inputs with each family's best stored model; optionally
    append the scored rows and write one drift report per model for the batch.
    With ``model_store``, the folder of a model store, nothing is trained."""
    end = ts(as_of)
    rows = distinct_predictions(spark, root, ["model_id", "prediction_time", "input_data"],
                                (F.col("prediction_time") > end - F.make_dt_interval(hours=F.lit(hours)))
                                & (F.col("prediction_time") <= end))
    out = score_rows(spark, root, rows.select("prediction_id", "model_id", "input_data"), model_store).select(
        "prediction_id", "model_id", "family", "score", "probability_1", "confidence")
    if scored_table:
        from driftscope.sources import sinks
        sinks.append_new(out, scored_table, ["prediction_id"])
    if report_table:
        from driftscope.plans.drift_jobs import drift_reports
        drift_reports(spark, root, as_of, hours).write.mode("append").parquet(report_table)
    return out


# --------------------------------------------------- search and user code

EVOLUTION_SPACE = {"regParam": ("log", 1e-4, 1.0), "elasticNetParam": ("float", 0.0, 1.0),
                   "maxIter": ("int", 20, 100), "standardization": ("choice", [True, False])}


def evolutionary_search(spark: SparkSession, root: str, population: int = 4, generations: int = 3,
                        folds: int = 3, seed: int = 42) -> DataFrame:
    """Genetic search of linear-model settings per family; each fitness is
    the mean cross-validated score, and every generation is recorded."""
    from driftscope.operators.genetic import evolve
    frame, names, tasks = model_frame(spark, root)
    rows = []
    for family in sorted(tasks):
        task = tasks[family]
        tr = frame.where((F.col("family") == family) & (F.col("split") == "train")).withColumn(
            "fold", F.pmod(F.col("fold"), F.lit(folds)))

        def fitness(pop):
            def one(p):
                scores = train.cv_scores(train.make_estimator("linear", task, dict(p)), tr, task, folds)
                good = [s for s in scores if not isinstance(s, Exception) and s is not None]
                return float(np.mean(good)) if good else None
            return train.parallel([lambda p=p: one(p) for p in pop], workers=4)

        best, history = evolve(lambda pop: [None if isinstance(v, Exception) else v for v in fitness(pop)],
                               EVOLUTION_SPACE, population, generations, seed=seed)
        for h in history:
            rows.append((family, h["generation"], h["best"], h["worst"], h["mean"], h["diversity"],
                         json.dumps(h["best_params"], sort_keys=True)))
    return spark.createDataFrame(rows, "family string, generation int, best_fitness double, worst_fitness double, "
                                       "mean_fitness double, diversity double, best_params string")


def byo_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every distinct logged input of the classification families with
    a caller-side nearest-centroid object; its centroids are class means of
    the labelled logged inputs, computed by Spark."""
    from driftscope.operators.byo import NearestCentroidModel, score_with_model
    from driftscope.plans.eval_jobs import backfill_ground_truth
    members = broadcast_small(family_members(spark, root).where(F.col("task") == "classification"))
    labels = backfill_ground_truth(spark, root).select("prediction_id", F.col("actual_value").alias("label"))
    rows = distinct_predictions(spark, root, ["model_id", "input_data"]).join(members, "model_id")
    parts = []
    for r in members.select("family", "feature_names").dropDuplicates(["family"]).collect():
        nums = [f for f in r["feature_names"] if f not in CATEGORICAL_FEATURES]
        fam = rows.where(F.col("family") == r["family"]).withColumn("_m", parse_payload("input_data"))
        from driftscope.functions.payload import variant_number
        fam = fam.select("prediction_id", "model_id", "family",
                         *[variant_number(F.try_element_at(F.col("_m"), F.lit(c))).alias(c) for c in nums])
        stats = fam.agg(*[F.avg(c).alias(f"m_{c}") for c in nums], *[F.stddev_pop(c).alias(f"s_{c}") for c in nums]).first()
        cents = fam.join(labels.where(F.col("label").isNotNull()), "prediction_id").groupBy("label").agg(
            *[F.avg(c).alias(c) for c in nums]).orderBy("label").collect()
        if not cents:
            continue
        mean = np.array([stats[f"m_{c}"] or 0.0 for c in nums])
        scale = np.array([stats[f"s_{c}"] or 1.0 for c in nums])
        centroids = np.array([[((row[c] if row[c] is not None else mean[i]) - mean[i]) / (scale[i] or 1.0)
                               for i, c in enumerate(nums)] for row in cents])
        model = NearestCentroidModel([row["label"] for row in cents], centroids, mean, scale)
        parts.append(score_with_model(fam, model, nums, ["prediction_id", "model_id", "family"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def custom_step_composition(spark: SparkSession, root: str) -> DataFrame:
    """A caller-defined pipeline over the scoring log: de-duplicate, tag
    latency, branch on whether probabilities are wanted, and fan out to two
    per-model summaries merged by a join."""
    from driftscope.operators.pipeline import ConditionalStep, ParallelStep, Step, run_pipeline
    log = read_log = distinct_predictions(spark, root, ["model_id", "prediction_time", "response_time_ms",
                                                        "prediction_probability", "drift_score"])
    steps = [
        Step("tag_latency", lambda df, ctx: df.withColumn(
            "slow", F.coalesce(F.col("response_time_ms") > ctx.get("slow_ms", 100.0), F.lit(False)))),
        ConditionalStep("confidence", lambda df, ctx: df.withColumn("confidence", max_probability("prediction_probability")),
                        condition=lambda df, ctx: ctx.get("with_confidence", True)),
        ParallelStep("summaries", lambda df, ctx: df, branches=[
            Step("traffic", lambda df, ctx: df.groupBy("model_id").agg(
                F.count(F.lit(1)).alias("requests"), F.count_if("slow").alias("slow_requests"))),
            Step("quality", lambda df, ctx: df.groupBy("model_id").agg(
                F.avg("confidence").alias("mean_confidence"),
                F.count_if(nan_to_null(F.col("drift_score")) > 0.05).alias("drifted")))],
            merge="join", keys=["model_id"]),
    ]
    del read_log
    return run_pipeline(log, steps, {"slow_ms": 100.0, "with_confidence": True})
