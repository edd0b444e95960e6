"""Model evaluation operators over (by..., label, prediction[, score]) rows.

Everything is built from grouped counts: confusion counts for the class
metrics, and counts per distinct score with the bucketed running sum for
ROC-AUC and average precision, so no group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftscope.operators.ranks import running_sums


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(by..., actual_class, predicted_class, n) over the union of classes,
    zero cells included."""
    from driftscope.session import materialize
    by = list(by)
    # Counts per (group, actual, predicted) are small; they are materialised
    # once because every metric reads them several times.
    cells = materialize(df.groupBy(*by, F.col(label).alias("actual_class"), F.col(prediction).alias("predicted_class"))
                        .agg(F.count(F.lit(1)).alias("n")))
    classes = (cells.select(*by, F.col("actual_class").alias("c"))
               .unionByName(cells.select(*by, F.col("predicted_class").alias("c"))).distinct())
    grid = classes.withColumnRenamed("c", "actual_class").join(
        classes.withColumnRenamed("c", "predicted_class"), by)
    return grid.join(cells, [*by, "actual_class", "predicted_class"], "left").select(
        *by, "actual_class", "predicted_class", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class_metrics(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., class, tp, support, predicted, precision, recall, f1) with 0
    on a zero denominator."""
    by = list(by)
    act = confusion.groupBy(*by, F.col("actual_class").alias("class")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual_class") == F.col("predicted_class"),
                                                  F.col("n")).otherwise(0)).alias("tp"))
    pred = confusion.groupBy(*by, F.col("predicted_class").alias("class")).agg(F.sum("n").alias("predicted"))
    x = act.join(pred, [*by, "class"], "full_outer").fillna(0, ["support", "tp", "predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    x = x.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return x.withColumn("f1", f1)


def classification_metrics(confusion: DataFrame, by: Sequence[str], positive: float = 1.0) -> DataFrame:
    """Accuracy, support-weighted precision/recall/F1, and positive-class
    metrics per group."""
    by = list(by)
    pc = per_class_metrics(confusion, by)
    agg = pc.groupBy(*by).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("_tp"), F.count(F.lit(1)).alias("num_classes"),
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(f"weighted_{m}")
          for m in ("precision", "recall", "f1")],
        *[F.max(F.when(F.col("class") == positive, F.col(m))).alias(f"pos_{m}") for m in ("precision", "recall", "f1")])
    return agg.select(*by, F.col("rows").cast("long"), (F.col("_tp") / F.col("rows")).alias("accuracy"),
                      "weighted_precision", "weighted_recall", "weighted_f1",
                      *[F.coalesce(F.col(f"pos_{m}"), F.lit(0.0)).alias(f"pos_{m}")
                        for m in ("precision", "recall", "f1")], "num_classes")


def class_report(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-class rows plus 'macro avg' and 'weighted avg' rows."""
    by = list(by)
    pc = per_class_metrics(confusion, by)
    label = F.when(F.col("class") == F.floor("class"), F.col("class").cast("long").cast("string")) \
        .otherwise(F.col("class").cast("string"))
    rows = pc.select(*by, label.alias("class_label"), "precision", "recall", F.col("f1").alias("f1_score"),
                     F.col("support").cast("long"))
    macro = pc.groupBy(*by).agg(F.lit("macro avg").alias("class_label"), F.avg("precision").alias("precision"),
                                F.avg("recall").alias("recall"), F.avg("f1").alias("f1_score"),
                                F.sum("support").cast("long").alias("support"))
    w = lambda m: F.sum(F.col(m) * F.col("support")) / F.sum("support")
    weighted = pc.groupBy(*by).agg(F.lit("weighted avg").alias("class_label"), w("precision").alias("precision"),
                                   w("recall").alias("recall"), w("f1").alias("f1_score"),
                                   F.sum("support").cast("long").alias("support"))
    return rows.unionByName(macro).unionByName(weighted)


def roc_auc_average_precision(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                              positive: float = 1.0) -> DataFrame:
    """Binary ROC-AUC (ties count half) and average precision per group."""
    from driftscope.session import materialize
    by = list(by)
    counts = materialize(df.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == positive).alias("_pos"), F.count_if(F.col(label) != positive).alias("_neg")))
    asc = running_sums(counts, by, "_s", ["_pos", "_neg"])
    auc = asc.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("cum__neg") + 0.5 * F.col("_neg"))).alias("_u"),
        F.first("tot__pos").alias("positives"), F.first("tot__neg").alias("negatives"))
    desc = running_sums(counts, by, "_s", ["_pos", "_neg"], descending=True)
    tp = F.col("cum__pos") + F.col("_pos")
    pp = F.col("cum__pos") + F.col("cum__neg") + F.col("_pos") + F.col("_neg")
    ap = desc.groupBy(*by).agg(F.sum(F.col("_pos") / F.col("tot__pos") * tp / pp).alias("_ap"))
    out = auc.join(ap, by)
    return out.select(*by, (F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
                      F.col("positives").cast("long"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
                      F.when(F.col("positives") > 0, F.col("_ap")).alias("average_precision"))


def one_vs_rest_auc(rows: DataFrame, by: Sequence[str], label: str = "label", scores: str = "scores") -> DataFrame:
    """(by..., roc_auc): each actual class against the rest, weighted by its rows.

    ``scores`` is an array of (name, score) with every class at most once; a
    class that it lacks scores 0.  Ties count half.  Null with one class only.
    """
    from driftscope.session import materialize
    by = list(by)
    sizes = rows.groupBy(*by, F.col(label).alias("name")).agg(F.count(F.lit(1)).alias("_in"))
    sizes = materialize(sizes.withColumn("_out", F.sum("_in").over(Window.partitionBy(*by)) - F.col("_in")))
    same = F.col("e.name") == F.col(label)
    given = (rows.select(*by, label, F.explode(scores).alias("e"))
             .groupBy(*by, F.col("e.name").alias("name"), F.col("e.score").alias("score"))
             .agg(F.count_if(same).alias("pos"), F.count_if(~same).alias("neg")).join(sizes.select(*by, "name"), [*by, "name"], "left_semi"))
    given = materialize(given)
    absent = sizes.join(given.groupBy(*by, "name").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n")), [*by, "name"], "left").select(
        *by, "name", F.lit(0.0).alias("score"), (F.col("_in") - F.coalesce("_p", F.lit(0))).alias("pos"),
        (F.col("_out") - F.coalesce("_n", F.lit(0))).alias("neg"))
    counts = given.unionByName(absent).groupBy(*by, "name", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    sums = running_sums(materialize(counts), [*by, "name"], "score", ["pos", "neg"])
    auc = sums.groupBy(*by, "name").agg(F.first("tot_pos").alias("_n"), F.try_divide(
        F.sum(F.col("pos") * (F.col("cum_neg") + 0.5 * F.col("neg"))), F.first("tot_pos") * F.first("tot_neg")).alias("_auc"))
    return auc.groupBy(*by).agg((F.sum(F.col("_auc") * F.col("_n")) / F.sum("_n")).alias("roc_auc"))


def regression_metrics(df: DataFrame, by: Sequence[str], label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, R squared, MAPE and explained variance per group."""
    by = list(by)
    e = F.col(prediction) - F.col(label)
    df = df.select(*by, F.col(label).alias(label), F.col(prediction).alias(prediction))
    y = F.col(label)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop(y).alias("_vy"), F.var_pop(e).alias("_ve"),
        (100.0 * F.avg(F.abs(e) / F.greatest(F.abs(y), F.lit(1e-8)))).alias("mape"))
    sst = F.col("_vy") * F.col("rows")
    return agg.select(*by, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_vy") > 0, 1 - F.col("_sse") / sst).alias("r2"), "mape",
                      F.when(F.col("_vy") > 0, 1 - F.col("_ve") / F.col("_vy")).alias("explained_variance"))


def slice_accuracy(df: DataFrame, by: Sequence[str], attributes: Sequence[str] | None = None,
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count and accuracy per value of each attribute, with the gap to the
    group's overall accuracy.  ``df`` is long: by..., attribute, value."""
    by = list(by)
    hit = (F.col(label) == F.col(prediction)).cast("double")
    overall = df.select(*by, "_rowkey", hit.alias("_hit")).dropDuplicates([*by, "_rowkey"]) \
        .groupBy(*by).agg(F.avg("_hit").alias("_overall"))
    s = df.groupBy(*by, "attribute", "value").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    return s.join(overall, by).select(*by, "attribute", "value", "n", "accuracy",
                                      (F.col("accuracy") - F.col("_overall")).alias("accuracy_gap"))
