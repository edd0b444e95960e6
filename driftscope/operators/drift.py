"""Two-sample drift tests over a shared value-count table.

Input ("cells"): one row per sampled value with columns ``by...``,
``feature_name``, ``kind`` ('numeric' or 'categorical'), ``side`` ('ref' or
'cur'), ``vnum`` (double) and ``vstr`` (string); a null value has both value
columns null.  ``value_counts`` collapses cells to one row per distinct
value with its count on each side -- partial aggregation before the
shuffle, so a model or feature holding a large share of the rows costs one
combined row per distinct value, not one task.  Every test reads that count
table; ``grid`` lists the (by..., feature_name, kind) pairs that must get a
result row, so an empty side yields an error row rather than a gap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftscope.functions.stats import (chi2_sf, ks_p_value, severity_from_p, severity_from_p_and_stat,
                                        severity_rank, severity_steps)
from driftscope.operators.ranks import exact_quantiles, running_sums

PSI_FLOOR = 1e-6
JS_EPS = 1e-10

REF, CUR = "ref", "cur"


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) + ["feature_name"]


def _value_key() -> F.Column:
    """Exact category key: the text as sent, or the number."""
    return F.coalesce(F.col("vstr"), F.col("vnum").cast("string"))


def _has_value() -> F.Column:
    return F.col("vnum").isNotNull() | F.col("vstr").isNotNull()


def value_counts(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., feature_name, kind, vnum, vstr, n_ref, n_cur), one row per
    distinct value including a null-value row."""
    return (cells.groupBy(*_keys(by), "kind", "vnum", "vstr")
            .agg(F.count_if(F.col("side") == REF).alias("n_ref"), F.count_if(F.col("side") == CUR).alias("n_cur")))


def _sizes(counts: DataFrame, keys: list[str]) -> DataFrame:
    return (counts.where(_has_value()).groupBy(*keys)
            .agg(F.sum("n_ref").alias("reference_size"), F.sum("n_cur").alias("comparison_size")))


def _with_sizes(grid: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    return (grid.join(sizes, keys, "left")
            .withColumn("reference_size", F.coalesce("reference_size", F.lit(0)).cast("long"))
            .withColumn("comparison_size", F.coalesce("comparison_size", F.lit(0)).cast("long")))


def _empty(sized: DataFrame) -> F.Column:
    return (F.col("reference_size") == 0) | (F.col("comparison_size") == 0)


# ---------------------------------------------------------------- KS

def ks_test(counts: DataFrame, by: Sequence[str], grid: DataFrame, threshold: float = 0.05,
            alternative: str = "two-sided") -> DataFrame:
    """Kolmogorov-Smirnov: largest gap between the two empirical CDFs.

    ``alternative``: two-sided |F_ref - F_cur|, 'greater' F_ref - F_cur,
    'less' F_cur - F_ref.  Returns statistic, p_value, is_drift, severity,
    sample sizes, means and population stds of both sides, error.
    """
    keys = _keys(by)
    num = counts.where(F.col("vnum").isNotNull()).select(*keys, "vnum", "n_ref", "n_cur")
    rs = running_sums(num, keys, "vnum", ["n_ref", "n_cur"])
    f_ref = F.try_divide(F.col("cum_n_ref") + F.col("n_ref"), F.col("tot_n_ref"))
    f_cur = F.try_divide(F.col("cum_n_cur") + F.col("n_cur"), F.col("tot_n_cur"))
    gap = {"two-sided": F.abs(f_ref - f_cur), "greater": f_ref - f_cur, "less": f_cur - f_ref}[alternative]
    stat = rs.groupBy(*keys).agg(F.greatest(F.max(gap), F.lit(0.0)).alias("_d"))
    # Two-pass moments from the counts: means first, then squared deviations.
    means = num.groupBy(*keys).agg(
        F.sum("n_ref").alias("reference_size"), F.sum("n_cur").alias("comparison_size"),
        F.try_divide(F.sum(F.col("vnum") * F.col("n_ref")), F.sum("n_ref")).alias("ref_mean"),
        F.try_divide(F.sum(F.col("vnum") * F.col("n_cur")), F.sum("n_cur")).alias("cur_mean"))
    dev = num.join(means, keys).groupBy(*keys).agg(
        F.sqrt(F.try_divide(F.sum(F.col("n_ref") * F.pow(F.col("vnum") - F.col("ref_mean"), 2)),
                            F.first("reference_size"))).alias("ref_std"),
        F.sqrt(F.try_divide(F.sum(F.col("n_cur") * F.pow(F.col("vnum") - F.col("cur_mean"), 2)),
                            F.first("comparison_size"))).alias("cur_std"))
    out = _with_sizes(grid, means, keys).join(dev, keys, "left").join(stat, keys, "left")
    empty = _empty(out)
    d = F.when(empty, F.lit(0.0)).otherwise(F.coalesce("_d", F.lit(0.0)))
    out = out.withColumn("statistic", d)
    if alternative == "two-sided":
        p = ks_p_value(F.col("statistic"), F.col("reference_size"), F.col("comparison_size"))
    else:
        lam = F.col("statistic") * F.sqrt(F.col("reference_size").cast("double") * F.col("comparison_size")
                                          / (F.col("reference_size") + F.col("comparison_size")))
        p = F.least(F.exp(-2.0 * lam * lam), F.lit(1.0))
    out = out.withColumn("p_value", F.when(empty, F.lit(1.0)).otherwise(p))
    return out.select(
        *grid.columns, "reference_size", "comparison_size", "statistic", "p_value",
        (~empty & (F.col("p_value") < threshold)).alias("is_drift"),
        F.when(empty, F.lit("none")).otherwise(
            severity_from_p_and_stat(F.col("p_value"), F.col("statistic"), threshold)).alias("severity"),
        "ref_mean", "cur_mean", "ref_std", "cur_std",
        F.when(empty, F.lit("empty sample")).alias("error"))


# ------------------------------------------------------ quantile PSI

def _psi_terms(per_bin: DataFrame, keys: list[str]) -> DataFrame:
    """per_bin: keys, bin, n_ref, n_cur, tot_ref, tot_cur -> psi per keys."""
    r = F.coalesce(F.try_divide(F.col("n_ref"), F.col("tot_ref")), F.lit(0.0))
    c = F.coalesce(F.try_divide(F.col("n_cur"), F.col("tot_cur")), F.lit(0.0))
    r = F.when(r == 0, F.lit(PSI_FLOOR)).otherwise(r)
    c = F.when(c == 0, F.lit(PSI_FLOOR)).otherwise(c)
    return per_bin.groupBy(*keys).agg(F.sum((c - r) * F.log(c / r)).alias("_psi"),
                                      F.count(F.lit(1)).alias("_bins"))


def quantile_edges(counts: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """(by..., feature_name, edges): reference quantiles at 1/bins ...
    (bins-1)/bins, linearly interpolated, ascending."""
    keys = _keys(by)
    probs = [i / bins for i in range(1, bins)]
    q = exact_quantiles(counts.where(F.col("vnum").isNotNull()), keys, "vnum", probs, weight_col="n_ref")
    return q.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("p", "q"))),
                                            lambda s: s["q"]).alias("edges"))


def psi_bin_plan(counts: DataFrame, by: Sequence[str], grid: DataFrame, bins: int = 10) -> DataFrame:
    """Per (by..., feature): whether it is binned by value, and its edges.

    Categorical features, and features with at most ``bins`` distinct
    reference values, are binned per value; others by reference quantiles.
    """
    keys = _keys(by)
    ref = counts.where(_has_value() & (F.col("n_ref") > 0))
    mode = ref.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ref_distinct"),
                                  F.max(F.col("vstr").isNotNull()).alias("_has_text"))
    plan = grid.select(*keys, "kind").join(mode, keys, "left").join(quantile_edges(counts, by, bins), keys, "left")
    by_value = ((F.col("kind") == "categorical") | F.coalesce("_has_text", F.lit(False))
                | (F.coalesce("_ref_distinct", F.lit(0)) <= bins))
    return plan.select(*keys, by_value.alias("by_value"), "edges")


def psi_bin_key(by_value: F.Column, edges: F.Column, vnum: F.Column) -> F.Column:
    """Bin of a value: 'v:<value>' when binned by value, else 'b:<number of
    inner edges <= value>'."""
    return F.when(by_value, F.concat(F.lit("v:"), _value_key())).otherwise(
        F.concat(F.lit("b:"), F.size(F.filter(F.coalesce(edges, F.array().cast("array<double>")),
                                              lambda e: e <= vnum)).cast("string")))


def psi_quantile(counts: DataFrame, by: Sequence[str], grid: DataFrame, bins: int = 10,
                 threshold: float = 0.2) -> DataFrame:
    """Population stability index with reference-quantile bins; a value's
    bin is the number of inner edges <= it.  Per-value bins for categorical
    and few-valued features."""
    keys = _keys(by)
    plan = psi_bin_plan(counts, by, grid, bins)
    vals = counts.where(_has_value())
    x = vals.join(plan, keys)
    per_bin = x.groupBy(*keys, psi_bin_key(F.col("by_value"), F.col("edges"), F.col("vnum")).alias("bin")) \
        .agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))
    sizes = _sizes(counts, keys)
    per_bin = per_bin.join(sizes.select(*keys, F.col("reference_size").alias("tot_ref"),
                                        F.col("comparison_size").alias("tot_cur")), keys)
    psi = _psi_terms(per_bin, keys).join(plan.select(*keys, "by_value"), keys, "left")
    out = _with_sizes(grid, sizes, keys).join(psi, keys, "left")
    empty = _empty(out)
    psi_v = F.when(empty, F.lit(0.0)).otherwise(F.coalesce("_psi", F.lit(0.0)))
    nbins = F.when(empty, F.lit(0)).when(F.col("by_value"), F.col("_bins")).otherwise(F.lit(bins))
    return out.select(
        *grid.columns, "reference_size", "comparison_size", nbins.cast("int").alias("bins"),
        psi_v.alias("psi"),
        F.when(empty, F.lit(1.0)).otherwise(F.greatest(1.0 - psi_v, F.lit(0.0))).alias("p_value"),
        (~empty & (psi_v > threshold)).alias("is_drift"),
        F.when(empty, F.lit("none")).otherwise(severity_steps(psi_v, 0.1, 0.2, 0.25)).alias("severity"),
        F.when(empty, F.lit("empty sample")).alias("error"))


# --------------------------------------------------- equal-width PSI

def psi_equal_width(counts: DataFrame, by: Sequence[str], grid: DataFrame, bins: int = 10,
                    threshold: float = 0.2) -> DataFrame:
    """PSI with equal-width bins over the reference range.

    Categorical features and integral numeric features are categories, null
    being a category of its own.  Otherwise ``bins`` equal bins over the
    reference [min, max], the last one closed; comparison values outside the
    range are dropped (``dropped_share``) and the rest renormalised.
    """
    keys = _keys(by)
    ref_num = counts.where((F.col("n_ref") > 0) & F.col("vnum").isNotNull())
    rstats = ref_num.groupBy(*keys).agg(F.min("vnum").alias("_lo"), F.max("vnum").alias("_hi"),
                                        F.bool_and(F.col("vnum") == F.floor("vnum")).alias("_integral"))
    mode = grid.select(*keys, "kind").join(rstats, keys, "left").withColumn(
        "_cat", (F.col("kind") == "categorical") | F.coalesce("_integral", F.lit(False)))
    x = counts.join(mode.select(*keys, "_cat", "_lo", "_hi"), keys)
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw_bin = F.when(width > 0, F.least(F.floor((F.col("vnum") - F.col("_lo")) / width), F.lit(bins - 1))) \
        .otherwise(F.lit(0))
    inside = (F.col("vnum") >= F.col("_lo")) & (F.col("vnum") <= F.col("_hi"))
    key = F.when(F.col("_cat"), F.when(_has_value(), F.concat(F.lit("v:"), _value_key())).otherwise(F.lit("null"))) \
        .when(F.col("vnum").isNull(), F.lit(None)) \
        .when(inside, F.concat(F.lit("b:"), raw_bin.cast("string"))) \
        .otherwise(F.lit("dropped"))
    per_bin = (x.withColumn("bin", key).where(F.col("bin").isNotNull())
               .groupBy(*keys, "bin").agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur")))
    kept_bin = F.col("bin") != "dropped"
    totals = per_bin.groupBy(*keys).agg(
        F.sum(F.when(kept_bin, F.col("n_ref"))).alias("tot_ref"),
        F.sum(F.when(kept_bin, F.col("n_cur"))).alias("tot_cur"),
        F.sum("n_cur").alias("_all_cur"),
        F.sum(F.when(~kept_bin, F.col("n_cur"))).alias("_dropped"))
    kept = per_bin.where(kept_bin).join(totals, keys)
    r0 = F.coalesce(F.col("n_ref") / F.nullif(F.col("tot_ref"), F.lit(0)), F.lit(0.0))
    c0 = F.coalesce(F.col("n_cur") / F.nullif(F.col("tot_cur"), F.lit(0)), F.lit(0.0))
    r = F.when(r0 == 0, F.lit(PSI_FLOOR)).otherwise(r0)
    c = F.when(c0 == 0, F.lit(PSI_FLOOR)).otherwise(c0)
    psi = kept.groupBy(*keys).agg(
        F.sum((c - r) * F.log(c / r)).alias("_psi"),
        F.sum(F.when(r0 > 0, -r0 * F.log(r0)).otherwise(0.0)).alias("ref_entropy"),
        F.sum(F.when(c0 > 0, -c0 * F.log(c0)).otherwise(0.0)).alias("cur_entropy"),
        F.first("tot_ref").alias("_tr"))
    out = grid.join(psi, keys, "left").join(totals.select(*keys, "_all_cur", "_dropped"), keys, "left")
    empty = F.coalesce(F.col("_tr"), F.lit(0)) == 0
    psi_v = F.when(empty, F.lit(0.0)).otherwise(F.coalesce("_psi", F.lit(0.0)))
    p = F.when(empty, F.lit(1.0)).otherwise(1.0 - F.least(psi_v / threshold, F.lit(1.0)))
    return out.select(
        *grid.columns, psi_v.alias("psi"), p.alias("p_value"), (~empty & (psi_v > threshold)).alias("is_drift"),
        F.when(empty, F.lit("none")).otherwise(severity_from_p_and_stat(p, psi_v, threshold)).alias("severity"),
        F.coalesce(F.col("_dropped") / F.nullif(F.col("_all_cur"), F.lit(0)), F.lit(0.0)).alias("dropped_share"),
        "ref_entropy", "cur_entropy")


# ------------------------------------------------------- chi-square

def chi_square(counts: DataFrame, by: Sequence[str], grid: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Chi-square test of homogeneity on the 2 x k table of category counts.

    Yates' correction applies when k = 2.  k < 2 or an empty side gives
    statistic 0, p 1 and an error note.  Severity follows the p-value.
    """
    keys = _keys(by)
    cats = (counts.where(_has_value()).groupBy(*keys, _value_key().alias("_cat"))
            .agg(F.sum("n_ref").alias("o_ref"), F.sum("n_cur").alias("o_cur")))
    sizes = cats.groupBy(*keys).agg(F.sum("o_ref").alias("reference_size"),
                                    F.sum("o_cur").alias("comparison_size"),
                                    F.count(F.lit(1)).alias("_k"))
    x = cats.join(sizes, keys)
    n = F.col("reference_size") + F.col("comparison_size")
    col_tot = F.col("o_ref") + F.col("o_cur")
    e_ref = F.col("reference_size") * col_tot / n
    e_cur = F.col("comparison_size") * col_tot / n
    yates = F.col("_k") == 2

    def term(o, e):
        diff = F.abs(o - e)
        diff = F.when(yates, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
        return F.when(e > 0, diff * diff / e).otherwise(0.0)

    stat = x.groupBy(*keys).agg(F.sum(term(F.col("o_ref"), e_ref) + term(F.col("o_cur"), e_cur)).alias("_stat"))
    out = _with_sizes(grid, sizes, keys).join(stat, keys, "left")
    k = F.coalesce("_k", F.lit(0))
    bad = _empty(out) | (k < 2)
    out = out.withColumn("categories", k.cast("int")).withColumn(
        "dof", F.greatest(k - 1, F.lit(0)).cast("int")).withColumn(
        "statistic", F.when(bad, F.lit(0.0)).otherwise(F.col("_stat"))).withColumn("_bad", bad)
    out = out.withColumn("p_value", F.when(F.col("_bad"), F.lit(1.0)).otherwise(
        chi2_sf(F.col("statistic"), F.col("dof").cast("double"))))
    return out.select(
        *grid.columns, "reference_size", "comparison_size", "categories", "dof", "statistic", "p_value",
        (~F.col("_bad") & (F.col("p_value") < threshold)).alias("is_drift"),
        F.when(F.col("_bad"), F.lit("none")).otherwise(severity_from_p(F.col("p_value"), threshold)).alias("severity"),
        F.when(_empty(out), F.lit("empty sample")).when(k < 2, F.lit("fewer than 2 categories")).alias("error"))


# ---------------------------------------------------- Jensen-Shannon

def jensen_shannon(counts: DataFrame, by: Sequence[str], grid: DataFrame, bins: int = 50,
                   threshold: float = 0.1) -> DataFrame:
    """Jensen-Shannon distance (natural log) over equal bins of the pooled range."""
    keys = _keys(by)
    num = counts.where(F.col("vnum").isNotNull())
    rng = num.groupBy(*keys).agg(F.min("vnum").alias("_lo"), F.max("vnum").alias("_hi"),
                                 F.sum("n_ref").alias("reference_size"), F.sum("n_cur").alias("comparison_size"))
    x = num.join(rng, keys)
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor(F.try_divide(F.col("vnum") - F.col("_lo"), width) * bins), F.lit(bins - 1))) \
        .otherwise(F.lit(0))
    per_bin = x.groupBy(*keys, b.alias("bin")).agg(
        F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"),
        F.first("reference_size").alias("nr"), F.first("comparison_size").alias("nc"))
    z = 1.0 + bins * JS_EPS
    p = (F.coalesce(F.try_divide(F.col("n_ref"), F.col("nr")), F.lit(0.0)) + JS_EPS) / z
    q = (F.coalesce(F.try_divide(F.col("n_cur"), F.col("nc")), F.lit(0.0)) + JS_EPS) / z
    m = (p + q) / 2
    js = per_bin.groupBy(*keys).agg(F.sum(p * F.log(p / m) + q * F.log(q / m)).alias("_js"))
    out = _with_sizes(grid, rng, keys).join(js, keys, "left")
    empty = _empty(out)
    dist = F.when(empty | (F.col("_hi") == F.col("_lo")), F.lit(0.0)).otherwise(
        F.sqrt(F.greatest(F.col("_js") / 2, F.lit(0.0))))
    out = out.withColumn("distance", dist)
    return out.select(
        *grid.columns, "reference_size", "comparison_size", "distance",
        F.when(empty, F.lit(1.0)).otherwise(1.0 - F.col("distance")).alias("p_value"),
        (~empty & (F.col("distance") > threshold)).alias("is_drift"),
        F.when(empty, F.lit("none")).otherwise(severity_steps(F.col("distance"), 0.05, 0.1, 0.2)).alias("severity"),
        F.when(empty, F.lit("empty sample")).alias("error"))


# ------------------------------------------------------ routing

def route_features(counts: DataFrame, by: Sequence[str], grid: DataFrame, continuous_min_distinct: int = 1000,
                   ratio: float = 0.1) -> DataFrame:
    """Send each feature to categorical or continuous tests.

    Categorical features always go to categorical tests; a numeric feature
    with at least ``continuous_min_distinct`` distinct reference values is
    continuous; otherwise categorical when distinct / rows < ``ratio``.
    """
    keys = _keys(by)
    ref = counts.where(_has_value() & (F.col("n_ref") > 0))
    st = ref.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"), F.sum("n_ref").alias("_n"))
    g = grid.join(st, keys, "left")
    kind = (F.when(F.col("kind") == "categorical", F.lit("categorical"))
            .when(F.coalesce("_d", F.lit(0)) >= continuous_min_distinct, F.lit("continuous"))
            .when(F.coalesce("_n", F.lit(0)) == 0, F.lit("continuous"))
            .when(F.try_divide(F.col("_d"), F.col("_n")) < ratio, F.lit("categorical"))
            .otherwise(F.lit("continuous")))
    return g.select(*grid.columns, kind.alias("feature_kind"))


def routed_tests(counts: DataFrame, by: Sequence[str], grid: DataFrame) -> DataFrame:
    """Chi-square and quantile PSI for categorical features; KS, quantile
    PSI and Jensen-Shannon for continuous ones.  One row per test."""
    keys = _keys(by)
    routed = route_features(counts, by, grid)
    cat_grid = routed.where(F.col("feature_kind") == "categorical")
    con_grid = routed.where(F.col("feature_kind") == "continuous")
    cols = [*keys, "feature_kind", "test_name", "statistic", "p_value", "threshold", "is_drift", "severity"]
    chi = chi_square(counts, by, cat_grid).select(*keys, "feature_kind", F.lit("chi_square").alias("test_name"),
                                                  "statistic", "p_value", F.lit(0.05).alias("threshold"),
                                                  "is_drift", "severity")
    psi = psi_quantile(counts, by, routed).select(*keys, "feature_kind", F.lit("psi").alias("test_name"),
                                                  F.col("psi").alias("statistic"), "p_value",
                                                  F.lit(0.2).alias("threshold"), "is_drift", "severity")
    ks = ks_test(counts, by, con_grid).select(*keys, "feature_kind", F.lit("ks").alias("test_name"),
                                              "statistic", "p_value", F.lit(0.05).alias("threshold"),
                                              "is_drift", "severity")
    js = jensen_shannon(counts, by, con_grid).select(*keys, "feature_kind", F.lit("jensen_shannon").alias("test_name"),
                                                     F.col("distance").alias("statistic"), "p_value",
                                                     F.lit(0.1).alias("threshold"), "is_drift", "severity")
    return chi.unionByName(psi).unionByName(ks).unionByName(js).select(*cols)


# ------------------------------------------------------------ summary

def drift_summary(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: drifted features, their share, features by worst severity,
    totals and drifting counts per test, overall status."""
    by = list(by)
    per_feature = results.groupBy(*by, "feature_name").agg(
        F.bool_or("is_drift").alias("_drift"), F.max(severity_rank(F.col("severity"))).alias("_worst"))
    names = F.array(*[F.lit(s) for s in ("none", "low", "medium", "high")])
    feat = per_feature.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("total_features"),
        F.array_sort(F.collect_list(F.when(F.col("_drift"), F.col("feature_name")))).alias("drifted_features"),
        F.count_if("_drift").cast("int").alias("drifted_count"),
        *[F.count_if(F.col("_worst") == i).cast("int").alias(f"_w{i}") for i in range(4)])
    feat = feat.withColumn("worst_severity_counts", F.map_from_arrays(
        names, F.array(*[F.col(f"_w{i}") for i in range(4)])))
    tests = results.groupBy(*by, "test_name").agg(F.count(F.lit(1)).cast("int").alias("_t"),
                                                  F.count_if("is_drift").cast("int").alias("_td"))
    tests = tests.groupBy(*by).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("test_name", "_t")))).alias("tests_total"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("test_name", "_td")))).alias("tests_drifted"))
    out = feat.join(tests, by, "left")
    return out.select(*by, "total_features", "drifted_features", "drifted_count",
                      (100.0 * F.col("drifted_count") / F.col("total_features")).alias("drifted_percent"),
                      "worst_severity_counts", "tests_total", "tests_drifted",
                      F.when(F.col("drifted_count") > 0, F.lit("drift_detected"))
                      .otherwise(F.lit("no_drift")).alias("overall_status"))


# ------------------------------------------------------ custom tests

DRIFT_RESULT_SCHEMA = ("statistic double, p_value double, is_drift boolean, severity string, "
                       "reference_size long, comparison_size long, error string")


def custom_test(counts: DataFrame, by: Sequence[str], grid: DataFrame, test_name: str,
                fn: Callable[[np.ndarray, np.ndarray, np.ndarray], dict], numeric: bool = True) -> DataFrame:
    """Run a caller-supplied two-sample test per (by..., feature).

    ``fn(values, ref_counts, cur_counts)`` receives the group's distinct
    values with their counts on each side (weighted samples, bounded by the
    number of distinct values rather than rows) and returns a dict with
    statistic, p_value, is_drift and optionally severity.
    """
    keys = _keys(by)
    counts = counts.where(F.col("vnum").isNotNull() if numeric else _has_value())
    val = F.col("vnum") if numeric else _value_key()
    counts = counts.select(*keys, val.alias("value"), "n_ref", "n_cur")
    key_schema = counts.select(*keys).schema
    out_schema = T.StructType(list(key_schema.fields) + list(T._parse_datatype_string(DRIFT_RESULT_SCHEMA).fields))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        nr, nc = int(pdf["n_ref"].sum()), int(pdf["n_cur"].sum())
        row = {k: pdf[k].iloc[0] for k in keys}
        if nr == 0 or nc == 0:
            row.update(statistic=0.0, p_value=1.0, is_drift=False, severity="none", error="empty sample")
        else:
            res = fn(pdf["value"].to_numpy(), pdf["n_ref"].to_numpy(), pdf["n_cur"].to_numpy())
            row.update(statistic=float(res["statistic"]), p_value=float(res["p_value"]),
                       is_drift=bool(res["is_drift"]), severity=res.get("severity", "none"), error=None)
        row.update(reference_size=nr, comparison_size=nc)
        return pd.DataFrame([row])[[f.name for f in out_schema.fields]]

    res = counts.groupBy(*keys).applyInPandas(run, out_schema)
    out = grid.join(res, keys, "left")
    return out.select(*grid.columns, F.lit(test_name).alias("test_name"),
                      F.coalesce("statistic", F.lit(0.0)).alias("statistic"),
                      F.coalesce("p_value", F.lit(1.0)).alias("p_value"),
                      F.coalesce("is_drift", F.lit(False)).alias("is_drift"),
                      F.coalesce("severity", F.lit("none")).alias("severity"),
                      F.coalesce("reference_size", F.lit(0)).alias("reference_size"),
                      F.coalesce("comparison_size", F.lit(0)).alias("comparison_size"),
                      F.when(F.col("statistic").isNull(), F.lit("empty sample")).otherwise(F.col("error")).alias("error"))
