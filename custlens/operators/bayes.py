"""Multinomial naive Bayes as aggregations.

A multinomial naive Bayes model is a table of per-class row counts and
per-class feature sums. Fitting is one grouped aggregation (combined
map-side, so it costs one pass and a shuffle of a few rows per task);
the model is a few numbers per class and feature, applied back to the rows as
literal expressions inside whole-stage code generation.

Because the model is just sums, the sums of several training sets come out
of one aggregation: per fold for cross-validation (the model of fold f is the
total minus fold f), or once for feature ablation (dropping a feature only
drops its sums).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CLASSES = 10_000


@dataclass
class NaiveBayesModel:
    """Log priors and log likelihoods of a fitted multinomial naive Bayes model.

    classes are the original label values in ascending order; predictions are
    those labels, never dense indices.
    """

    classes: list
    features: list
    log_prior: list
    log_likelihood: list
    smoothing: float

    def weights(self, all_features=None) -> list[list[float]]:
        """Log likelihoods per class over `all_features` (0 for features the model lacks)."""
        all_features = list(all_features or self.features)
        out = []
        for theta in self.log_likelihood:
            by_name = dict(zip(self.features, theta))
            out.append([by_name.get(f, 0.0) for f in all_features])
        return out

    def predict(self) -> Column:
        """Label of the best-scoring class; the smallest label on exact ties."""
        x = feature_vector(self.features)
        return predict_with(x, F.lit(self.log_prior), F.lit(self.weights()), self.classes)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """(class, feature, log_prob): the prior has feature null."""
        rows = []
        for c, prior, theta in zip(self.classes, self.log_prior, self.log_likelihood):
            rows.append((int(c), None, float(prior)))
            rows += [(int(c), f, float(t)) for f, t in zip(self.features, theta)]
        return spark.createDataFrame(rows, "class int, feature string, log_prob double")


def feature_vector(features) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def class_scores(x: Column, priors: Column, weights: Column) -> Column:
    """Per class: log prior + x . log likelihoods (arrays, evaluated per row)."""
    return F.zip_with(
        priors, weights,
        lambda p, w: p + F.aggregate(F.zip_with(w, x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v),
    )


def predict_with(x: Column, priors: Column, weights: Column, classes) -> Column:
    """Label of the best class for literal (or per-row) priors and weights; smallest label on ties.

    The model enters the plan as two small array literals, so the expression
    stays the same size whatever the number of features and classes.
    """
    scored = class_scores(x, priors, weights)
    best = F.array_max(F.transform(scored, lambda v, i: F.struct(v.alias("s"), (-i).alias("i"))))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), 1 - best["i"])


def class_feature_sums(df: DataFrame, label: str, features, by=()) -> list:
    """[(group tuple, label, rows, [feature sums])], one aggregation, gathered (classes x groups rows)."""
    by = list(by)
    rows = (
        df.groupBy(*by, label)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(f).cast("double")).alias(f"_s{i}") for i, f in enumerate(features)])
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError("too many (group, class) pairs for naive Bayes")
    return [
        (tuple(r[b] for b in by), r[label], int(r["_n"]), [float(r[f"_s{i}"] or 0.0) for i in range(len(features))])
        for r in rows
    ]


def model_from_sums(sums: dict, features, smoothing: float, keep=None) -> NaiveBayesModel:
    """Model from {label: (rows, [feature sums])}; `keep` selects feature positions.

    prior[c] = ln((n_c + a) / (N + K a)); likelihood[c, j] = ln((S_cj + a) / (sum_j S_cj + D a)).
    """
    keep = list(range(len(features))) if keep is None else list(keep)
    classes = sorted(c for c, (n, _) in sums.items() if n > 0)
    k, d, a = len(classes), len(keep), smoothing
    total = sum(sums[c][0] for c in classes)
    priors, thetas = [], []
    for c in classes:
        n, s = sums[c]
        kept = [s[j] for j in keep]
        denom = sum(kept) + d * a
        priors.append(math.log((n + a) / (total + k * a)))
        thetas.append([math.log((x + a) / denom) for x in kept])
    return NaiveBayesModel(classes, [features[j] for j in keep], priors, thetas, smoothing)


def fit_naive_bayes(df: DataFrame, label: str, features, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit multinomial naive Bayes; features must be non-negative counts."""
    features = list(features)
    sums = {lab: (n, s) for _, lab, n, s in class_feature_sums(df, label, features) if lab is not None}
    return model_from_sums(sums, features, smoothing)


def fold_models(df: DataFrame, label: str, features, fold: str, smoothing_values) -> dict:
    """{(fold, smoothing): model fitted on every other fold}, from one aggregation."""
    features = list(features)
    per_fold = class_feature_sums(df, label, features, by=[fold])
    folds = sorted({g[0] for g, *_ in per_fold})
    totals: dict = {}
    for _, lab, n, s in per_fold:
        t = totals.setdefault(lab, [0, [0.0] * len(features)])
        t[0] += n
        t[1] = [x + y for x, y in zip(t[1], s)]
    models = {}
    for f in folds:
        held = {lab: (n, s) for (g,), lab, n, s in per_fold if g == f}
        rest = {}
        for lab, (n, s) in totals.items():
            hn, hs = held.get(lab, (0, [0.0] * len(features)))
            rest[lab] = (n - hn, [x - y for x, y in zip(s, hs)])
        for a in smoothing_values:
            models[(f, a)] = model_from_sums(rest, features, a)
    return models


def ablation_predictions(sums: dict, features, groups, smoothing: float = 1.0) -> tuple[list, list]:
    """Prediction columns of naive Bayes refitted without each feature group, from one set of sums.

    For class c with log smoothed sums L_cj = ln(S_cj + a), the model without
    group G scores a row as
        prior_c + sum_j x_j L_cj - sum_{j in G} x_j L_cj - (X - X_G) ln(T_c^G + D_G a)
    where X is the row's feature total, X_G its total over G, T_c^G the class's
    sum over the kept features and D_G their number. So every variant reuses
    the full model's per-row terms (two helper columns per class) and adds only
    the dropped features' terms: plain arithmetic that stays in generated code.
    Returns (helper columns to select first, one prediction column per group).
    """
    features = list(features)
    classes = sorted(c for c, (n, _) in sums.items() if n > 0)
    a, k = smoothing, len(classes)
    total = sum(sums[c][0] for c in classes)
    prior = {c: math.log((sums[c][0] + a) / (total + k * a)) for c in classes}
    logs = {c: [math.log(s + a) for s in sums[c][1]] for c in classes}
    x = {f: F.col(f).cast("double") for f in features}
    zero = F.lit(0.0)
    helpers = [sum((x[f] * F.lit(logs[c][j]) for j, f in enumerate(features)), zero).alias(f"_base{i}")
               for i, c in enumerate(classes)]
    helpers.append(sum(x.values(), zero).alias("_total"))
    labels = F.array(*[F.lit(c) for c in classes])
    predictions = []
    for dropped in groups:
        idx = [features.index(f) for f in dropped]
        dropped_total = sum((x[features[j]] for j in idx), zero)
        scored = []
        for i, c in enumerate(classes):
            kept_sum = sum(s for j, s in enumerate(sums[c][1]) if j not in idx)
            norm = math.log(kept_sum + (len(features) - len(idx)) * a)
            dropped_terms = sum((x[features[j]] * F.lit(logs[c][j]) for j in idx), zero)
            score = F.lit(prior[c]) + F.col(f"_base{i}") - dropped_terms - (F.col("_total") - dropped_total) * F.lit(norm)
            scored.append(F.struct(score.alias("s"), F.lit(-i).alias("i")))
        predictions.append(F.element_at(labels, 1 - F.greatest(*scored)["i"]))
    return helpers, predictions
