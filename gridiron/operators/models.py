"""Logistic models of field-goal and fourth-down success, fitted on Spark.

Fitting is Newton's method: each iteration is one Spark aggregation that sums the
gradient and Hessian of the log-likelihood over all rows, so only a handful of
numbers per feature pair reach the driver, never rows. The maximum-likelihood fit
has no penalty. The Bayesian fit adds a Gaussian prior on standardised slopes and
summarises the posterior with a Laplace approximation: the posterior mode and the
inverse Hessian there. Posterior probabilities for each observed distance or
yards-to-go are then computed by Spark as column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions import kick_angle_horizontal, kick_angle_vertical, to_degrees


@dataclass
class LogisticFit:
    names: list[str]
    coefficients: np.ndarray  # intercept first
    covariance: np.ndarray
    log_loss: float
    n_rows: int
    positives: int
    iterations: int


def _linear(beta: np.ndarray, xs: Sequence[Column]) -> Column:
    eta = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs):
        eta = eta + F.lit(float(b)) * x
    return eta


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    prior_sd: Sequence[float] | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> LogisticFit:
    """Fit P(y=1) = 1/(1+exp(-(b0 + Σ bj xj))) by Newton's method.

    Without ``prior_sd`` this is the maximum-likelihood fit. With it, a Gaussian
    prior N(0, sd²) on each coefficient (intercept first) gives the posterior
    mode; the covariance is the inverse of the posterior's Hessian there.
    """
    data = df.select(F.col(label).cast("double").alias("y"), *[F.col(f).cast("double").alias(f) for f in features])
    data = data.where(F.col("y").isNotNull())
    for f in features:
        data = data.where(F.col(f).isNotNull())
    data = data.cache()
    try:
        xs = [F.lit(1.0)] + [F.col(f) for f in features]
        k = len(xs)
        precision = np.zeros((k, k)) if prior_sd is None else np.diag([1.0 / s**2 for s in prior_sd])
        beta = np.zeros(k)
        counts = data.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).first()
        n_rows, positives = int(counts["n"]), int(counts["pos"] or 0)
        if n_rows == 0:
            raise ValueError("no rows to fit")
        it = 0
        hess = np.eye(k)
        for it in range(1, max_iter + 1):
            eta = _linear(beta, xs[1:])
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
            w = p * (F.lit(1.0) - p)
            r = F.col("y") - p
            aggs = [F.sum(r * xs[j]).alias(f"g{j}") for j in range(k)]
            aggs += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
            row = data.agg(*aggs).first()
            grad = np.array([row[f"g{j}"] for j in range(k)]) - precision @ beta
            hess = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    hess[i, j] = hess[j, i] = row[f"h{i}_{j}"]
            hess = hess + precision
            size = np.sqrt(np.diag(hess))
            if not size.all() or np.linalg.eigvalsh(hess / np.outer(size, size))[0] < 1e-12:
                raise ValueError("the data has no unique finite logistic fit")
            step = np.linalg.solve(hess, grad)
            beta = beta + step
            if np.max(np.abs(step)) < tol * (1.0 + np.max(np.abs(beta))):
                break
        else:
            raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")
        eta = _linear(beta, xs[1:])
        nll = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))) - F.col("y") * eta
        total = data.agg(F.sum(nll).alias("nll")).first()["nll"]
    finally:
        data.unpersist()
    return LogisticFit(
        names=["intercept", *features],
        coefficients=beta,
        covariance=np.linalg.inv(hess),
        log_loss=float(total) / n_rows,
        n_rows=n_rows,
        positives=positives,
        iterations=it,
    )


def logistic_summary(fit: LogisticFit, coefficient_names: Sequence[str], spark) -> DataFrame:
    """One row: intercept, one column per coefficient, log loss, rows and positives."""
    values = [float(fit.coefficients[0]), *[float(b) for b in fit.coefficients[1:]]]
    names = ["intercept", *coefficient_names]
    schema = ", ".join(f"{n} double" for n in names) + ", log_loss double, n_rows bigint, positives bigint"
    return spark.createDataFrame([(*values, fit.log_loss, fit.n_rows, fit.positives)], schema)


def field_goal_success_model(field_goals: DataFrame) -> DataFrame:
    """Maximum-likelihood logistic model of a make by kick distance."""
    fit = fit_logistic(field_goals, "successful_field_goals", ["kick_distance_yards"])
    return logistic_summary(fit, ["coef_distance"], field_goals.sparkSession)


def field_goal_angle_model(field_goals: DataFrame) -> DataFrame:
    """Maximum-likelihood logistic model of a make by horizontal and vertical angle."""
    fit = fit_logistic(
        field_goals, "successful_field_goals",
        ["kick_angle_horizontal_degrees", "kick_angle_vertical_degrees"],
    )
    return logistic_summary(fit, ["coef_horizontal", "coef_vertical"], field_goals.sparkSession)


def fourth_down_conversion_model(fourth_downs: DataFrame) -> DataFrame:
    """Maximum-likelihood logistic model of a conversion by yards to go."""
    fit = fit_logistic(fourth_downs, "fourth_down_conversions", ["yards_to_go"])
    return logistic_summary(fit, ["coef_yards_to_go"], fourth_downs.sparkSession)


# Prior scale on standardised slopes and on the intercept (weakly informative).
SLOPE_PRIOR_SD = 2.5
INTERCEPT_PRIOR_SD = 10.0
# Two-sided 90% normal interval.
Z_90 = 1.6448536269514722


def _standardise(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    stats = df.agg(*[
        x for f in features for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))
    ]).first()
    scale = {}
    for f in features:
        m, s = stats[f"m_{f}"] or 0.0, stats[f"s_{f}"] or 1.0
        scale[f] = (float(m), float(s) if s > 0 else 1.0)
    out = df.withColumns({f"z_{f}": (F.col(f) - scale[f][0]) / scale[f][1] for f in features})
    return out, scale


def posterior_curve(
    fit: LogisticFit,
    grid: DataFrame,
    feature_exprs: dict[str, Column],
    scale: dict[str, tuple[float, float]],
) -> DataFrame:
    """Posterior mean probability and 90% interval at each grid row.

    The linear predictor is normal under the Laplace posterior with mean xᵀβ and
    variance xᵀΣx; its mean probability uses the probit approximation
    σ(μ / sqrt(1 + π s² / 8)) and the interval maps μ ± z s through σ.
    """
    zs = [F.lit(1.0)] + [(e - scale[f][0]) / scale[f][1] for f, e in feature_exprs.items()]
    mu = _linear(fit.coefficients, zs[1:])
    var = F.lit(0.0)
    cov = fit.covariance
    for i in range(len(zs)):
        for j in range(len(zs)):
            var = var + F.lit(float(cov[i, j])) * zs[i] * zs[j]
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))

    def sigmoid(x: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))

    return grid.withColumns({
        "posterior_mean": sigmoid(mu / F.sqrt(F.lit(1.0) + F.lit(math.pi / 8.0) * var)),
        "lower_90": sigmoid(mu - F.lit(Z_90) * sd),
        "upper_90": sigmoid(mu + F.lit(Z_90) * sd),
    })


def _bayes_fit(df: DataFrame, label: str, features: Sequence[str]) -> tuple[LogisticFit, dict]:
    zdf, scale = _standardise(df, features)
    prior = [INTERCEPT_PRIOR_SD] + [SLOPE_PRIOR_SD] * len(features)
    fit = fit_logistic(zdf, label, [f"z_{f}" for f in features], prior_sd=prior)
    return fit, scale


FIELD_GOAL_FEATURES = ["kick_distance_yards", "kick_angle_horizontal_degrees", "kick_angle_vertical_degrees"]


def field_goal_bayes_model(field_goals: DataFrame) -> DataFrame:
    """Bayesian logistic model of a make by distance and kick angles.

    Returns one row per whole-yard kick distance seen in the data: attempts, makes,
    observed rate, the posterior mean make probability and its 90% interval, with
    the angles at that distance derived from the kick geometry.
    """
    fit, scale = _bayes_fit(field_goals, "successful_field_goals", FIELD_GOAL_FEATURES)
    d = F.col("distance").cast("double")
    observed = (
        field_goals.withColumn("distance", F.round("kick_distance_yards").cast("long"))
        .groupBy("distance")
        .agg(F.sum("field_goals").alias("attempts"), F.sum("successful_field_goals").alias("made"))
        .withColumn("observed_rate", F.col("made") / F.col("attempts"))
    )
    features = {
        "kick_distance_yards": d,
        "kick_angle_horizontal_degrees": to_degrees(kick_angle_horizontal(d)),
        "kick_angle_vertical_degrees": to_degrees(kick_angle_vertical(d)),
    }
    return posterior_curve(fit, observed, features, scale).select(
        "distance", "attempts", "made", "observed_rate", "posterior_mean", "lower_90", "upper_90"
    )


def fourth_down_bayes_model(fourth_downs: DataFrame) -> DataFrame:
    """Bayesian logistic model of a conversion by yards to go.

    One row per yards-to-go value seen: attempts, conversions, observed rate, the
    posterior mean conversion probability and its 90% interval.
    """
    fit, scale = _bayes_fit(fourth_downs, "fourth_down_conversions", ["yards_to_go"])
    observed = (
        fourth_downs.groupBy("yards_to_go")
        .agg(F.sum("fourth_down_attempts").alias("attempts"), F.sum("fourth_down_conversions").alias("conversions"))
        .withColumn("observed_rate", F.col("conversions") / F.col("attempts"))
    )
    features = {"yards_to_go": F.col("yards_to_go").cast("double")}
    return posterior_curve(fit, observed, features, scale).select(
        "yards_to_go", "attempts", "conversions", "observed_rate", "posterior_mean", "lower_90", "upper_90"
    )
