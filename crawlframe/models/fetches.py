"""Predict fetch failures and durations from the crawl log.

The host is the most important feature, but its cardinality is far too high for a weight vector on one machine.
The model is therefore a table of additive effects, one per host and one per site section such as `search` or `files`.
It is fitted by ridge-penalised Newton steps, one factor at a time. Each step is a single aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, substring_index

from crawlframe.functions import urls
from crawlframe.functions.times import MICROS_PER_DAY
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize_with_metrics, release, write_table

# Factors in fitting order. On the first iteration, a factor absorbs part of the next factor's effect.
_FACTORS = ("section", "host")


@dataclass(frozen=True)
class TargetSpec:
    """A prediction target, defined in SQL as a generalised linear model with its canonical link."""

    #: The training label, computed from an event's columns.
    label: str
    #: The link function (`{mean}` placeholder to margin) and its inverse (`margin` column to mean).
    link: str
    mean: str
    #: The second derivative of the loss at `mean`.
    curvature: str
    #: The output prediction, computed from `mean`.
    prediction: str
    #: The ridge penalty on each effect, and the maximum change to an effect per step.
    penalty: float
    max_step: float


FAILURE = TargetSpec(
    label="double(NOT ok)",
    link="ln({mean} / (1 - {mean}))",
    mean="1 / (1 + exp(-margin))",
    curvature="mean * (1 - mean)",
    prediction="mean",
    penalty=1.0,
    max_step=2.0,
)
DURATION = TargetSpec(
    label="log1p(duration_ms)",
    link="{mean}",
    mean="margin",
    curvature="1",
    prediction="expm1(greatest(mean, 0))",
    penalty=1.0,
    max_step=10.0,
)


@dataclass(frozen=True)
class FetchModel:
    """An additive model stored as `(factor, level, effect)` rows, including the `intercept`. Unseen levels add zero."""

    target: TargetSpec
    effects: DataFrame

    @classmethod
    def train(
        cls,
        events: DataFrame,
        target: TargetSpec,
        folder: str | None = None,
        tolerance: float = 1e-4,
    ) -> FetchModel:
        """Fit a model to fetch events with `host`, `url` and the label's input columns, and save it to a new `folder`.

        Fitting stops once an iteration over all factors reduces the loss per event by `tolerance` or less.
        """
        grouped = _with_factor_levels(events).groupBy(
            *(f"{factor}_level" for factor in _FACTORS)
        )
        examples, metrics = materialize_with_metrics(
            grouped.agg(
                expr("count(*) AS n_events"), expr(f"sum({target.label}) AS total")
            ),
            n_events="coalesce(sum(n_events), 0)",
            # Additive smoothing keeps the mean away from 0 and 1, and defined for empty input.
            intercept=target.link.format(
                mean="((coalesce(sum(total), 0) + 0.5) / (coalesce(sum(n_events), 0) + 1))"
            ),
        )
        intercept = events.sparkSession.sql(
            "SELECT 'intercept' AS factor, '' AS level"
        ).withColumn("effect", lit(metrics["intercept"]))
        effects = {factor: intercept.limit(0) for factor in _FACTORS}
        gains = dict.fromkeys(_FACTORS, math.inf)
        while sum(gains.values()) > tolerance * metrics["n_events"]:
            for factor, previous_effects in list(effects.items()):
                updated_effects = _newton_step(
                    _with_predicted_mean(
                        examples, metrics["intercept"], effects, target
                    ),
                    factor,
                    target,
                )
                effects[factor], step_metrics = materialize_with_metrics(
                    updated_effects, gain="coalesce(sum(gain), 0)"
                )
                gains[factor] = step_metrics["gain"]
                release(previous_effects)
        fitted_effects = (table.drop("gain") for table in effects.values())
        return cls(
            target,
            write_table(
                reduce(DataFrame.unionByName, fitted_effects, intercept), folder
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, target: TargetSpec, folder: str) -> FetchModel:
        """Load the model that `train` saved in `folder`."""
        return cls(target, spark.read.parquet(folder))

    def predict(self, events: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction for each row's `host` and `url`, either of which may be null."""
        intercept = self.effects.where("factor = 'intercept'").first().effect
        effect_tables = {
            factor: self.effects.where(col("factor") == factor) for factor in _FACTORS
        }
        scored = _with_predicted_mean(
            _with_factor_levels(events), intercept, effect_tables, self.target
        )
        return scored.selectExpr(
            *events.columns, f"{self.target.prediction} AS {output_col}"
        )


def split_by_time(
    events: DataFrame, holdout_days: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split events into `(train, test)`, with the test set starting just after `holdout_days` before the last event."""
    cutoff_expr = f"coalesce(unix_micros(max(ts)), 0) - {holdout_days * MICROS_PER_DAY}"
    events, metrics = materialize_with_metrics(events, cut=cutoff_expr)
    is_test = expr(f"ts > timestamp_micros({metrics['cut']})")
    return events.where(~is_test), events.where(is_test)


def _with_factor_levels(events: DataFrame) -> DataFrame:
    section = regexp_replace(substring_index(urls.path("url"), "/", 2), "[0-9]+", "0")
    levels = {"host_level": col("host"), "section_level": section}
    return events.withColumns(levels).fillna("", list(levels))


def _with_predicted_mean(
    df: DataFrame,
    intercept: float,
    effect_tables: dict[str, DataFrame],
    target: TargetSpec,
) -> DataFrame:
    """Join each factor's effect and add the resulting `margin` and predicted `mean`."""
    for factor, table in effect_tables.items():
        effects = table.selectExpr(
            f"level AS {factor}_level", f"effect AS {factor}_effect"
        )
        df = skew_join(df, effects, f"{factor}_level", "left").fillna(
            {f"{factor}_effect": 0.0}
        )
    margin = " + ".join(
        [f"{intercept!r}D", *(f"{factor}_effect" for factor in effect_tables)]
    )
    return df.withColumn("margin", expr(margin)).withColumn("mean", expr(target.mean))


def _newton_step(scored: DataFrame, factor: str, target: TargetSpec) -> DataFrame:
    """Return the factor's effects after one clipped Newton step, each with its expected loss reduction as `gain`."""
    clipped_step = (
        f"least(greatest(slope / curvature, -{target.max_step}), {target.max_step})"
    )
    return (
        scored.groupBy(f"{factor}_level", f"{factor}_effect")
        .agg(
            expr(
                f"sum(total - n_events * mean) - {target.penalty} * {factor}_effect AS slope"
            ),
            expr(f"sum(n_events * {target.curvature}) + {target.penalty} AS curvature"),
        )
        .selectExpr(
            *(f"'{factor}' AS factor", f"{factor}_level AS level"),
            *(
                f"{factor}_effect + {clipped_step} AS effect",
                f"slope * {clipped_step} / 2 AS gain",
            ),
        )
    )
