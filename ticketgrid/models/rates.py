"""A multiplicative model of event rates, fitted by aggregation and stored as tables.

For each ``target`` the rate is a base rate times one multiplier per factor, such as the cell or the
rainfall bucket. Factors are fitted sequentially, each to the residuals of the earlier ones.
A level's multiplier is its ratio of observed to expected events, shrunk towards 1 by a gamma prior
whose variance is estimated from the factor itself (empirical Bayes; Marshall, 1991). A factor that
shows only noise therefore has no effect, and fitting is deterministic with no hyperparameters.

Each factor takes one aggregation to fit and one join to score. A factor may have as many levels as
there are cells, which would not scale with a coefficient vector held in a single process. Targets
are also stored in an ordinary table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.operators.relational import lookup_join
from ticketgrid.runtime import checkpoint
from ticketgrid.sources.tables import write_table

# Maps each factor name to the columns that define its levels, in fitting order.
Factors = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class RateModel:
    """A table of ``base_rate`` by target, plus one table of ``multiplier`` by level per factor."""

    base_rates: DataFrame
    multipliers: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, counts_df: DataFrame, factors: Factors, path: str) -> Self:
        """Fit on ``target``, factor levels, ``events`` and ``exposure``, and save to `path`."""
        sum_exprs = [F.sum(column).alias(column) for column in ("events", "exposure")]
        *earlier_factors, last_factor = factors
        # Only the last factor needs full-grain counts; the others share a pre-aggregated table.
        preagg_df = counts_df.groupBy(
            "target", *[c for name in earlier_factors for c in factors[name]]
        )
        preagg_df = checkpoint(preagg_df.agg(*sum_exprs))
        totals_df = write_table(
            preagg_df.groupBy("target").agg(*sum_exprs), f"{path}/base"
        )
        model = cls(_compute_base_rates(totals_df))
        for name, columns in factors.items():
            scored_df = model.score(counts_df if name == last_factor else preagg_df)
            levels_df = scored_df.groupBy("target", *columns).agg(
                F.sum("events").alias("observed"),
                F.sum(F.col("exposure") * F.col("rate")).alias("expected"),
            )
            multipliers_df = _compute_multipliers(
                write_table(levels_df, f"{path}/{name}")
            )
            model = cls(model.base_rates, (*model.multipliers, multipliers_df))
        return model

    @classmethod
    def load(cls, spark: SparkSession, factors: Factors, path: str) -> Self:
        """Load a model saved by `fit`."""
        totals_df, *level_dfs = (
            spark.read.parquet(f"{path}/{name}") for name in ["base", *factors]
        )
        return cls(
            _compute_base_rates(totals_df), tuple(map(_compute_multipliers, level_dfs))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``base_rate`` and ``rate``. Levels unseen in training get a multiplier of 1."""
        base_df = df.join(self.base_rates, "target", "left").fillna(
            {"base_rate": 1 / 2}
        )
        scored_df = base_df.withColumn("rate", F.col("base_rate"))
        for factor_df in self.multipliers:
            joined_df = scored_df.join(
                factor_df, factor_df.drop("multiplier").columns, "left"
            )
            rate = F.col("rate") * F.coalesce("multiplier", F.lit(1.0))
            scored_df = joined_df.withColumn("rate", rate).drop("multiplier")
        return scored_df


def _compute_base_rates(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr("target", "(events + 1) / (exposure + 2) AS base_rate")


def _compute_multipliers(levels: DataFrame) -> DataFrame:
    observed = F.col("observed")
    expected = F.col("expected")
    # Poisson noise contributes about 1 per level to the sum; any excess is overdispersion.
    overdispersion = F.sum((observed - expected) ** 2 / expected - 1) / F.sum(expected)
    priors_df = levels.groupBy("target").agg(
        F.greatest(overdispersion, F.lit(0.0)).alias("variance")
    )
    multiplier = (1 + F.col("variance") * observed) / (1 + F.col("variance") * expected)
    shrunk_df = lookup_join(levels, priors_df, ["target"], "inner").withColumn(
        "multiplier", multiplier
    )
    return shrunk_df.drop("observed", "expected", "variance")
