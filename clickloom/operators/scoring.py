"""Apply linear models to examples by joining their tokens to the coefficients."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import sigmoid
from clickloom.functions.tokens import BIAS
from clickloom.operators import stored_models
from clickloom.operators.hot_keys import Sampler
from clickloom.operators.joins import Lookup
from clickloom.operators.token_lookup import TokenLookup


class Scorer:
    """A reusable scorer for models stored as ``(*keys, token, coeff)`` rows, with one bias row per model.

    ``logit_cols`` maps each output column to its coefficient column, so multiple variants of a
    model, pivoted into columns by :func:`build_variant_scorer`, can be scored in one pass.
    """

    def __init__(
        self,
        models: DataFrame,
        keys: Sequence[str] = ("creative",),
        logit_cols: Mapping[str, str] | None = None,
    ):
        self.logits = logit_cols or {"logit": "coeff"}
        self.coefficients = TokenLookup(
            models.selectExpr(*keys, "token", *self.logits.values()), keys
        )

    def score(
        self, examples_df: DataFrame, keys_like: Sampler | None = None
    ) -> DataFrame:
        """Replace ``tokens`` with the logit and ``matched``, the number of tokens found in the model.

        Both are null if there is no model. The other columns must uniquely identify each example. They
        are replicated for every token, so pass only those needed downstream. If the examples have not
        been parsed yet, pass ``keys_like`` for hot key detection.
        """
        with_bias_df = examples_df.withColumn("tokens", F.array_append("tokens", BIAS))
        logit_exprs = {
            logit_col: _deterministic_sum(coeff_col)
            for logit_col, coeff_col in self.logits.items()
        }
        matched_expr = (
            f"int(nullif(count(coalesce({', '.join(self.logits.values())})), 0)) - 1"
        )
        return self.coefficients.aggregate(
            with_bias_df, aliased_exprs(matched=matched_expr, **logit_exprs), keys_like
        )


class CurrentModels:
    """A reusable scorer for each creative's latest model, built from parsed model file lines.

    If the coefficients of those models are already available, pass ``coefficients_df`` to avoid parsing them again.
    """

    def __init__(
        self, parsed_lines_df: DataFrame, coefficients_df: DataFrame | None = None
    ):
        latest_versions_df = stored_models.newest(
            stored_models.get_model_versions(parsed_lines_df)
        )
        self.runs = Lookup(
            latest_versions_df.selectExpr("creative", "run_id AS current_run"),
            ["creative"],
        )
        if coefficients_df is None:
            latest_lines_df = self.runs.join(
                parsed_lines_df, "left_semi", where="run_id = current_run"
            )
            coefficients_df = stored_models.coefficients(latest_lines_df)
        self.scorer = Scorer(coefficients_df)

    def score(
        self, examples_df: DataFrame, keys_like: Sampler | None = None
    ) -> DataFrame:
        """Apply :meth:`Scorer.score` and add the ``run_id``, click ``probability`` and 0/1 ``prediction``."""
        logits_df = self.scorer.score(examples_df, keys_like)
        scored_df = self.runs.join(
            logits_df, keys_like=keys_like or examples_df
        ).withColumnRenamed("current_run", "run_id")
        return scored_df.selectExpr(
            "*", f"{sigmoid('logit')} AS probability", "int(logit > 0) AS prediction"
        )


def build_variant_scorer(
    models: DataFrame, keys: Sequence[str], **variants: str
) -> Scorer:
    """Build a scorer with one logit column per variant, using the model rows that match its SQL condition."""
    coeff_exprs = {
        name: f"max(IF({condition}, coeff, NULL))"
        for name, condition in variants.items()
    }
    return Scorer(
        models.groupBy(*keys, "token").agg(*aliased_exprs(**coeff_exprs)),
        keys,
        {name: name for name in variants},
    )


def _deterministic_sum(expr: str) -> str:
    """Build a SQL sum of a few dozen doubles that is bitwise reproducible regardless of shuffle order.

    Adding and subtracting a large constant splits each value at a fixed bit position. The components
    between two split points sum without rounding error (Demmel and Nguyen, 2013).
    """
    partial_sums, remainder = [], expr
    for splitter in (1.5 * 2.0**32, 1.5 * 2.0**-15):
        high_part = f"(({remainder} + {splitter!r}D) - {splitter!r}D)"
        partial_sums.append(f"sum({high_part})")
        remainder = f"({remainder} - {high_part})"
    return f"{partial_sums[0]} + ({partial_sums[1]} + sum({remainder}))"
