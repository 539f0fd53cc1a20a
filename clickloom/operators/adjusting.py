"""Update and recalibrate stored models on new traffic without retraining from scratch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import sigmoid
from clickloom.operators.fitting import try_fit_models
from clickloom.operators.joins import Lookup
from clickloom.operators.ordering import with_running_totals
from clickloom.operators.scoring import Scorer
from clickloom.storage import checkpoint, checkpoint_with_aggregates

# Approximating the logits in a bin by their mean changes the shift by at most width ** 2 / 8.
_BIN_WIDTH = 0.002
# Each search step splits the interval into this many subintervals and keeps the one containing the shift.
_SECTIONS = 16


def refresh_models(
    models: DataFrame, new_examples: DataFrame, l2: float | Column
) -> DataFrame:
    """Update the models on ``new_examples`` and return ``(creative, token, is_new, coeff, converged)``.

    Minimizes the mean log-loss plus ``l2 / 2`` times the squared distance from the stored
    coefficients, bias included. This is a ridge fit of the coefficient *deltas*, with the stored model's
    logit as each row's offset. Rows of creatives without a model are ignored. Both inputs are read twice.
    A model's bias row indicates whether its fit ``converged``.
    """
    stored_logits = Scorer(models).score(
        new_examples.select("line_id", "creative", "tokens")
    )
    offsets = stored_logits.filter("logit IS NOT NULL").selectExpr(
        "line_id", "logit AS offset"
    )
    coeff_deltas = try_fit_models(
        checkpoint(new_examples.join(offsets.hint("merge"), "line_id")),
        l2=l2,
        penalize_bias=True,
    )
    stored_coeffs = models.selectExpr(
        "creative", "token", "coeff", "TRUE AS converged", "FALSE AS is_new"
    )
    return (
        stored_coeffs.union(coeff_deltas.selectExpr("*", "TRUE"))
        .groupBy("creative", "token")
        .agg(
            *aliased_exprs(
                is_new="bool_and(is_new)",
                coeff="sum(coeff)",
                converged="bool_and(converged)",
            )
        )
    )


def compute_calibration_shifts(scored: DataFrame) -> DataFrame:
    """Compute ``n``, ``clicks``, ``expected_clicks`` and the bias ``shift`` that equates the last two, per creative.

    The shift is null if all examples have the same label or a logit overflows. Examples are scanned once to
    build a fine-grained logit histogram, which is then searched for all creatives' shifts at once. The number of
    passes is O(log log n) in the number of examples and does not depend on the magnitude of the logits.
    """
    bins = checkpoint(
        scored.groupBy("creative", F.expr(f"rint(logit / {_BIN_WIDTH}D) AS bin")).agg(
            *aliased_exprs(
                n="sum(copies)",
                clicks="sum(copies * click)",
                expected_clicks=f"sum(copies * {sigmoid('logit')})",
                mean_logit="sum(copies * logit) / sum(copies)",
            )
        )
    )
    # With k clicks, start from the shift that centers the k-th and (k+1)-th highest logits on 0. Moving more than
    # ln(n) away lets one of the two outweigh all examples on the other side, so the root is within that radius.
    cumulative_bins = with_running_totals(
        bins, ["creative"], [F.desc("bin")], place=F.col("n"), k=F.col("clicks")
    )
    kth_logit, next_logit = (
        f"max(IF(place {op} k_total, mean_logit, NULL))" for op in (">=", ">")
    )
    totals, stats = checkpoint_with_aggregates(
        cumulative_bins.groupBy("creative").agg(
            *aliased_exprs(
                n="sum(n)", clicks="sum(clicks)", expected_clicks="sum(expected_clicks)"
            ),
            *aliased_exprs(
                middle=f"-{kth_logit} / 2 - {next_logit} / 2",
                reach="ln(sum(n)) + 1",
                largest="max(abs(mean_logit))",
            ),
        ),
        reach=F.max("reach"),
    )
    ranges = totals.filter(
        "clicks > 0 AND clicks < n AND largest < double('Infinity')"
    ).selectExpr(
        "creative",
        "clicks AS wanted",
        "middle - reach AS low",
        "middle + reach AS high",
    )
    width = 2 * (stats["reach"] or 1.0)
    while width > _BIN_WIDTH:
        ranges = _narrow(
            bins,
            Lookup(ranges.select("creative", "wanted", "low", "high"), ["creative"]),
        )
        width /= _SECTIONS
    shifts = ranges.selectExpr(
        "creative",
        "low + (high - low) * coalesce(try_divide(under, under - over), 0) AS shift",
    )
    return totals.drop("middle", "reach", "largest").join(shifts, "creative", "left")


def _narrow(bins: DataFrame, ranges: Lookup) -> DataFrame:
    """Return each range's subinterval where predicted clicks cross actual clicks, with its endpoint residuals."""
    grid = ranges.join(bins, "inner").selectExpr(
        "*", f"explode(sequence(0, {_SECTIONS})) AS step"
    )
    trial_shifts = grid.selectExpr(
        "*",
        f"IF(step = {_SECTIONS}, high, low + (high - low) * step / {_SECTIONS}) AS trial",
    )
    # Sum integer counts and small tail probabilities separately, or rounding would lose the tails of confident models.
    predicts_click = "mean_logit + trial > 0"
    tail_prob = sigmoid("-abs(mean_logit + trial)")
    residuals = trial_shifts.groupBy("creative", "wanted", "step", "trial").agg(
        *aliased_exprs(
            excess=f"(sum(IF({predicts_click}, n, 0)) - wanted) + sum(IF({predicts_click}, -n, n) * {tail_prob})"
        )
    )
    is_below_root = f"step = 0 OR step < {_SECTIONS} AND excess <= 0"
    return residuals.groupBy("creative", "wanted").agg(
        *aliased_exprs(
            low=f"max(IF({is_below_root}, trial, NULL))",
            under=f"max(IF({is_below_root}, excess, NULL))",
        ),
        *aliased_exprs(
            high=f"min(IF({is_below_root}, NULL, trial))",
            over=f"min(IF({is_below_root}, NULL, excess))",
        ),
    )
