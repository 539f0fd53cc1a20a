"""Rank an ad's top creatives for each audience segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import rank_score
from clickloom.functions.tokens import BIAS, token_feature
from clickloom.operators.joins import Lookup, lookup_join
from clickloom.operators.ordering import top_rows
from clickloom.storage import checkpoint

# Logits within this margin may tie after rounding for ranking.
_TIE_MARGIN = 1e-5


def get_top_creatives(
    examples: DataFrame, models: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` creatives by logit per segment, among those that have a model and ran in its ad.

    A segment is an observed combination of ``adid`` and ``features``; only its tokens and the bias
    contribute to the logit. Segments are refined one feature at a time. Before each refinement, a
    creative is pruned if its upper bound is below the lower bounds of ``k`` others. Pruning keeps the
    result exact and avoids generating most creative-segment pairs.
    """
    segment_cols = ["adid", *features]
    observed_groups = checkpoint(
        examples.groupingSets(
            [segment_cols, ["adid", "creative"]], *segment_cols, "creative"
        ).agg(*aliased_exprs(is_segment="grouping(creative) = 1"))
    )
    relevant_coeffs = models.filter(
        token_feature().isin(segment_cols) | (F.col("token") == BIAS)
    )
    weights = Lookup(
        relevant_coeffs.select("creative", "token", "coeff"), ["creative", "token"]
    )

    def add_weight(candidates: DataFrame, feature: str) -> DataFrame:
        joined = weights.join(
            candidates.withColumn("token", F.expr(f"concat('{feature}_', {feature})"))
        )
        return joined.withColumn("logit", F.expr("logit + coalesce(coeff, 0)")).drop(
            "token", "coeff"
        )

    bounds = weights.table.groupBy("creative").agg(
        *aliased_exprs(logit=f"max(IF(token = '{BIAS}', coeff, NULL))"),
        *aliased_exprs(
            **{
                f"best_{f}": f"max(IF(startswith(token, '{f}_'), coeff, 0))"
                for f in features
            }
        ),
        *aliased_exprs(
            **{
                f"worst_{f}": f"min(IF(startswith(token, '{f}_'), coeff, 0))"
                for f in features
            }
        ),
    )
    ad_creatives = observed_groups.filter("NOT is_segment").select("adid", "creative")
    candidates = add_weight(
        lookup_join(ad_creatives, bounds, ["creative"], "inner"), "adid"
    )
    for depth, feature in enumerate(features, start=1):
        pruned = _prune_candidates(
            checkpoint(candidates), segment_cols[:depth], segment_cols[depth:], k
        )
        subsegments = (
            observed_groups.filter("is_segment")
            .select(*segment_cols[: depth + 1])
            .distinct()
        )
        candidates = add_weight(
            lookup_join(pruned, subsegments, segment_cols[:depth], "inner"), feature
        )

    scored = candidates.selectExpr(
        *segment_cols, "creative", "logit", f"{rank_score()} AS score"
    )
    return top_rows(scored, segment_cols, [F.desc("score"), "creative"], k).drop(
        "score"
    )


def _prune_candidates(
    candidates: DataFrame, group_cols: list[str], remaining_features: list[str], k: int
) -> DataFrame:
    """Keep the candidates that can still reach the top ``k`` for some values of the remaining features."""
    upper_bound, lower_bound = (
        " + ".join(["logit", *(f"{case}_{f}" for f in remaining_features)])
        for case in ("best", "worst")
    )
    top_lower_bounds = top_rows(
        candidates.selectExpr(*group_cols, f"{lower_bound} AS bar"),
        group_cols,
        [F.desc("bar")],
        k,
    )
    with_threshold = lookup_join(
        candidates, top_lower_bounds.filter(f"rank = {k}").drop("rank"), group_cols
    )
    return with_threshold.filter(
        f"bar IS NULL OR {upper_bound} >= bar - {_TIE_MARGIN}D"
    ).drop("bar")
