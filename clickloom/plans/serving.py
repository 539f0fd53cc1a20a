"""Offline evaluation of creative selection strategies on logged traffic."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import rank_score
from clickloom.functions.times import log_date
from clickloom.functions.tokens import tokens
from clickloom.operators.joins import lookup_join
from clickloom.operators.scoring import Scorer
from clickloom.plans import inputs
from clickloom.storage import checkpoint

_SEGMENT_KEYS = ("adid", "dev", "reg")
# Z-score for a two-sided 95% confidence interval.
_CONFIDENCE_Z_SCORE = 1.96


def serving_strategy_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click odds ratio of each serving strategy (``modeltype``) against the same ad's other strategies.

    Traffic is stratified by zone, device and day to control for audience differences. ``odds_ratio`` is the
    Mantel-Haenszel estimate over these strata, and its 95% confidence interval uses the Robins-Breslow-Greenland
    variance. The estimate and both bounds are null when the odds ratio would be 0 or infinite.
    """
    stratum_keys = ["adid", "zid", "dev", "log_date"]
    examples = inputs.load_labelled_examples(spark, data_dir).withColumn(
        "log_date", log_date()
    )
    counts = checkpoint(
        examples.groupBy(*stratum_keys, "modeltype").agg(
            *aliased_exprs(a="sum(click)", b="count_if(click = 0)")
        )
    )
    totals = counts.groupBy(*stratum_keys).agg(
        *aliased_exprs(t="double(sum(a + b))", clicked="double(sum(a))")
    )

    # In each 2x2 table, a and b are the strategy's clicks and non-clicks; c and d are those of the other strategies.
    contingency = lookup_join(counts, totals, stratum_keys).selectExpr(
        "*", "clicked - a AS c", "t - clicked - b AS d"
    )
    terms = contingency.selectExpr(
        "*", "a * d / t AS r", "b * c / t AS s", "(a + d) / t AS p", "(b + c) / t AS q"
    )
    is_estimable = "sum(r) > 0 AND sum(s) > 0"
    variance = "(sum(p * r) / pow(sum(r), 2) + sum(p * s + q * r) / sum(r) / sum(s) + sum(q * s) / pow(sum(s), 2)) / 2"
    pooled = terms.groupBy("adid", "modeltype").agg(
        *aliased_exprs(
            n="sum(a + b)", clicks="sum(a)", compared="sum(IF(c + d > 0, a + b, 0))"
        ),
        *aliased_exprs(odds_ratio=f"IF({is_estimable}, sum(r) / sum(s), NULL)"),
        *aliased_exprs(
            margin=f"IF({is_estimable}, exp({_CONFIDENCE_Z_SCORE}D * sqrt({variance})), NULL)"
        ),
    )
    return pooled.selectExpr(
        "* EXCEPT (margin)",
        "odds_ratio / margin AS ci_low",
        "odds_ratio * margin AS ci_high",
    )


def replay_creative_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's click rate if every device and region segment were always served its best logged creative.

    The current models select the best creative. Examples that showed it are ``matched`` and are reweighted to
    represent all ``covered`` examples in their segment. ``effective_rows`` is the resulting effective sample size.
    """
    scorer, examples = run_concurrently(
        spark,
        lambda: Scorer(inputs.current_models(spark, data_dir)),
        lambda: inputs.load_labelled_examples(spark, data_dir),
    )
    grouped = examples.filter("creative IS NOT NULL").groupBy(
        *_SEGMENT_KEYS, "creative"
    )
    candidates = checkpoint(
        grouped.agg(*aliased_exprs(n="count(*)", clicks="sum(click)"))
    )
    best_creative = (
        f"min(IF(logit IS NULL, NULL, struct(-{rank_score()}, creative, n, clicks)))"
    )
    segments = (
        scorer.score(candidates.select("*", tokens(_SEGMENT_KEYS)))
        .groupBy(*_SEGMENT_KEYS)
        .agg(*aliased_exprs(size="sum(n)", clicked="sum(clicks)", pick=best_creative))
    )
    covered_rows = "sum(IF(pick IS NULL, 0, size))"
    return segments.groupBy("adid").agg(
        *aliased_exprs(
            n="sum(size)",
            covered=covered_rows,
            matched="coalesce(sum(pick.n), 0)",
            logged_rate=f"try_divide(sum(IF(pick IS NULL, 0, clicked)), {covered_rows})",
            replay_rate=f"try_divide(sum(size / pick.n * pick.clicks), {covered_rows})",
            effective_rows=f"pow({covered_rows}, 2) / sum(size / pick.n * size)",
        )
    )
