"""Model evaluation metrics for scored examples with ``logit``, ``click`` and ``copies`` columns.

Every metric is a grouped aggregate, or a running total over one, so all models are evaluated in the same
pass and no task needs all examples of a model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import log_loss, rank_score, sigmoid
from clickloom.operators.examples import count_copies
from clickloom.operators.joins import Lookup
from clickloom.operators.ordering import with_row_number, with_running_totals
from clickloom.operators.sampling import is_trainable, split_counts
from clickloom.storage import checkpoint

_CONFUSION_CELLS = {"tp": (1, ">"), "tn": (0, "<="), "fp": (0, ">"), "fn": (1, "<=")}


def confusion_counts(condition: str = "TRUE", prefix: str = "") -> list[Column]:
    """Return ``tp``, ``tn``, ``fp`` and ``fn`` aggregates for rows matching ``condition``; null for unscored groups."""
    cells = {
        prefix + cell: count_copies(f"{condition} AND click = {label} AND logit {op} 0")
        for cell, (label, op) in _CONFUSION_CELLS.items()
    }
    return aliased_exprs(
        **{
            cell: f"IF(count(logit) > 0, {count}, NULL)"
            for cell, count in cells.items()
        }
    )


def prediction_auc(prefix: str = "") -> str:
    """Return a SQL expression for the ROC AUC of 0/1 predictions, matching Spark ML when a class is absent."""
    tp, tn, fp, fn = (prefix + cell for cell in _CONFUSION_CELLS)
    return f"""
        CASE WHEN {tp} + {tn} + {fp} + {fn} = 0 THEN 0.5D
             WHEN {tp} + {fn} = 0 THEN 0D
             WHEN {tn} + {fp} = 0 THEN 1D
             ELSE ({tp} / ({tp} + {fn}) + {tn} / ({tn} + {fp})) / 2 END"""


def with_summary_metrics(counts: DataFrame) -> DataFrame:
    """Add the summary file's metrics to confusion counts.

    The file uses the legacy ``recall`` definition ``tn / (tp + tn)`` and derives ``f1`` from it. Both are kept
    for compatibility with downstream consumers; :func:`class_metrics` uses the standard definitions.
    """
    metrics = counts.selectExpr(
        "*",
        f"{prediction_auc()} AS roc",
        "try_divide(tp + tn, tp + tn + fp + fn) AS accuracy",
        "try_divide(tn, tp + tn) AS recall",
        "try_divide(tp, tp + fp) AS precision",
    )
    return metrics.selectExpr(
        "*", "try_divide(2 * precision * recall, precision + recall) AS f1"
    )


def summarize_run(scored: DataFrame) -> DataFrame:
    """Return counts for each ``split``, held-out metrics and a status per creative (``rowid``).

    The status is 'skipped' if the training data lacks either label, 'unconverged' if it has both but
    there is no model, and 'fitted' otherwise.
    """
    counts = scored.groupBy(F.col("creative").alias("rowid")).agg(
        *split_counts(),
        *confusion_counts("split = 'test'"),
        *confusion_counts("split = 'train'", "train_"),
    )
    status = (
        F.when(~is_trainable(), "skipped")
        .when(F.isnull("tp"), "unconverged")
        .otherwise("fitted")
    )
    return with_summary_metrics(counts).withColumns(
        {"train_roc": F.expr(prediction_auc("train_")), "status": status}
    )


def class_metrics() -> list[Column]:
    """Return standard precision, recall and F1 from confusion counts, for clicks and support-weighted; 0/0 is 0."""

    def build_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
        ratios = {
            "precision": f"{tp}, {tp} + {fp}",
            "recall": f"{tp}, {tp} + {fn}",
            "f1": f"2 * {tp}, 2 * {tp} + {fp} + {fn}",
        }
        return {
            metric: f"coalesce(try_divide({ratio}), 0D)"
            for metric, ratio in ratios.items()
        }

    click_metrics = build_metric_exprs("tp", "fp", "fn")
    non_click_metrics = build_metric_exprs("tn", "fn", "fp")
    return aliased_exprs(
        **{f"click_{metric}": formula for metric, formula in click_metrics.items()},
        **{
            f"weighted_{metric}": f"((tp + fn) * {formula} + (tn + fp) * {non_click_metrics[metric]}) / (tp + tn + fp + fn)"
            for metric, formula in click_metrics.items()
        },
    )


def ranking_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``clicks``, exact ``auc`` and ``average_precision``, and ``log_loss`` per group."""
    score_counts = _cumulative_counts_by_score(
        scored, group_cols, rank_score(), loss=f"sum(copies * {log_loss()})"
    )
    return score_counts.groupBy(*group_cols).agg(
        *_auc_from_cumulative_counts(),
        *aliased_exprs(
            average_precision="try_divide(sum(clicked * (clicked_so_far / seen_so_far)), sum(clicked))",
            log_loss="sum(loss) / sum(seen)",
        ),
    )


def approximate_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    max_error: float,
    bin_width: float = 0.002,
) -> DataFrame:
    """Compute ``n``, ``clicks`` and an ``auc`` guaranteed to be within ``max_error`` of the exact value, per group.

    Scores are binned to reduce shuffle size. Only pairs in the same bin can be misranked, each
    contributing an error of at most half a pair, which bounds the total error. Groups whose bound
    exceeds ``max_error`` fall back to the exact computation.
    """
    bins = _cumulative_counts_by_score(
        scored, group_cols, f"rint({rank_score()} / {bin_width}D)"
    )
    error_bound = "try_divide(sum(double(clicked) * (seen - clicked)) / 2, double(sum(clicked)) * sum(seen - clicked))"
    within_tolerance = aliased_exprs(close=f"coalesce({error_bound}, 0) <= {max_error}")
    estimates = checkpoint(
        bins.groupBy(*group_cols).agg(*_auc_from_cumulative_counts(), *within_tolerance)
    )
    fallback_groups = Lookup(
        estimates.filter("NOT close").select(*group_cols), group_cols
    )
    accepted_estimates = estimates.filter("close").drop("close")
    if not fallback_groups.rows:
        return accepted_estimates
    return accepted_estimates.unionByName(
        ranking_metrics(fallback_groups.join(scored, "left_semi"), group_cols).select(
            *accepted_estimates.columns
        )
    )


def threshold_metrics(
    scored: DataFrame, group_cols: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute confusion counts and standard F1 at each ``threshold_pct``, flagging each group's top F1 as ``is_best``."""
    threshold_pcts = sorted(threshold_pcts)
    when_clauses = " ".join(
        f"WHEN probability > {pct / 100}D THEN {pct}"
        for pct in reversed(threshold_pcts)
    )
    bucket_counts = (
        scored.selectExpr("*", f"{sigmoid('logit')} AS probability")
        .groupBy(
            *group_cols,
            "click",
            F.expr(f"CASE {when_clauses} ELSE -1 END AS highest_passed"),
        )
        .agg(*aliased_exprs(copies="sum(copies)"))
    )
    # Use synthetic logits that are positive exactly when the probability exceeds the threshold.
    exploded = bucket_counts.withColumn(
        "threshold_pct",
        F.explode(F.expr(f"array({', '.join(map(str, threshold_pcts))})")),
    )
    predictions = exploded.withColumn(
        "logit", F.expr("int(highest_passed >= threshold_pct)")
    )
    counts = predictions.groupBy(*group_cols, "threshold_pct").agg(*confusion_counts())
    metrics = counts.selectExpr(
        "*", "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1"
    )
    f1_rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("f1"), "threshold_pct"
    )
    return metrics.withColumn("is_best", F.row_number().over(f1_rank_window) == 1)


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute predicted and actual click rates, lift and cumulative gain by exact decile, highest scores first."""
    scores = scored.selectExpr("line_id", "click", "logit", f"{rank_score()} AS score")
    ranked = with_row_number(scores, [], [F.desc("score"), "line_id"], "place")
    deciles = ranked.groupBy(
        F.expr("int(10 * place DIV place_total) + 1 AS decile"), "place_total"
    ).agg(
        *aliased_exprs(
            n="count(*)",
            clicks="sum(click)",
            mean_probability=f"avg({sigmoid('logit')})",
            click_rate="avg(click)",
        )
    )
    all_deciles_window = "PARTITION BY place_total"
    total_clicks = f"sum(clicks) OVER ({all_deciles_window})"
    return deciles.selectExpr(
        "* EXCEPT (place_total)",
        f"try_divide(click_rate, {total_clicks} / place_total) AS lift",
        f"try_divide(sum(clicks) OVER ({all_deciles_window} ORDER BY decile), {total_clicks}) AS cumulative_gain",
    )


def _cumulative_counts_by_score(
    scored: DataFrame, group_cols: Sequence[str], score_expr: str, **extra_aggs: str
) -> DataFrame:
    """Count ``seen`` and ``clicked`` examples per distinct score, with ``_so_far`` running totals by descending score."""
    aggs = aliased_exprs(
        seen="sum(copies)", clicked="sum(copies * click)", **extra_aggs
    )
    score_counts = scored.groupBy(*group_cols, *aliased_exprs(score=score_expr)).agg(
        *aggs
    )
    return with_running_totals(
        score_counts,
        group_cols,
        [F.desc("score")],
        seen_so_far=F.col("seen"),
        clicked_so_far=F.col("clicked"),
    )


def _auc_from_cumulative_counts() -> list[Column]:
    """Return ``n``, ``clicks`` and ``auc`` aggregates using the Mann-Whitney U statistic, counting ties as half."""
    u_statistic = "sum((seen - clicked) * (clicked_so_far - clicked / 2))"
    total_pairs = "double(sum(clicked)) * sum(seen - clicked)"
    return aliased_exprs(
        n="sum(seen)",
        clicks="sum(clicked)",
        auc=f"try_divide({u_statistic}, {total_pairs})",
    )
