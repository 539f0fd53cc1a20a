"""Numerically stable logistic link and loss functions that stay finite for any logit.

These return SQL strings rather than columns because they are mostly embedded in larger aggregates.
"""


def sigmoid(logit: str) -> str:
    return f"(1 / (1 + exp(-({logit}))))"


def log_loss(logit: str = "logit", click: str = "click") -> str:
    """Return ``ln(1 + exp(-logit))`` for a clicked example and ``ln(1 + exp(logit))`` otherwise."""
    return f"(greatest(({logit}) * (1 - 2 * {click}), 0D) + log1p(exp(-abs({logit}))))"


def log_odds(clicks: str, n: str) -> str:
    """Return the logit of a click rate, or null at rates 0 and 1, where it is infinite."""
    return f"IF({clicks} > 0 AND {clicks} < {n}, ln(try_divide({clicks}, {n} - {clicks})), NULL)"


def binary_entropy(rate: str) -> str:
    """Return the entropy, in nats, of a binary label with the given positive rate."""
    return f"IF({rate} > 0 AND {rate} < 1, -({rate}) * ln({rate}) - (1 - {rate}) * log1p(-({rate})), 0D)"


def rank_score(logit: str = "logit") -> str:
    """Round the logit to six decimals, so that floating-point noise doesn't affect ranking."""
    return f"round({logit}, 6)"
