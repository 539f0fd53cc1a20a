"""Judge documents by weak supervision, with built-in functions alone.

Every rule votes for a document, against it, or abstains. No labels are needed: expectation-maximisation
learns from how the rules agree how far each can be trusted, and a document's votes give the probability
that it is good. One failed rule so need not cost a document that the others speak for.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import WORD_PATTERN, words
from clickloom.storage import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Bounds the table of vote patterns, which is all that is collected, to 3 ** 12 rows.
MAX_RULES = 12

_NGRAM_SIZE = 3
_POSITION_BITS = 31
# Before the data is seen, a rule counts as having been right twice and wrong once on either kind of document.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 1.0
_TOLERANCE = 1e-9
_MAX_PASSES = 1000


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions over the columns of :func:`measure`. If neither is true, the rule abstains."""

    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": Rule("n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    "punctuation": Rule(
        "n_punctuation > 0.1 * word_chars", "n_punctuation < 0.05 * word_chars"
    ),
    "capitals": Rule("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    "word_length": Rule(
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    "line_ends": Rule("n_ended_lines < 0.5 * n_lines", "n_ended_lines > 0.9 * n_lines"),
    "repeated_lines": Rule(
        "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines > 2"
    ),
    "repeated_phrases": Rule(
        "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"
    ),
    "vocabulary": Rule(
        "n_distinct_words < 0.2 * n_words", "n_distinct_words > 0.5 * n_words"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's votes are right on ``GOOD`` and on ``BAD`` ones.

    Rules are taken to err independently, and an abstention to say nothing.
    """

    prior: float
    accuracies: list[dict[int, float]]

    @classmethod
    def fit(cls, patterns: Mapping[tuple[int, ...], int], rules: int) -> "LabelModel":
        """Expectation-maximisation over the number of documents with each pattern of votes.

        It starts from what all-must-pass filtering would say.
        """
        beliefs = {votes: float(BAD not in votes) for votes in sorted(patterns)}
        for _ in range(_MAX_PASSES):
            model = cls._most_likely(patterns, beliefs, rules)
            before, beliefs = beliefs, {
                votes: model.posterior(votes) for votes in beliefs
            }
            if all(
                abs(beliefs[votes] - before[votes]) < _TOLERANCE for votes in beliefs
            ):
                break
        return model

    @classmethod
    def _most_likely(
        cls, patterns: Mapping[tuple, int], beliefs: Mapping[tuple, float], rules: int
    ) -> "LabelModel":
        cases = Counter()
        for votes, belief in beliefs.items():
            for truth, share in ((GOOD, belief), (BAD, 1 - belief)):
                for case in [
                    truth,
                    *((truth, rule, vote) for rule, vote in enumerate(votes)),
                ]:
                    cases[case] += share * patterns[votes]

        def accuracy(rule: int, truth: int) -> float:
            right = cases[truth, rule, truth] + _PRIOR_RIGHT
            wrong = cases[truth, rule, -truth] + _PRIOR_WRONG
            return right / (right + wrong)

        prior = (cases[GOOD] + 1) / (cases[GOOD] + cases[BAD] + 2)
        return cls(
            prior,
            [
                {truth: accuracy(rule, truth) for truth in (GOOD, BAD)}
                for rule in range(rules)
            ],
        )

    def posterior(self, votes: tuple[int, ...]) -> float:
        log_odds = self._prior_log_odds() + sum(
            self._evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior_column(self, votes: list[Column]) -> Column:
        log_odds = F.lit(self._prior_log_odds())
        for rule, vote in enumerate(votes):
            log_odds += F.get(
                F.lit([self._evidence(rule, cast) for cast in (BAD, ABSTAIN, GOOD)]),
                vote - BAD,
            )
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.prior / (1 - self.prior))

    def _evidence(self, rule: int, vote: int) -> float:
        """What a vote adds to the log-odds of being good."""
        if vote == ABSTAIN:
            return 0.0
        return vote * math.log(
            self.accuracies[rule][vote] / (1 - self.accuracies[rule][-vote])
        )


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """One row per document: the columns of :func:`measure`, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    A document fails the base checks if it has under 50 words, or more than half of them in repeated
    phrases. Any other is kept if ``p_good``, learnt from the votes on all documents, reaches ``threshold``.

    Null and empty texts have no words and fail; long ones are measured whole. Repeated rows each count and
    are each returned, and so are null ids. Other columns are ignored, and no rows give no rows.
    """
    voted = checkpoint(with_votes(compute_text_metrics(docs), rules))
    p_good = fit_label_model(voted).posterior_column(
        [F.col("votes")[name] for name in rules]
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return voted.withColumns(
        {
            "p_good": p_good,
            "base_failed": failed,
            "kept": ~failed & (p_good >= threshold),
        }
    )


def with_votes(measured: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Add ``votes``, a struct with 1 (good), 0 (abstain) or -1 (bad) for each rule."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    return measured.withColumn(
        "votes", F.struct(*(rule.vote().alias(name) for name, rule in rules.items()))
    )


def fit_label_model(voted: DataFrame) -> LabelModel:
    """Learn the rules' accuracies from all ``votes``. Their counts per pattern hold all that the fit needs."""
    counts = voted.groupBy("votes").count().collect()
    return LabelModel.fit(
        {tuple(votes): count for votes, count in counts},
        len(voted.schema["votes"].dataType),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id`` and what rules can ask about it, all as longs:

    - ``n_words``, ``n_distinct_words``, and ``n_repeat_words``: those in a run of three that the text has twice;
    - ``word_chars``: the code points in words, of which ``n_capitals``, ``n_punctuation`` and ``n_symbols``;
    - ``n_lines``: those with a word, of which ``n_ended_lines`` end a sentence and ``n_dup_lines`` repeat another.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = docs.select("doc_id", words().alias("words"), lines.alias("lines"))
    prepared = _with_repeat_starts(split).withColumn(
        "characters", F.array_join("words", "")
    )

    def characters(pattern: str) -> Column:
        return F.regexp_count("characters", F.lit(pattern))

    # Full stops and their like in Latin, Devanagari, Arabic and East Asian scripts, and closing quotes.
    ended = F.filter(
        "lines", lambda line: F.right(line, F.lit(4)).rlike('[.!?…।؟。！？"”»]\\s*\\z')
    )
    covered = F.transform(
        "starts",
        lambda start, i: F.least(F.get("starts", i + 1) - start, F.lit(_NGRAM_SIZE)),
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length("characters"),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            covered, F.lit(0), lambda total, count: total + count
        ),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": characters(r"\p{Lu}"),
        "n_punctuation": characters(r"[^\p{L}\p{M}\p{N}]"),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(ended),
    }
    return prepared.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in measures.items())
    )


def _with_repeat_starts(split: DataFrame) -> DataFrame:
    """Add ``starts``, the ordered positions of the windows of ``words`` that occur more than once.

    Equal windows are neighbours once sorted. Sorting them as longs, a hash above a position, is quick and
    rules out most; the suspects are then sorted by their words. Each array is a column of its own, so that
    it is built once per row and not once per element.
    """

    def window(start: Column) -> list[Column]:
        return [F.get("words", start + ahead) for ahead in range(_NGRAM_SIZE)]

    def hashed(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), _POSITION_BITS).bitwiseOR(
            start.cast("long")
        )

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    def like_a_neighbour(ordered: str, key) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    suspects = like_a_neighbour(
        "hashed", lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    return (
        split.withColumn(
            "hashed",
            F.sort_array(
                F.transform(F.slice("words", _NGRAM_SIZE, F.size("words")), hashed)
            ),
        )
        .withColumn("spelled", F.sort_array(F.transform(suspects, spelled)))
        .withColumn(
            "starts",
            F.sort_array(
                like_a_neighbour("spelled", lambda item: item["phrase"])["start"]
            ),
        )
    )
