"""Test quality metrics against the reference implementation, and the label model against ground truth."""

import random
from collections import Counter

import pytest

from clickloom.llm import quality_rules
from clickloom.llm.quality_rules import ABSTAIN, BAD, GOOD, LabelModel, Rule
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, junk, prose


def test_metrics_and_base_checks_match_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *(
            "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r"], k=length))
            for length in range(120)
        ),
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(" ".join(unique_words + ["again"] * count) for count in (50, 51)),
    ]
    rows = [
        *(make_document(*id_and_text) for id_and_text in enumerate(texts)),
        *corpora.edge_case_documents(),
    ]
    scored = quality_rules.apply_quality_rules(corpora.make_dataframe(spark, rows))
    expected_metrics = [
        (doc_id, *plain.text_quality_metrics(text)) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        scored.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics],
    )
    assert scored.filter(
        "kept IS DISTINCT FROM (NOT base_failed AND p_good >= 0.5)"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(true_label: int) -> tuple[int, ...]:
        return tuple(
            rng.choices(
                [true_label, -true_label, ABSTAIN], [accuracy, 1 - accuracy, 0.5]
            )[0]
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(
            sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
        ),
        5,
    )
    assert model.prior == pytest.approx(0.7, abs=0.01)
    assert model.accuracies == [
        pytest.approx({GOOD: accuracy, BAD: accuracy}, abs=0.02)
        for accuracy in accuracies
    ]
    assert (
        model.posterior((GOOD, 0, 0, BAD, BAD))
        > 0.5
        > model.posterior((BAD, 0, 0, GOOD, GOOD))
    )


def test_keeps_good_documents_that_fail_one_rule(spark):
    clean = [make_document(seed, prose(seed, 120)) for seed in range(300)]
    unpunctuated = [
        make_document(seed, prose(seed, 120).replace(".", ""))
        for seed in range(300, 315)
    ]
    corrupted = [make_document(seed, junk(seed, 120)) for seed in range(400, 480)]
    scored = quality_rules.apply_quality_rules(
        corpora.make_dataframe(spark, clean + unpunctuated + corrupted)
    ).collect()
    assert sorted(row.doc_id for row in scored if row.kept) == list(range(315))
    assert all(row.votes.line_ends == BAD for row in scored if 300 <= row.doc_id < 315)
    assert any(not row.kept and not row.base_failed for row in scored)


def test_keeps_all_documents_in_clean_corpus(spark):
    """Several rules abstain on about half of the texts. That distinct vote pattern must not imply low quality."""
    clean = [make_document(seed, prose(seed, 120)) for seed in range(100)]
    with_prices = [
        make_document(seed, f"{prose(seed, 120)} For $120, $350 or $1,999 (20% off).")
        for seed in range(100, 180)
    ]
    assert (
        quality_rules.apply_quality_rules(
            corpora.make_dataframe(spark, clean + with_prices)
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="between 1 and"):
        quality_rules.apply_quality_rules(
            corpora.make_dataframe(spark, []),
            {f"rule{i}": Rule("true", "false") for i in range(13)},
        )
