"""Tests for text metrics, rule cascade ordering and quality verdicts. All texts are synthetic."""

import time

from fleetpulse.llm.quality import (
    TextMetrics,
    RuleOutcome,
    QualityRule,
    order_rule_cascade,
    with_quality_verdicts,
    filter_by_quality,
)
from tests.building import collect_sorted
from tests.llm.building import (
    conflicting_columns_preserved,
    documents,
    get_query_plan,
    random_text,
    with_conflicting_columns,
    words,
)


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b c\n \n \na b c\nÄ\u00a0#<> OK\na b c \n".encode())
    names = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words n_upper_words".split()
    )
    assert [getattr(metrics, name) for name in names] == [11, 16, 3, 1, 9, 1]
    assert [
        TextMetrics(text).n_repeat_words for text in (b"", b"x x x", b"x x x x y")
    ] == [0, 0, 4]


def test_cascade_orders_rules_by_incremental_rejections_per_cost():
    rules = [
        QualityRule(name, bool) for name in ("costly", "twin", "best", "rare", "idle")
    ]
    costs = [100, 2, 1, 2, 1]
    outcomes = [
        RuleOutcome(rejected, count, [count * cost for cost in costs])
        for rejected, count in [
            ((1, 1, 1, 0, 0), 40),
            ((1, 0, 0, 0, 0), 20),
            ((0, 0, 0, 1, 0), 5),
            ((0, 0, 0, 0, 0), 35),
        ]
    ]
    order = [rule.name for rule in order_rule_cascade(rules, outcomes)]
    assert order == ["best", "rare", "costly", "idle", "twin"]
    assert order_rule_cascade(rules, []) == rules


def test_cheaper_of_two_equivalent_rules_is_evaluated_first(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.01
        while time.thread_time() < deadline:
            pass
        return metrics.n_words < 2

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda metrics: metrics.n_words < 2),
    ]
    verdicts_df = with_quality_verdicts(
        documents(spark, ["one", "two words"] * 3), rules
    )
    assert set(collect_sorted(verdicts_df, "rejected_by kept")) == {
        ("quick", False),
        (None, True),
    }


def test_rejects_each_kind_of_low_quality_text_and_keeps_prose(spark, capsys):
    base_words = words(1, 100)
    cases = [
        *((text, "too_short") for text in (None, "", random_text(1, 49))),
        (" ".join(base_words[:30] * 3), "repeated_phrases"),
        ("## ".join(base_words), "symbols"),
        (random_text(1, 100).upper(), "shouting"),
        (" ".join(word * 9 for word in base_words), "word_length"),
        ("\n".join(f"{word}\nmenu\nhome" for word in base_words), "repeated_lines"),
        *(
            (text, None)
            for text in (
                random_text(1, 50),
                random_text(1, 50),
                random_text(2, 150_000),
            )
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, (text for text, _ in cases)), ["verdict", "row", "kept"]
    )
    verdicts = collect_sorted(with_quality_verdicts(docs_df), "doc_id rejected_by kept")
    assert [row[1:] for row in verdicts] == [(rule, rule is None) for _, rule in cases]
    filtered_df = filter_by_quality(docs_df)
    assert collect_sorted(filtered_df, "doc_id") == [(8,), (9,), (10,)]
    assert conflicting_columns_preserved(filtered_df, ["verdict", "row", "kept"])
    assert get_query_plan(filtered_df, capsys).count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert with_quality_verdicts(documents(spark, []), report=["n_words"]).isEmpty()
