"""Tests for trigram profiles against a reference implementation, and edge-case predictions."""

import re
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm.language_id import (
    LetterVectorSpace,
    learn_prototypes,
    with_language,
)
from tests.building import make_df, collect_sorted
from tests.llm.building import (
    conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"

# Synthetic training sentences.
TRAINING_ROWS = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen im Garten"),
    ("ru", "погода хорошая и дети играют в саду"),
    *((None, "no label"), ("numbers", "12 34"), ("nothing", None)),
]


def compute_expected_profile(space: LetterVectorSpace, text: str) -> np.ndarray:
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    profile = np.zeros(space.dimensions)
    for trigram, count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        a, b, c = (space.letter_vector(ord(letter)) for letter in trigram)
        profile += count.bit_length() * np.roll(a, 2) * np.roll(b, 1) * c
    return profile


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = LetterVectorSpace(dimensions=100)
    texts = [
        "",
        "a",
        "Ab, ab!  ÄB 12 ab",
        "...",
        "ba",
        "日本語 text",
        random_text(1, 3000) + " qwxyzubcd",
    ]
    texts.append(" ".join(map(chr, range(0x4E00, 0x5200))))
    expected = [compute_expected_profile(space, text) for text in texts]
    assert np.array_equal(space.profiles(texts), expected)
    assert not space.profiles([""]).any()


@pytest.fixture(scope="module")
def prototypes(spark):
    return learn_prototypes(make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))


def test_training_does_not_depend_on_partitioning(spark, prototypes):
    assert prototypes.languages == ("de", "en", "ru")
    retrained = learn_prototypes(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1]).coalesce(1)
    )
    assert np.array_equal(retrained.vectors, prototypes.vectors)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, prototypes
):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \u0301", "und"),
        ("THE CHILD IS THERE", "en"),
    ]
    cases += [
        ("die Kinder", "de"),
        ("die Kinder", "de"),
        ("7 " * 700_000 + "дети в саду", "ru"),
    ]
    docs = with_conflicting_columns(
        documents(spark, (text for text, _ in cases)), ["guess", "row", "score"]
    )
    rows = collect_sorted(with_language(docs, prototypes), "doc_id lang_pred score")
    assert [row[1] for row in rows] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1 for _, lang, score in rows
    )
    assert conflicting_columns_preserved(
        with_language(docs, prototypes), ["guess", "row"]
    )
    assert with_language(documents(spark, []), prototypes).isEmpty()


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0)), ([("b", "same"), ("a", "same")], ("a", 1))],
)
def test_handles_empty_model_and_tied_scores(spark, training, expected):
    prototypes = learn_prototypes(make_df(spark, LABELLED_SCHEMA, training))
    predictions = with_language(documents(spark, ["same"]), prototypes)
    assert collect_sorted(predictions, "lang_pred score") == [expected]
