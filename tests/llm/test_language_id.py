"""Tests for language identification, using synthetic languages."""

import numpy as np
import pytest

from hearthscope.llm import language_id
from hearthscope.llm.language_id import (
    LanguageFilters,
    identify_languages,
    filter_by_language,
    train_filters,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    collect_sorted,
    generate_text,
    make_texts_df,
)

LANGUAGES = list(SYLLABLES)
# About one in twenty rows is deliberately mislabelled.
TRAINING_ROWS = [
    (
        n,
        generate_text(n, 60, LANGUAGES[n % 4]),
        LANGUAGES[(n + (n % 21 == 0)) % 4],
        "web",
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [
        (1, None, "ka", None),
        (2, "text", None, None),
        (3, "12", "xx", None),
    ]
    return train_filters(documents(spark, TRAINING_ROWS + invalid_rows))


def test_identifies_unseen_short_and_very_long_texts(spark, filters):
    rows = [
        (n, generate_text(n, 100_000 if n < 1002 else 4, LANGUAGES[n % 4]).upper())
        for n in range(1000, 1200)
    ]
    predictions = identify_languages(make_texts_df(spark, rows), filters).collect()
    assert sorted(filters.languages) == sorted(LANGUAGES)
    assert [row.language for row in predictions] == [
        LANGUAGES[row.doc_id % 4] for row in predictions
    ]
    assert len(predictions) == 200 and all(0.8 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, filters):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀 Ⅷ"),
        (4, "\u0301"),
        (None, "_"),
        (None, "_"),
    ]
    assert collect_sorted(
        identify_languages(make_texts_df(spark, rows), filters)
    ) == collect_sorted((n, "und", 0.0) for n, _ in rows)


def test_prediction_uses_full_text_and_is_independent_of_batch(filters):
    mostly_br_text = (
        generate_text(0, 20_000, "ka") + " " + generate_text(0, 30_000, "br")
    )
    texts = ["kaki", mostly_br_text, "x" * 70_000, "eau ré", ""]
    languages, scores = filters.predict(texts)
    assert languages[1] == "br"
    assert list(zip(languages, scores)) == [
        tuple(column[0] for column in filters.predict([text])) for text in texts
    ]


def test_false_positives_do_not_favour_saturated_filter(filters):
    noise = np.random.default_rng(0).random(len(filters.cells)) < 0.9
    cells = filters.cells | (noise.astype(np.uint8) << 4)[:, None]
    noisy_filters = LanguageFilters(
        (*filters.languages, "noise"),
        cells,
        np.append(filters.false_positive_rates, 0.81),
    )
    mixed_text = (
        generate_text(0, 600, "ka")
        + " "
        + " ".join(chr(0x4E00 + n) + chr(0x5E00 + n) for n in range(1500))
    )
    assert filters.predict([mixed_text])[1][0] < 0.7
    assert noisy_filters.predict([mixed_text])[0][0] == "ka"


def test_bitmasks_support_more_than_eight_languages_with_bounded_samples(spark):
    def make_shifted_text(seed, language):
        return "".join(
            char if char == " " else chr(0x4E00 + 128 * language + ord(char))
            for char in generate_text(seed, 40)
        )

    rows = [(n, make_shifted_text(n, n % 11), f"l{n % 11}", None) for n in range(220)]
    trained = train_filters(documents(spark, rows), texts_per_language=5)
    retrained = train_filters(
        documents(spark, rows[::-1] + rows[:50]).repartition(3), texts_per_language=5
    )
    assert trained.predict([make_shifted_text(999, n) for n in range(11)])[
        0
    ].tolist() == [f"l{n}" for n in range(11)]
    assert (
        trained.languages == retrained.languages
        and (trained.cells == retrained.cells).all()
    )


def test_save_and_load_preserves_predictions(spark, filters, tmp_path):
    language_id.save_filters(spark, str(tmp_path / "filters.npz"), filters)
    texts = [generate_text(0, 9, language) for language in LANGUAGES]
    loaded = language_id.load_filters(spark, str(tmp_path / "filters.npz"))
    np.testing.assert_equal(loaded.predict(texts), filters.predict(texts))


def test_keeps_only_texts_in_requested_languages(spark, filters):
    df = make_texts_df(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30, "ou")),
            (3, "日本語"),
            (4, None),
            (5, "42"),
        ],
    )
    assert filter_by_language(df, filters).columns == df.columns
    assert collect_sorted(filter_by_language(df, filters).select("doc_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted(
        filter_by_language(df, filters, languages=["ou"]).select("doc_id")
    ) == [(2,)]


def test_training_on_empty_input_learns_no_languages(spark, filters):
    empty_filters = train_filters(documents(spark, []))
    df = make_texts_df(spark, [(1, "words"), (2, "42")])
    assert collect_sorted(identify_languages(df, empty_filters)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted(filter_by_language(df, empty_filters).select("doc_id")) == [
        (1,)
    ]
    assert identify_languages(make_texts_df(spark, []), filters).collect() == []
