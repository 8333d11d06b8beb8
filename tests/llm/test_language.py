"""Tests for language identification: held-out accuracy, calibration and rejection."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from fraudsieve.llm import language, queries
from fraudsieve.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    create_texts_df,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(odd_docs):
    return train_language_model(odd_docs)


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    rows = identify_languages(
        odd_docs.selectExpr("*", "'old' AS score"), model
    ).collect()
    assert model.languages == tuple(SYLLABLES) and len(rows) == len(edge_case_rows())
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == (UNDETERMINED, 0, True)
        elif row.lang:
            assert (row.lang_pred, row.rejected) == (
                row.lang,
                False,
            ) and 0.5 < row.score <= 1
    assert_conflicting_columns_preserved(rows)
    assert identify_languages(no_docs, model).collect() == []


@pytest.mark.parametrize("taught", [True, False])
def test_save_and_load_preserves_predictions(
    spark, odd_docs, no_docs, model, tmp_path, taught
):
    saved_model = model if taught else train_language_model(no_docs)
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="model.json"):
        language.load_language_model(spark, model_dir)
    language.save_language_model(spark, saved_model, model_dir)
    loaded_model = language.load_language_model(spark, model_dir)
    assert (
        identify_languages(odd_docs, loaded_model).collect()
        == identify_languages(odd_docs, saved_model).collect()
    )


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark, model):
    texts = [
        f"{generate_text(1, 3000)} {generate_text(2, 20_000, 'bb')}",
        "καλημέρα σας φίλοι μου " * 9,
        "今天天气很好，我们去公园散步。",
    ]
    mixed_language_row, *unknown_script_rows = identify_languages(
        create_texts_df(spark, texts), model
    ).collect()
    assert (mixed_language_row.lang_pred, mixed_language_row.rejected) == ("bb", False)
    assert all(
        row.rejected and row.lang_pred in model.languages for row in unknown_script_rows
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    def generate_noisy_rows(seeds: range) -> list[tuple]:
        true_langs = [("aa", "bb")[seed % 2] for seed in seeds]
        noisy_labels = [("aa", "bb")[(seed + (seed % 10 < 2)) % 2] for seed in seeds]
        return [
            (generate_text(seed, 40, lang), label)
            for seed, lang, label in zip(seeds, true_langs, noisy_labels)
        ]

    noisy_model = train_language_model(
        create_small_df(spark, generate_noisy_rows(range(1500)), LABELLED_SCHEMA)
    )
    predictions = identify_languages(
        create_small_df(spark, generate_noisy_rows(range(2000, 2500)), LABELLED_SCHEMA),
        noisy_model,
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) == pytest.approx(
        0.8
    )
    assert np.mean([row.score for row in predictions]) == pytest.approx(0.8, abs=0.06)


def test_training_sample_is_bounded_and_stratified_by_language(spark):
    rows = [
        *((generate_text(seed, 300), "aa") for seed in range(500)),
        *[(generate_text(0, 5, "bb"), "bb")] * 500,
        ("кало", "cc"),
    ]
    languages, examples = language._sample_training_examples(
        create_small_df(spark, rows, LABELLED_SCHEMA), 30, 1, "text", "lang"
    )
    assert dict(zip(languages, map(len, examples))) == {"aa": 10, "bb": 1, "cc": 1}
    assert (
        max(len(subwords) for _, subwords in examples[0]) == language.SAMPLED_SUBWORDS
    )


def test_training_ignores_partitioning_and_other_columns(odd_docs, model):
    retrained_model = train_language_model(
        odd_docs.select("lang", "text").repartition(5)
    )
    assert (
        np.array_equal(retrained_model.embeddings, model.embeddings)
        and retrained_model.sharpness == model.sharpness
    )


def test_model_without_labels_rejects_only_texts_without_letters(spark, no_docs):
    predictions = identify_languages(
        create_texts_df(spark, ["words", "123"]), train_language_model(no_docs)
    )
    assert [row[2:] for row in predictions.collect()] == [
        (UNDETERMINED, 0, False),
        (UNDETERMINED, 0, True),
    ]


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir)}
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
