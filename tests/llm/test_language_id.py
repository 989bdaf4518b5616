from statistics import mean

import pytest

from tests.llm.support import index_by_id, documents, random_text, read_sample_rows
from tests.support import to_dicts, sample_dir
from tickloom.llm import queries
from tickloom.llm.language_id import identify_language, train_language_model

# Two synthetic languages with overlapping alphabets.
LETTERS = {"aa": "aeiklmnp", "bb": "aouörstn"}
UNDETERMINED = {"lang": "und", "score": 0.0, "rejected": True}


def training_rows():
    rows = [
        (n, random_text(n, 5 + n, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(60)
    ]
    return [
        *rows,
        *[rows[0]] * 100,
        (1, None, "cc"),
        (2, "123", "dd"),
        (3, "no label", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, training_rows()))


def predictions(spark, model, texts):
    classified = identify_language(
        documents(spark, [(None, text) for text in texts]), model
    )
    return [row["language"] for row in to_dicts(classified)]


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb"]


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    mixed_text = (
        random_text(1, 300, LETTERS["aa"])
        + f" {random_text(2, 500, LETTERS['bb'])}" * 900
    )
    unseen = random_text(999, 40, LETTERS["aa"])
    result = predictions(spark, model, [unseen, unseen.upper(), mixed_text])
    assert [p["lang"] for p in result if not p["rejected"]] == ["aa", "aa", "bb"]
    assert result[0] == result[1]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    *no_letters, unknown_script = predictions(
        spark, model, [None, "", " \n", "12 + 3!", "другой язык"]
    )
    assert no_letters == [UNDETERMINED] * 4
    assert unknown_script["rejected"] and unknown_script["lang"] in LETTERS


def test_training_ignores_ids_row_order_and_duplicates(spark, model):
    reordered = [
        (7, text, lang) for _, text, lang in reversed(dict.fromkeys(training_rows()))
    ]
    assert (
        train_language_model(documents(spark, reordered)).embeddings == model.embeddings
    ).all()


def test_duplicates_and_texts_without_letters_do_not_skew_training_sample(spark):
    rows = training_rows()
    noise = [rows[0]] * 5000 + [(n, str(n), "bb") for n in range(5000)]
    baseline_model, noisy_model = (
        train_language_model(documents(spark, data), max_examples=60)
        for data in (rows, rows + noise)
    )
    assert noisy_model.languages == ["aa", "bb"]
    assert (noisy_model.embeddings == baseline_model.embeddings).all()


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = train_language_model(documents(spark, []))
    expected = [UNDETERMINED | {"rejected": False}, UNDETERMINED]
    assert predictions(spark, empty_model, ["words", None]) == expected
    assert predictions(spark, empty_model, []) == []


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    result = index_by_id(queries.predicted_languages(spark, sample_dir("sf0.01")))
    pairs = [
        (doc, result[doc["doc_id"]]) for doc in read_sample_rows("documents", "sf0.01")
    ]
    held_out = [(doc, row) for doc, row in pairs if row["held_out"]]
    accuracy = mean(row["lang_pred"] == doc["lang"] for doc, row in held_out)
    assert len(held_out) > 250 and accuracy > 0.97
    assert mean(row["score"] for _, row in held_out) == pytest.approx(
        accuracy, abs=0.03
    )
    assert mean(row["rejected"] for _, row in held_out) < 0.01
