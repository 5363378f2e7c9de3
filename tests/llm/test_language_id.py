import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex

from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted
from usagelake.llm.language_id import (
    NGrams,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from usagelake.llm.queries import predicted_languages
from usagelake.llm.tables import read_corpus

TRAINING_SAMPLES = [
    ("en", "the weather is nice and the children play outside"),
    ("en", "they thought that nothing would change"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen"),
    ("ru", "погода хорошая, и дети играют на улице"),
    (None, "ceci n'a pas de langue"),
    ("xx", None),
    ("yy", "123"),
]


def train_model(spark, samples, **kwargs):
    return train_language_model(
        spark.createDataFrame(samples, "lang string, text string"), **kwargs
    )


def ngrams_of(text):
    normalized = "".join(
        f"{word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    )
    return Counter(
        normalized[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalized) - n + 1)
    )


def test_posteriors_match_naive_bayes_without_hashing(spark):
    model = train_model(spark, TRAINING_SAMPLES, features=NGrams(hash_bits=20))
    assert model.languages == ("de", "en", "ru")
    texts_by_lang = {
        lang: [text for label, text in TRAINING_SAMPLES if label == lang]
        for lang in model.languages
    }
    counts_by_lang = {
        lang: sum(map(ngrams_of, texts), Counter())
        for lang, texts in texts_by_lang.items()
    }
    for text in ("Die", "in", "t-e", "дети the"):
        known_ngrams = [
            ngram
            for ngram in ngrams_of(text).elements()
            if any(ngram in counts for counts in counts_by_lang.values())
        ]
        scores = {}
        for lang, counts in counts_by_lang.items():
            likelihood = math.prod(
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**20)
                for ngram in known_ngrams
            )
            scores[lang] = (len(texts_by_lang[lang]) * likelihood) ** 0.25
        result = model.predict(pa.array(["before", text, "after"]))
        best_lang = max(scores, key=scores.get)
        assert result["lang_pred"][1].as_py() == best_lang
        assert result["score"][1] == pytest.approx(
            scores[best_lang] / sum(scores.values()), rel=1e-4
        )


def test_only_texts_without_letters_are_undetermined(spark):
    texts = [*EDGE_CASE_TEXTS, "́"]
    for text, row in zip(
        texts,
        collect_sorted(
            identify_languages(
                documents(spark, texts), train_model(spark, TRAINING_SAMPLES)
            )
        ),
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row.lang_pred in ("de", "en", "ru") and 0 < row.score <= 1)
            if has_letter
            else row[2:] == ("und", 0)
        )


def test_prediction_uses_full_text(spark):
    text = f"{TRAINING_SAMPLES[0][1]} " * 5_000 + f"{TRAINING_SAMPLES[2][1]} " * 20_000
    assert (
        identify_languages(
            documents(spark, [text]), train_model(spark, TRAINING_SAMPLES)
        )
        .first()
        .lang_pred
        == "de"
    )


def test_breaks_ties_alphabetically(spark):
    model = train_model(spark, [("b", "same words"), ("a", "same words")])
    assert identify_languages(documents(spark, ["words"]), model).first()[2:] == (
        "a",
        0.5,
    )


def test_drops_low_confidence_texts_and_excluded_languages(spark):
    docs = documents(spark, ["the children", "die Kinder", "語", "42", None])
    model = train_model(spark, TRAINING_SAMPLES)
    assert [row.doc_id for row in collect_sorted(filter_by_language(docs, model))] == [
        0,
        1,
    ]
    assert [
        row.doc_id
        for row in collect_sorted(filter_by_language(docs, model, languages=["de"]))
    ] == [1]
    assert [
        row.doc_id
        for row in collect_sorted(
            filter_by_language(docs, train_model(spark, TRAINING_SAMPLES[4:]))
        )
    ] == [0, 1, 2]


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_model(spark, TRAINING_SAMPLES, max_languages=2)


def test_held_out_accuracy(spark, medium_inputs):
    docs = read_corpus(spark, medium_inputs, "documents")
    rows = predicted_languages(spark, medium_inputs).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
