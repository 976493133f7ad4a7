"""Tests for n-gram profiles and language identification by out-of-place distance."""

import base64
import random
import re
import string
from collections import Counter

import pytest

from moodwire.llm.language import (
    identify_languages,
    filter_identified_languages,
    learn_profiles,
)
from moodwire.llm.ngram_profiles import LanguageProfiles, count_ngrams
from tests.comparison import rows
from tests.llm import corpora

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "tür ßo ka zw ep", "cc": "да не мо ри ку"}


def code(ngram: str) -> int:
    return sum(ord(char) << 21 * i for i, char in enumerate(reversed(ngram)))


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_rows = [
        (seed, corpora.generate_text(200, seed, syllables), language)
        for language, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    invalid_rows = [(90, None, "aa"), (91, "1234", "digits"), (92, "qqq xxx", None)]
    return learn_profiles(corpora.documents(spark, labelled_rows + invalid_rows))


@pytest.mark.parametrize("words", [0, 1, 30, 100_000])
def test_counts_ngrams_of_padded_words(words):
    text = corpora.generate_text(words, syllables="Kä lo 7 mi- a 語")
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    expected = {
        code(ngram): count for ngram, count in Counter(ngrams).items() if ngram != " "
    }
    assert dict(zip(*(column.tolist() for column in count_ngrams(text)))) == expected


def test_out_of_place_distance_and_tie_breaking():
    # The ranked n-grams of "a" are "a", " a", "a ", " a ". The first three differ from their
    # profile ranks by 1, 1 and 0, and the last is missing from the profile.
    ranked = [code(" a"), code("a"), code("a ")]
    profiles = LanguageProfiles(
        {"y": ranked, "x": ranked, "w": [code("b")]}, size=10, text_size=10
    )
    assert profiles.identify("A!") == ("x", 1 - (1 + 1 + 0 + 10) / 40)


def test_identifies_unseen_texts_regardless_of_label(spark, profiles):
    assert profiles.languages == ["aa", "bb", "cc"]
    unseen_rows = [
        (seed, corpora.generate_text(8, seed, syllables), "wrong", language)
        for language, syllables in SYLLABLES.items()
        for seed in range(100, 130)
    ]
    predictions = identify_languages(
        corpora.documents(spark, unseen_rows), profiles
    ).collect()
    assert all(
        row.lang_pred == row.source and 0.5 < row.score <= 1 for row in predictions
    )


def test_identification_uses_full_text(profiles):
    text = corpora.generate_text(60_000, 1, SYLLABLES["aa"]) + corpora.generate_text(
        200_000, 1, SYLLABLES["cc"]
    )
    assert profiles.identify(text)[0] == "cc"


def test_returns_prediction_for_every_edge_case_row(spark, profiles):
    input_rows = corpora.odd_rows() + [(50, "12 + 34 😀")]
    documents_df = corpora.with_clashing_columns(corpora.documents(spark, input_rows))
    result_df = identify_languages(documents_df, profiles)
    corpora.assert_clashing_columns_intact(result_df)
    assert rows(result_df, "doc_id", "text") == corpora.collect_sorted(input_rows)
    for text, language, score in rows(result_df, "text", "lang_pred", "score"):
        assert (language == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= score <= 1


def test_filter_drops_unidentified_texts(spark, profiles):
    input_rows = [
        (1, "kalo", "cc"),
        (2, None, "aa"),
        (3, "?!", "aa"),
        (4, "αβγ δεζ", "aa"),
        (5, "дане"),
    ]
    filtered_df = filter_identified_languages(
        documents_df := corpora.documents(spark, input_rows), profiles
    )
    assert filtered_df.columns == documents_df.columns
    assert rows(filtered_df, "doc_id", "lang") == [(1, "aa"), (5, "cc")]


def test_filter_drops_noise_and_unknown_latin_script_languages(spark, sample_tables):
    corpus_df = spark.read.parquet(f"{sample_tables}/documents.parquet").drop("n_chars")
    rng = random.Random(0)
    # The noise, the Polish and Finnish sentences and the short texts are synthetic test data.
    unknown_texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(300)),
        base64.b64encode(rng.randbytes(1800)).decode(),
        "Wczoraj wieczorem poszliśmy z przyjaciółmi na długi spacer wzdłuż rzeki.",
        "Eilen illalla kävelimme ystävien kanssa pitkään joen rantaa pitkin.",
    ]
    short_texts = ["The thing is in the", "Die ist der"]
    injected_rows = [
        (-n, text, "en") for n, text in enumerate(unknown_texts + short_texts, 1)
    ]
    documents_df = corpus_df.unionByName(corpora.documents(spark, injected_rows))
    filtered_df = filter_identified_languages(
        documents_df, learn_profiles(documents_df)
    )
    assert rows(filtered_df.filter("doc_id < 0"), "text", "lang") == [
        (short_texts[1], "de"),
        (short_texts[0], "en"),
    ]
    assert filtered_df.filter("doc_id >= 0").count() == corpus_df.count()


def test_filter_keeps_large_alphabet_language_despite_low_scores(spark):
    alphabet = " ".join(map(chr, range(0x4E00, 0x4E00 + 900)))
    input_rows = [
        (seed, corpora.generate_text(30, seed, alphabet), "zz") for seed in range(100)
    ]
    documents_df = corpora.documents(spark, input_rows)
    learned_profiles = learn_profiles(documents_df)
    assert max(learned_profiles.identify(text)[1] for _, text, _ in input_rows) < 0.4
    assert filter_identified_languages(documents_df, learned_profiles).count() == len(
        input_rows
    )


def test_empty_input_produces_empty_profiles(spark):
    empty_profiles = learn_profiles(empty_df := corpora.documents(spark, []))
    assert empty_profiles.identify("some text") == ("und", 0.0)
    assert identify_languages(empty_df, empty_profiles).isEmpty()
