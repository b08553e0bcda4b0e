"""Tokenization tests that use Python's Unicode handling as the reference."""

import random
import re
import string

import pytest

from tests.support.compare import collect_tuples
from tests.support.frames import create_df
from topicstream.functions.text import (
    ENGLISH_STOP_WORDS,
    hashtag_set,
    printable_ascii,
    word_set,
    words,
)
from topicstream.model.terms import post_phrases

STOP_WORDS = ("the", "a", "t", "isn't")
ALPHABET = "abTHE tA_09'’-#@.\t\n\x0b\x1c\x7fÉéßİıΣσЖж½²٣日本́ ​K🔥"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(ALPHABET, k=rng.randrange(25))) for _ in range(1_000)
    ]
    return [*random_texts, "", "ΟΔΟΣ ΣΑΣ", "İstanbul", "The isn't", "word " * 20_000]


def evaluate(spark, column, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column).toArrow().column(0).to_pylist()


def plain_words(text: str) -> list[str]:
    return [word for word in re.findall(r"\w+", text.lower()) if word not in STOP_WORDS]


def plain_ascii(text: str) -> str:
    return "".join(character for character in text if character in string.printable)


def test_words_preserves_unicode_order_and_duplicates(spark, texts):
    assert evaluate(spark, words("value", STOP_WORDS), texts) == list(
        map(plain_words, texts)
    )


def test_cleaning_keeps_only_printable_ascii(spark, texts):
    assert evaluate(spark, printable_ascii("value"), texts) == list(
        map(plain_ascii, texts)
    )


def test_word_sets_are_sorted_distinct_and_ascii(spark, texts):
    expected = [sorted(set(plain_words(plain_ascii(text)))) for text in texts]
    assert evaluate(spark, word_set("value", STOP_WORDS), texts) == expected


def test_stripped_characters_do_not_split_words(spark):
    assert evaluate(spark, word_set("value", ()), ["Café do☃g"]) == [["caf", "dog"]]


def test_phrases_overlap_and_never_span_stop_words(spark):
    bodies = {"a": "Go go, GO the end. Now", "b": "one", "c": ""}
    phrases = post_phrases(
        create_df(spark, "subreddit string, body string", bodies.items()), STOP_WORDS
    )
    assert collect_tuples(phrases.dropna()) == [
        ("a", "end now"),
        ("a", "go go"),
        ("a", "go go"),
    ]
    assert collect_tuples(phrases.filter("phrase IS NULL")) == [
        (topic, None) for topic in bodies
    ]


def test_hashtags_are_deduplicated_case_insensitively(spark):
    hashtag_lists = [["Nap", "nap", "", None, " É"], [], None]
    actual = evaluate(spark, hashtag_set("value"), hashtag_lists, "array<string>")
    assert actual == [["nap", " é"], [], None]


def test_default_stop_words_are_valid_tokens():
    assert all(re.fullmatch("[a-z]+", word) for word in ENGLISH_STOP_WORDS)
