"""Text tokenization and stop word removal.

Posts keep letters of every script. Messages are first stripped to printable ASCII, so accented
letters are kept when a word is indexed but dropped when it is looked up.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
)

# Java's \w is ASCII only, so the Unicode classes are listed explicitly.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
NON_PRINTABLE_PATTERN = r"[^\x09-\x0D\x20-\x7E]+"

# Common English function words, followed by the fragments left by tokenizing contractions.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom
    this that these those am is are was were be been being have has had having do does did
    doing a an the and but if or because as until while of at by for with about against between
    into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some
    such no nor not only own same so than too very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
    shouldn wasn weren won wouldn
    """.split())


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of letters, numbers and underscores, preserving order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def is_stop_word(word: Column, stop_words: Collection[str]) -> Column:
    """Return whether ``word`` is in ``stop_words``."""
    return word.isin(list(stop_words))


def words(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenize ``text`` and remove stop words, preserving order and duplicates."""
    return F.filter(tokens(text), lambda word: ~is_stop_word(word, stop_words))


def printable_ascii(text: Column | str) -> Column:
    """Remove characters other than printable ASCII, without inserting a separator."""
    return regexp_replace(text, NON_PRINTABLE_PATTERN, "")


def word_set(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the sorted, distinct words used to look up a message in the index."""
    return sort_array(array_distinct(words(printable_ascii(text), stop_words)))


def hashtag_set(hashtags: Column | str) -> Column:
    """Lowercase and deduplicate an array of hashtags, dropping null and empty values."""
    non_empty = F.filter(hashtags, lambda tag: tag != "")
    return array_distinct(transform(non_empty, lambda tag: lower(tag)))
