"""Extracts candidate PII spans from a text, with their labeler votes and features.

All work is done within a single row, so there is no shuffle and no key skew.
"""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    concat,
    floor,
    get,
    least,
    left,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from topicstream.llm.personal_data.expressions import let, prefix_scan
from topicstream.llm.personal_data.rules import (
    NON_PII_CUES,
    PII_KINDS,
    RULES,
    DetectionRule,
)

# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = ("regex", "gazetteer", "context", "boundary")

_LEVELS = 6
# Cardinality of each one-hot feature: the rule, each vote, the length and the digit ratio.
_VALUE_COUNTS = (len(RULES), *[3] * len(LABELERS), _LEVELS, _LEVELS)
*_FIRST_FEATURES, FEATURE_COUNT = accumulate(_VALUE_COUNTS, initial=0)
_CONTEXT_CHARACTERS = 40


def candidates(text: Column) -> Column:
    """Return an array of candidate spans, each with its ``start`` and ``end`` offsets.

    ``kind`` is an index into ``PII_KINDS``, and ``base`` flags spans confirmed by a binding rule.
    ``votes`` is in ``LABELERS`` order, and ``features`` lists the active one-hot feature indices.
    """
    matches_by_clue: dict[str, list[Column]] = {}
    for rule in RULES:
        matches_by_clue.setdefault(rule.clue, []).append(_find_rule_matches(text, rule))
    prefiltered_matches = (
        when(text.rlike(clue), concat(*match_arrays)).otherwise(array())
        for clue, match_arrays in matches_by_clue.items()
    )
    return concat(*prefiltered_matches)


def _find_rule_matches(text: Column, rule: DetectionRule) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from the gaps between them."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match, i: F.length(get(gaps, i)) + F.length(match)
        )

        def build_span(end: Column, i: Column) -> Column:
            match = get(matches, i)
            return when(
                F.length(match) >= rule.min_length,
                let(
                    right(get(gaps, i), lit(_CONTEXT_CHARACTERS)),
                    lambda before: _build_candidate(
                        rule, match, end, before, get(gaps, i + 1)
                    ),
                ),
            )

        spans = transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_span)
        return F.filter(spans, lambda candidate: candidate.isNotNull())

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(split(text, rule.pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_spans_if_matched)


def _build_candidate(
    rule: DetectionRule, match: Column, end: Column, before: Column, after: Column
) -> Column:
    def build_struct(votes: Column) -> Column:
        length = F.length(match)
        digit_count = length - F.length(translate(match, "0123456789", ""))
        values = [
            lit(RULES.index(rule)),
            *(votes[labeler] + 1 for labeler in range(len(LABELERS))),
            least(floor(length / 8), lit(_LEVELS - 1)),
            ceil(digit_count / length * (_LEVELS - 1)),
        ]
        features = (
            value.cast("int") + offset for value, offset in zip(values, _FIRST_FEATURES)
        )
        return struct(
            (end - length).alias("start"),
            lit(PII_KINDS.index(rule.kind)).alias("kind"),
            end.alias("end"),
            ((votes[0] == 1) & rule.binding).alias("base"),
            votes.alias("votes"),
            array(*features).alias("features"),
        )

    return let(_labeler_votes(rule, match, before, left(after, lit(2))), build_struct)


def _labeler_votes(
    rule: DetectionRule, match: Column, before: Column, after: Column
) -> Column:
    def vote(
        text: Column, positive_pattern: str | None, negative_pattern: str | None
    ) -> Column:
        is_positive, is_negative = (
            text.rlike(p) if p else lit(False)
            for p in (positive_pattern, negative_pattern)
        )
        return is_positive.cast("int") - is_negative.cast("int")

    def build_context_pattern(cues: str) -> str:
        return (
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[^\p{{L}}.]++\p{{L}}++){{0,2}}\P{{L}}*+$"
        )

    is_partial_token = before.rlike(r"[\p{L}/#_]\z") | after.rlike(
        r"^(?:[\p{L}/_]|\.\d)"
    )
    return array(
        coalesce(2 * rule.check(match).cast("int") - 1, lit(0)),
        vote(match, rule.listed, rule.unlisted),
        vote(
            before,
            build_context_pattern(rule.cues),
            build_context_pattern(NON_PII_CUES),
        ),
        -is_partial_token.cast("int"),
    )
