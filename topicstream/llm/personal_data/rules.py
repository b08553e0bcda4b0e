"""Regexes for candidate PII spans, and the validators, gazetteers and cue words that label them.

Quantifiers are possessive and matches are anchored to the start of a character run. This finds the
same spans as the plain patterns, in linear time and without recursion on very long runs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "address", "person")

# Gazetteers, written as regex alternations.
_GIVEN_NAMES = (
    "Ahmed|Alice|Amanda|Andrew|Anna|Barbara|Bob|Carlos|Carmen|Charles|Christopher|Claire|Daniel|"
    "David|Elizabeth|Emily|Emma|Fatima|George|Hans|Isabel|James|Jane|Jean|Jennifer|Jessica|John|"
    "José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Lisa|Luis|Maria|Marie|Mary|Matthew|Michael|"
    "Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|"
    "Wei|William"
)
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Way"
)
_INSTITUTIONS = "Bank|City|Commons|Company|Foundation|Inc|License|Ltd|States|University"
_MAIL_HOSTS = "aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo"
_CARD_ISSUERS = "3[47]|4|5[1-5]|6011|65"
_KEY_PREFIXES = "AIza|AKIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"
_TOLL_FREE = "800|833|844|855|866|877|888"

# Preceding words that suggest a span of any kind is not PII.
NON_PII_CUES = (
    "checksum|commit|invoice|isbn|md5|order|release|serial|sha|sku|tracking|version"
)


class DetectionRule(NamedTuple):
    """A candidate pattern for one kind of PII, with the configuration for its labelers."""

    kind: str
    pattern: str
    # A cheap prefilter regex that every text with a match satisfies, and the minimum match length.
    clue: str
    min_length: int
    # Returns whether a match is well formed, or null to abstain.
    check: Callable[[Column], Column]
    # Gazetteer patterns that give a match a positive and a negative vote, respectively.
    listed: str | None
    unlisted: str | None
    # Preceding words that suggest a match is PII.
    cues: str
    # Whether a well-formed match always counts as PII, regardless of the model's prediction.
    binding: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    in_range = forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)
    return coalesce(in_range, lit(False))


def _is_card_number(match: Column) -> Column:
    """Return whether ``match`` has 12 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    total = aggregate(values, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(match)).between(12, 19), total % 10 == 0
    ).otherwise(False)


_MAIL_CUES = "contact|e-?mail|mail|mailto|reach|write"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"

RULES = (
    DetectionRule(
        kind="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        clue="@",
        min_length=5,
        check=lambda match: lit(True),
        listed=f"(?i)@(?:{_MAIL_HOSTS})",
        unlisted="(?i)^(?:info|no-?reply|sales|support)@",
        cues=_MAIL_CUES,
        binding=True,
    ),
    DetectionRule(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue="[0-9]",
        min_length=7,
        check=_is_ip_address,
        listed=None,
        unlisted=r"^(?:0|127|255)\.",
        cues="address|client|host|ip|server",
        binding=True,
    ),
    DetectionRule(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        clue="[0-9]",
        min_length=12,
        check=_is_card_number,
        listed=f"^(?:{_CARD_ISSUERS})",
        unlisted="^[0189]",
        cues="amex|card|credit|debit|mastercard|visa",
        binding=True,
    ),
    DetectionRule(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        clue="[0-9]",
        min_length=8,
        check=lambda match: length(_extract_digits(match)).between(9, 15),
        listed=None,
        unlisted=rf"^\+(?:0|1\D*+(?:{_TOLL_FREE}))",
        cues=_PHONE_CUES,
        binding=True,
    ),
    DetectionRule(
        kind="email",
        pattern=(
            r"(?<![\w.-])[\w.-]++(?: at | ?[\[(]at[\])] ?)[\w-]++"
            r"(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]++)++"
        ),
        clue=r"dot[ \])]",
        min_length=12,
        check=lambda match: when(
            match.rlike(r"\b(?:com|de|edu|es|fr|net|org|uk)$"), True
        ),
        listed=rf"(?i)\b(?:{_MAIL_HOSTS})\b",
        unlisted=None,
        cues=_MAIL_CUES,
    ),
    DetectionRule(
        kind="phone",
        pattern=(
            r"(?<![\w+(]|[\d)][ .-])"
            r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4})"
            r"(?![ .-]?\d)"
        ),
        clue="[0-9]",
        min_length=9,
        check=lambda match: when(
            match.rlike(r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-"), True
        ),
        listed=None,
        unlisted=rf"^\(?0?(?:{_TOLL_FREE})",
        cues=_PHONE_CUES,
    ),
    DetectionRule(
        kind="ssn",
        pattern=r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
        clue="[0-9]",
        min_length=11,
        check=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        listed=None,
        unlisted=None,
        cues="social security|ssn",
    ),
    DetectionRule(
        kind="secret",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        clue="[0-9]",
        min_length=20,
        check=lambda match: when(regexp_count(match, lit(r"\d[A-Za-z]")) < 1, False),
        listed=f"^(?:{_KEY_PREFIXES})",
        unlisted=None,
        cues="apikey|bearer|key|password|secret|token",
    ),
    DetectionRule(
        kind="address",
        pattern=rf"(?<![\w.-])\d{{1,5}}+(?: {_NAME_PATTERN}){{2,4}}",
        clue="[0-9]",
        min_length=7,
        check=lambda match: when(match.startswith("0"), False),
        listed=rf" (?:{_STREET_SUFFIXES})\b",
        unlisted=rf" (?:{_INSTITUTIONS})$",
        cues="address|deliver|lives?|ship",
    ),
    DetectionRule(
        kind="person",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ {_NAME_PATTERN}(?!\p{{L}}| {_NAME_PATTERN})",
        clue="",
        min_length=5,
        check=lambda match: when(match.rlike(r"^(\S++) \1$"), False),
        listed=f"^(?:{_GIVEN_NAMES}) ",
        unlisted=f" (?:{_STREET_SUFFIXES}|{_INSTITUTIONS})$",
        cues="dear|dr|mr|mrs|ms|name|patient|prof|regards|signed|sincerely",
    ),
)
