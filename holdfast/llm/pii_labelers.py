"""Regex patterns that find PII spans, and the labeling functions that vote on them.

A labeler returns 1 for PII, -1 for non-PII, and 0 to abstain. Patterns use possessive quantifiers and
lookbehinds so that they run in linear time and avoid stack overflows on texts of any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches of these patterns that pass ``is_valid`` are always treated as PII.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_TITLES = "mr|mrs|ms|mx|dr|prof|dear|herr|frau|madame|monsieur|señora?|contact|call|ask"

# Matches of these patterns may or may not be PII. The first matching pattern determines the kind.
CANDIDATE_PATTERNS = {
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
    "address": r"[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "name": rf"(?=\p{{Lu}})(?!(?i:{_TITLES}) )\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++",
    "email": r"[\w.]{1,64}+(?: at | ?[\[(]at[\])] ?)[\w-]{1,63}+(?:(?: dot | ?[\[(]dot[\])] ?)[a-z]{2,24}+){1,4}",
    "secret": r"(?=[A-Za-z_-]{0,64}+[0-9]|AKIA)(?=[0-9_-]{0,64}+[A-Za-z])[\w-]{8,512}+",
}
CANDIDATE_REGEX = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(CANDIDATE_PATTERNS.values())})(?![\p{{L}}\p{{N}}])"

KINDS = tuple({**BASE_PATTERNS, **CANDIDATE_PATTERNS})

# High-precision formats that rarely match anything but PII.
_STRICT_FORMS = {
    "email": r"@|[\[(]at[\])]",
    "ip": r"^[1-9]",
    "phone": r"^\+|^\(?[2-9][0-9]{2}(?:\) ?|[.-])[2-9][0-9]{2}[.-]",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "iban": r"^[A-Z]{2}[0-9]{2} ?(?:[A-Z]{4})?[0-9 ]{10,}$",
    "secret": r"^[A-Z0-9]{20}$|^[a-z]{2,4}[_-][\w-]{20,}$",
}
# Placeholder values: a repeated digit, a repeated word, or sequential digits.
_PLACEHOLDER = r"^\W?([0-9])(?:\W*+\1)++$|^(\p{L}++) \2$|^\W?0?123\W*45\W*6\W*789"

# Gazetteers: common first names, card issuers, key vendors, street types, countries and top-level domains.
_FIRST_NAMES = """
    Ahmed Alice Amanda Andrew Anna Antonio Barbara Carlos Carmen Charles Christopher Claire Daniel David
    Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Karen Klaus Laura Linda Lucía Lukas Manuel Maria Marie Mary Matthew Michael Mohammed
    Nathalie Nicolas Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang Yuki
""".split()
_KNOWN_VALUES = {
    "name": f"^(?:{'|'.join(_FIRST_NAMES)}) ",
    "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "secret": "^(?:AKIA|AIza|gh[opsu]_|[ps]k[_-]|xox[abp]-)",
    "address": " (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court)$",
    "iban": "^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    "phone": r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    "email": r"\W(?:com|org|net|edu|gov|io|de|es|fr|uk)$",
}
_NON_PII_VALUES = {
    "name": r"\b(?:The|New|United|General|Public|License|University|Company|Bank|City|North|South|East|West)\b",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
}

# Context keywords that indicate each kind of PII, or that mark a nearby number or name as non-PII.
_CUES = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|host|client|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "address": "address|lives|ship to",
    "iban": "iban|account|konto|compte|cuenta",
    "name": f"{_TITLES}|name|signed|regards",
    "secret": "password|passwd|pwd|secret|token|key|bearer",
}
_CUE_TO_VALUE = r"(?:\W{1,3}(?:number|no|is|me|us|at|on))*\W{1,5}$"
_NON_PII_CUES = "order|invoice|isbn|sku|serial|part|version|build|commit|checksum|sha1|sha256|md5|timestamp"
_PII_TRAILING_CUES = "said|says|wrote|was born|lives|expires|exp|cvv|ext"
_NON_PII_TRAILING_CUES = (
    "bytes|ms|seconds|km|kg|usd|eur|inc|ltd|gmbh|license|university|foundation"
)


def is_valid(kind: str, value: Column) -> Column:
    """Check whether a base pattern match passes validation for its kind."""
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return _passes_luhn(value, 16, 19)
    if kind == "phone":
        return F.length(_extract_digits(value)).between(8, 15)
    return F.lit(True)


def classify_candidate(value: Column) -> Column:
    """Return the PII kind of a ``CANDIDATE_REGEX`` match."""
    return F.coalesce(
        *[
            F.when(value.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in CANDIDATE_PATTERNS.items()
        ]
    )


def by_form(span: Column) -> Column:
    luhn_vote = F.when(_passes_luhn(span["value"], 15, 19), 1).otherwise(-1)
    format_vote = F.when(span["kind"] == "card", luhn_vote).otherwise(
        _matches_kind_pattern(span, "value", _STRICT_FORMS).cast("int")
    )
    return F.when(span["value"].rlike(_PLACEHOLDER), -1).otherwise(format_vote)


def by_gazetteer(span: Column) -> Column:
    return _vote(
        _matches_kind_pattern(span, "value", _KNOWN_VALUES),
        _matches_kind_pattern(span, "value", _NON_PII_VALUES),
    )


def by_words_before(span: Column) -> Column:
    def build_cue_pattern(cues: str) -> str:
        return rf"(?iu)(?<!\p{{L}})(?:{cues}){_CUE_TO_VALUE}"

    has_pii_cue = _matches_kind_pattern(
        span, "before", {kind: build_cue_pattern(cues) for kind, cues in _CUES.items()}
    )
    return _vote(has_pii_cue, span["before"].rlike(build_cue_pattern(_NON_PII_CUES)))


def by_words_after(span: Column) -> Column:
    pii_pattern, non_pii_pattern = (
        rf"(?i)^[ ,(]{{1,3}}(?:{cues})\b"
        for cues in (_PII_TRAILING_CUES, _NON_PII_TRAILING_CUES)
    )
    return _vote(span["after"].rlike(pii_pattern), span["after"].rlike(non_pii_pattern))


LABELERS = {
    "form": by_form,
    "gazetteer": by_gazetteer,
    "before": by_words_before,
    "after": by_words_after,
}


def _vote(is_pii: Column, is_non_pii: Column) -> Column:
    return F.when(is_non_pii, -1).when(is_pii, 1).otherwise(0)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Check whether a span field matches the pattern for the span's kind; false if the kind has no pattern."""
    kind, text = span["kind"], span[field]
    return F.coalesce(
        *[
            F.when(kind == name, text.rlike(pattern))
            for name, pattern in patterns.items()
        ],
        F.lit(False),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    digits = _extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(digits).between(min_digits, max_digits), checksum % 10 == 0
    ).otherwise(False)
