"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card and phone numbers.

The patterns never backtrack and never restart inside a run that has already failed to match, so
very long runs of letters or digits are scanned in linear time without growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlift.llm.arrays import bind_once
from orderlift.llm.spans import matches


@dataclass(frozen=True)
class Detector:
    """Regex-based detector for one kind of protected entity.

    ``entity`` normalizes a match of ``pattern`` to the form used for counting mentions, or returns
    null to reject it. ``hint`` is a cheap prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = F.lower
    hint: str = ""

    def find(self, text: Column) -> Column:
        """Return the ``start``, ``end``, ``kind`` and ``entity`` of each valid match."""

        def to_mention(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.lit(self.kind).alias("kind"),
                self.entity(match["value"]).alias("entity"),
            )

        mentions = F.transform(matches(text, self.pattern), to_mention)
        valid_mentions = F.filter(
            mentions, lambda mention: mention["entity"].isNotNull()
        )
        return F.when(text.rlike(self.hint), valid_mentions).otherwise(F.array())


def _extract_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when(F.length(digits).between(min_digits, max_digits), digits)


def _validate_ip_address(match: Column) -> Column:
    return F.when(
        F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255),
        match,
    )


def _normalize_card_number(match: Column) -> Column:
    """Return the digits if there are 13 to 19 of them and they pass the Luhn check, else null."""

    def luhn_term(digit: Column, index_from_end: Column) -> Column:
        value = digit.cast("int") * (index_from_end % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def validate_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        return F.when(
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0, digits
        )

    return bind_once(_extract_digits(match, 13, 19), validate_luhn)


def _normalize_phone_number(match: Column) -> Column:
    return _extract_digits(match, 9, 15)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        hint="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _validate_ip_address,
        hint=r"[0-9]\.[0-9]",
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _normalize_card_number, hint="[0-9]"),
    Detector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalize_phone_number, hint=r"\+"
    ),
)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return all detected mentions, sorted by start offset. Different kinds may overlap."""
    return bind_once(
        text, lambda bound: F.sort_array(F.concat(*(d.find(bound) for d in detectors)))
    )
