"""PII kinds, their candidate detectors, and the labelers that vote on the candidates.

Candidate patterns favour recall. They use possessive quantifiers and start only where a match can
begin, so text of any length is scanned in linear time and without recursion. A labeler votes 1 for
PII, -1 for non-PII, or 0 to abstain. No single labeler needs to be accurate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    concat,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from starloom.llm.expressions import total

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column, min_digits: int) -> Column:
    """Return whether the value has ``min_digits`` to 19 digits and passes the Luhn check."""

    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        return when(i % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        )

    digits = _extract_digits(value)
    checksum = total(
        transform(split(reverse(digits), ""), apply_luhn_weight).cast("array<int>")
    )
    return when(length(digits).between(min_digits, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.rlike(f"^0*{_OCTET}$"))


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    rotated = regexp_replace(F.replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class Gazetteer:
    """A lookup list of lowercase values for the substring captured by the ``part`` regex."""

    part: str
    entries: str

    def lists(self, value: Column) -> Column:
        """Return whether the substring captured from ``value`` is in ``entries``."""
        entries = split(lit(" ".join(self.entries.split())), " ")
        return array_contains(entries, lower(regexp_extract(value, self.part, 1)))


@dataclass(frozen=True)
class Detector:
    """Finds candidates of a ``kind`` with ``pattern``, in text that passes the ``gate`` prefilter.

    Candidates that satisfy ``certain`` are PII regardless of the votes. The remaining fields
    configure the labelers, each of which abstains if its field is unset.
    """

    kind: str
    gate: str
    pattern: str
    cues: str
    strict: str | None = None
    check: Callable[[Column], Column] | None = None
    known: Gazetteer | None = None
    impersonal: Gazetteer | None = None
    certain: Callable[[Column], Column] | None = None


_PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

# Context words indicating that the following number or token is not PII.
_NEGATIVE_CUES = """version|release|build|section|chapter|figure|order|invoice|tracking|serial|part
    |sku|isbn|issn|doi|commit|revision|checksum|hash|digest|md5|sha[0-9]*|uuid|published|updated"""

_CARD = Detector(
    "card",
    gate="[0-9]",
    pattern=r"[0-9](?:[\x20-]?[0-9])++",
    cues="card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
    strict=r"[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4,6}(?:\1[0-9]{3,5}){1,3}",
    check=lambda value: _is_card(value, 13),
    known=Gazetteer(
        "^(?=.{13})(4|..)", "4 22 27 30 34 35 36 37 38 51 52 53 54 55 60 62 65"
    ),
    certain=lambda value: _is_card(value, 16),
)

DETECTORS = (
    Detector(
        "email",
        gate="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="e-?mail|mail|mailto|contact|write|courriel|correo",
        strict=r"[A-Za-z0-9][^@]{0,63}@[^@]{1,240}\.[A-Za-z]{2,24}",
        known=Gazetteer(
            r"\.([^.]++)$", "com org net edu gov io uk de fr es it nl ch ca au jp br in"
        ),
        impersonal=Gazetteer(
            "^([^@]+)", "noreply no-reply info support sales admin webmaster"
        ),
        certain=lambda value: lit(True),
    ),
    Detector(
        "ip",
        gate="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip|ipv4|address|host|client|server|login",
        strict=rf"(?!0){_OCTET}(?:\.{_OCTET}){{3}}",
        check=_is_ip,
        impersonal=Gazetteer(
            r"^(192\.168|169\.254|[0-9]+)", "0 10 127 169.254 192.168 255"
        ),
        certain=_is_ip,
    ),
    _CARD,
    # Catch cards that _CARD misses when its match extends into an adjacent number and fails validation.
    replace(
        _CARD,
        pattern=r"(?<![0-9A-Za-z])[0-9]{4}(?:[0-9]{9,15}+|(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        certain=None,
    ),
    Detector(
        "phone",
        gate="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        strict=r"\+[1-9](?:[ ().-]{0,2}[0-9]){6,14}",
        check=_is_phone,
        known=Gazetteer(
            r"^\+(?=.{8})([17]|..)", "1 7 31 33 34 39 41 44 48 49 52 55 61 81 86 91"
        ),
        certain=_is_phone,
    ),
    Detector(
        "phone",
        gate="[0-9]",
        pattern=r"(?=[+(0-9])(?<![0-9A-Za-z+(.-])"
        r"(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|(?<![0-9] )0[1-9](?:[ ./-]?[0-9]){7,9}(?! [0-9]))(?![0-9A-Za-z]|[.-][0-9])",
        cues=_PHONE_CUES,
        strict=r"\+1.*|\(?[2-9][0-9]{2}[).-] ?[2-9].*|0[0-9]{1,4}[ ./-][0-9 .-]+",
        impersonal=Gazetteer("([0-9]{3})", "800 833 844 855 866 877 888"),
    ),
    Detector(
        "ip",
        gate="[0-9]",
        pattern=r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![0-9A-Za-z:])",
        cues="ip|ipv6|mac|address|host|client|device",
        strict="(?:[^:]+:){7}[^:]+|[^:]{4}.*::.*|(?:[^:]{2}:){5}[^:]{2}",
        impersonal=Gazetteer("^([^:]+)", "fe80 ff02 ff"),
    ),
    Detector(
        "national_id",
        gate="[0-9]",
        pattern="(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
        cues="ssn|social|security|taxpayer|tin",
        strict="(?!000|666|9)...-(?!00)..-(?!0000)....",
    ),
    Detector(
        "iban",
        gate="[0-9]",
        pattern="(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?"
        "(?![0-9A-Za-z])",
        cues="iban|account|transfer|bank|konto|compte|cuenta",
        check=_is_iban,
    ),
    Detector(
        "secret",
        gate="[0-9]",
        pattern="(?<![0-9A-Za-z_/-])(?=[0-9A-Za-z_-]{16})(?=[A-Za-z_-]*+[0-9])"
        "(?=[0-9_-]*+[A-Za-z])[0-9A-Za-z_-]++",
        cues="password|passwd|pwd|passwort|secret|token|key|apikey|bearer|credentials?",
        known=Gazetteer(
            "^(AKIA|ASIA|AIza|[a-z]++[_-])", "akia asia aiza ghp_ glpat- sk_ sk- xoxb-"
        ),
    ),
    Detector(
        "birth_date",
        gate="[0-9]",
        pattern=r"(?<![0-9./-])(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}"
        r"|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])(?![0-9])",
        cues="born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    ),
    Detector(
        "address",
        gate="[0-9]",
        pattern=r"(?<![0-9A-Za-z.-])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
        cues="address|lives?|living|resides?|residing|ship|deliver",
        known=Gazetteer(
            " ([^ ]++)$", "street avenue ave road rd lane drive boulevard blvd terrace"
        ),
    ),
    Detector(
        "name",
        gate=r"\p{Lu}",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Mr|Mrs|Ms|Dr|Prof|Dear|Herr|Frau|Mme|Sr|Sra)"
        r" \p{Lu}\p{Ll}++",
        cues="mr|mrs|ms|dr|prof|dear|name|named|signed|patient|herr|frau|mme|sr|sra",
        known=Gazetteer(
            "^([^ ]+)",
            """ahmed alice andrea andrew antonio barbara carlos carmen charles christopher daniel
            david elizabeth emily emma fatima francisco françois george hans isabel james jane
            jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda manuel
            margaret maria marie maría mary matthew michael michel mohammed monika nathalie
            nicolas olivia patricia paul peter philippe pierre priya richard robert sabine sarah
            sophie stefan susan thomas ursula william wolfgang""",
        ),
        impersonal=Gazetteer(
            " ([^ ]++)$",
            "street avenue road university college hospital foundation inc ltd day",
        ),
    ),
)

KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))

LABELERS = ("format", "checksum", "known", "impersonal", "cue", "counter_cue")
"""Labeler names in ``votes`` order: two each based on regexes, gazetteers and context."""


def votes(detector: Detector, value: Column, left_context: Column) -> Column:
    """Return every labeler's vote on a candidate ``value`` preceded by ``left_context``."""

    def vote(condition: Column | None, if_true: int, if_false: int = 0) -> Column:
        return (
            lit(0)
            if condition is None
            else when(condition, if_true).otherwise(if_false)
        )

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?iux)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*$"
        )

    return array(
        vote(detector.strict and value.rlike(f"^(?:{detector.strict})$"), 1, -1),
        vote(detector.check and detector.check(value), 1, -1),
        vote(detector.known and detector.known.lists(value), 1),
        vote(detector.impersonal and detector.impersonal.lists(value), -1),
        vote(is_preceded_by(detector.cues), 1),
        vote(is_preceded_by(_NEGATIVE_CUES), -1),
    )
