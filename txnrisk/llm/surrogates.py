"""Keyed surrogate generation that preserves an entity's type, gender, script and format."""

import hmac
import random
import re
import string
import unicodedata
from collections.abc import Sequence

from txnrisk.llm.entities import (
    GIVEN_NAMES,
    NAME_KINDS,
    NUMBER_KINDS,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions, the entity's format is considered exhausted and its surrogate may be longer.
ATTEMPTS_PER_FORMAT = 6
# Per script: consonants, vowels, female given name endings and male given name endings.
NAME_PARTS_BY_SCRIPT = {
    "LATIN": (
        "bdfgklmnprstvz",
        "aeiou",
        ("lia", "na", "rina", "tte"),
        ("bert", "der", "mon", "rik"),
    ),
    "CYRILLIC": (
        "бвгдзклмнпрст",
        "аеиоу",
        ("лия", "на", "рина", "слава"),
        ("дим", "мир", "слав", "тон"),
    ),
    "GREEK": (
        "βγδθκλμνπρστ",
        "αειο",
        ("λία", "νη", "ρία", "τίνα"),
        ("λης", "νος", "ρος", "τας"),
    ),
}


def _detect_script(char: str) -> str:
    return unicodedata.name(char, "LATIN").split()[0]


def _create_keyed_rng(key: bytes, *context: object) -> random.Random:
    return random.Random(hmac.digest(key, repr(context).encode(), "sha256"))


def _get_replacement_alphabet(char: str, is_hex: bool) -> Sequence[str]:
    """Return the characters that can replace `char`: those with the same character class and script."""
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    if char.isascii():
        letters = string.ascii_lowercase[: 6 if is_hex else None]
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    kind = unicodedata.category(char), _detect_script(char)
    return [
        candidate
        for candidate in block
        if (unicodedata.category(candidate), _detect_script(candidate)) == kind
    ]


def _randomise_chars(rng: random.Random, template: str) -> str:
    is_hex = re.fullmatch(r"[0-9a-fA-F:-]+", template) is not None
    return "".join(
        rng.choice(_get_replacement_alphabet(char, is_hex)) for char in template
    )


def _name(rng: random.Random, kind: str, value: str, extra_length: int) -> str:
    if _detect_script(value[0]) not in NAME_PARTS_BY_SCRIPT:
        return _randomise_chars(rng, value + value[0] * extra_length)
    consonants, vowels, female_endings, male_endings = NAME_PARTS_BY_SCRIPT[
        _detect_script(value[0])
    ]
    endings = {"female_name": female_endings, "male_name": male_endings}.get(
        kind, consonants
    )
    n_syllables = max(2, (len(value) - 1) // 2) + extra_length
    return "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
    ) + rng.choice(endings)


def _substitute_common_name(key: bytes, value: str) -> str:
    """Map a name to another of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    cycle = GIVEN_NAMES[_detect_script(value[0]), NAME_KINDS[value]].split()
    _create_keyed_rng(key, "cycle", cycle[0]).shuffle(cycle)
    return cycle[cycle.index(value) - 1]


def draw(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for a canonical value, deterministically from the key, entity and `attempt`."""
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_FORMAT
    padding = "0" * extra_length
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            organisation, _, suffix = domain.rpartition(".")
            surrogate_organisation = _randomise_chars(
                _create_keyed_rng(key, "domain", domain), organisation
            )
            return f"{_randomise_chars(rng, local_part + padding)}@{surrogate_organisation}.{suffix}"
        case "card":
            payload = value[0] + _randomise_chars(rng, value[1:-1] + padding)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            account = _randomise_chars(rng, value[4:] + padding)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        case "ipv4":
            octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            return ".".join(
                str(
                    rng.choice(range(256) if extra_length else octet_ranges[len(octet)])
                )
                for octet in value.split(".")
            )
        case "phone" | "national_id":
            return rng.choice("2345678") + _randomise_chars(rng, value[1:] + padding)
        case "ipv6":
            return rng.choice("23") + _randomise_chars(rng, value[1:])
        case "secret":
            return _randomise_chars(rng, value + padding)
    return (
        _substitute_common_name(key, value)
        if value in NAME_KINDS and not attempt
        else _name(rng, kind, value, extra_length)
    )


def match_formatting(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators or capitalisation of the mention it replaces."""
    if kind in NUMBER_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in mention
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if mention[0].isupper() else surrogate
