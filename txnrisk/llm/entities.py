"""Detect personally identifiable information (PII) and secrets in text.

A mention spans only the identifying part of an entity. Country codes, API key vendor prefixes, titles and gendered
surname suffixes are excluded, so replacement leaves them intact and preserves the format.
"""

import ipaddress
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female_name",
    ): "alice amelia anna barbara camille carmen charlotte chloé claire elena elizabeth emily"
    " emma fatima hannah isabel jane jennifer jessica julia laura linda lucía maria marie mary maría olivia patricia"
    " petra priya sabine sarah sofia sophie susan ursula",
    (
        "LATIN",
        "male_name",
    ): "ahmed andrew antonio carlos charles daniel david françois george hans jacques james"
    " javier john joseph josé juan jürgen klaus lukas luis marco matthew michael miguel mohammed oliver paul peter"
    " pierre rahul richard robert stefan thomas william wolfgang",
    (
        "CYRILLIC",
        "female_name",
    ): "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "CYRILLIC",
        "male_name",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел пётр сергей",
    (
        "GREEK",
        "female_name",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
    (
        "GREEK",
        "male_name",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}
NAME_KINDS = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names.split()
}
# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"], "female_name"
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor"], "male_name"),
    **dict.fromkeys(["Dr", "Prof"], "given_name"),
    "السيدة": "female_name",
    "السيد": "male_name",
}
# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = (
    "my name is ",
    "mein name ist ",
    "ich heiße ",
    "je m'appelle ",
    "me llamo ",
    "меня зовут ",
)
PERSON_KINDS = {"family_name", "female_name", "given_name", "male_name"}
NUMBER_KINDS = {"card", "iban", "national_id", "phone"}


class Mention(NamedTuple):
    """An entity occurrence, with its offsets in code points and its canonical `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_valid_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] > 0
    except ValueError:
        return False


def _compile_rule(
    kind: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> tuple:
    return kind, regex.compile(pattern), is_valid


_SECRET_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
)
# Rules run only on lines that match their trigger pattern. Capture group 1 is the mention.
_RULES_BY_TRIGGER = {
    regex.compile(r"[=:]"): [
        _compile_rule(
            "secret",
            _SECRET_NAME_PATTERN
            + r"[ \t]*(?:=[ \t]*[\"']?|:[ \t]*(?:[\"']|(?=\S{0,64}?\d)))([^\s\"']{5,}[\w=])",
        ),
        _compile_rule("secret", r"://[^\s:/@]{1,64}:([^\s/@]{1,256})@"),
        _compile_rule(
            "ipv6",
            r"(?<![\w:])((?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?![\w:])",
            _is_valid_ipv6,
        ),
    ],
    regex.compile("@"): [
        _compile_rule(
            "email", r"(?<!\w)(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})"
        )
    ],
    regex.compile(r"AKIA|[_-]"): [
        _compile_rule("secret", r"(?<![A-Za-z0-9])AKIA([A-Z0-9]{16})(?![A-Za-z0-9])"),
        _compile_rule(
            "secret",
            r"(?<![\w-])(?:gh[pousr]_|[sr]k_(?:live|test)_|sk-|xox[abprs]-)([A-Za-z0-9_-]{20,})",
        ),
    ],
    regex.compile("eyJ"): [
        _compile_rule(
            "secret", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ([\w-]{8,}+\.[\w-]{16,}+)"
        )
    ],
    regex.compile("Bearer "): [_compile_rule("secret", r"\bBearer ([\w.~+/-]{19,}\w)")],
    regex.compile("[0-9]"): [
        _compile_rule(
            "iban",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            lambda iban: iban_remainder(iban) == 1,
        ),
        _compile_rule(
            "card",
            r"\b([2-6][0-9]{12,18}|[2-6][0-9]{3}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{4,5}))\b",
            lambda digits: luhn_remainder(digits) == 0,
        ),
        _compile_rule(
            "national_id", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
        ),
        _compile_rule(
            "ipv4",
            r"(?<!\w|[0-9]\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.[0-9])",
            lambda address: all(int(octet) < 256 for octet in address.split(".")),
        ),
        _compile_rule(
            "phone",
            r"(?<!\w)((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
        ),
        _compile_rule(
            "phone",
            r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9](?:\)?[ .-]?[0-9]){6,12})(?!\w)",
        ),
        _compile_rule(
            "phone",
            r"(?<![\w-]|[0-9] )0([1-9][0-9]{1,3} [0-9]{3,4} [0-9]{3,4})(?![\w-]| [0-9])",
        ),
        _compile_rule(
            "street",
            r"\b[0-9]{1,5} (\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)??) (?:Avenue|Boulevard|Lane|Road|Street)\b",
        ),
        _compile_rule(
            "street",
            r"\b(\p{Lu}\p{Ll}{2,30}?)(?:allee|gasse|strasse|straße) [0-9]{1,4}[a-z]?\b",
        ),
    ],
}
_PRIVATE_KEY_PATTERN = regex.compile(
    r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=]{32,}+(?:\r?\n[A-Za-z0-9+/=]++(?=[\r\n]|\Z))*+)"
)
# Arabic has no letter case, so every Arabic word is a name candidate.
_CAPITALISED_WORD_PATTERN = regex.compile(
    r"(?<![\w@])[\p{Lu}\u0621-\u064A](?:['’]\p{Lu})?[\p{L}\p{M}]++(?:-\p{Lu}\p{L}++)?(?![\w@])"
)
# Chinese has neither letter case nor spaces, so match a common surname followed by one or two characters.
_HAN_SURNAME_PATTERN = "[王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹]"
_HAN_NAME_PATTERN = regex.compile(_HAN_SURNAME_PATTERN + r"\p{Han}{1,2}")
_TITLED_HAN_NAME_PATTERN = regex.compile(
    _HAN_NAME_PATTERN.pattern + "?(?=先生|女士|小姐|教授|老师|医生)"
)
# Function words don't distinguish people from places or things, so the context is extended by one more word.
_FUNCTION_WORD_PATTERN = r"(?:at|de|en|for|from|in|is|nach|of|on|the|to|was|à|в|из|на)"
_LEFT_CONTEXT_PATTERN = regex.compile(
    rf"(?r)(\w{{1,24}} {_FUNCTION_WORD_PATTERN}|\w{{1,24}}),? "
)
_RIGHT_CONTEXT_PATTERN = regex.compile(
    rf",? ((?:and|{_FUNCTION_WORD_PATTERN}) \w{{1,24}}|\w{{1,24}})"
)
# Name parts may be separated by initials and surname particles.
_NAME_SEPARATOR_PATTERN = regex.compile(
    r"(?: \p{Lu}\.){0,2}(?: (?:al|bin|da|de|del|den|der|di|du|la|le|van|von)){0,2} "
)
_TITLE_SEPARATOR_PATTERN = regex.compile(r"\.?" + _NAME_SEPARATOR_PATTERN.pattern)
# Gendered suffixes of Slavic and Greek surnames.
_GENDERED_SUFFIX_PATTERN = regex.compile(
    r"(?<=..)(?:(?:ов|ев|ёв|ин)а?|ский|ская|ος|ου|ης|ας|η|α)$"
)


def canonicalize_entity(kind: str, raw_value: str) -> str:
    """Return an entity's canonical form: strip separators from numbers, and lowercase other values except secrets."""
    if kind in NUMBER_KINDS:
        return "".join(filter(str.isalnum, raw_value))
    return raw_value if kind == "secret" else raw_value.lower()


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for trigger, rules in _RULES_BY_TRIGGER.items():
        position = 0
        while trigger_match := trigger.search(text, position):
            line_start = text.rfind("\n", 0, trigger_match.start()) + 1
            line_end = text.find("\n", trigger_match.end())
            position = len(text) if line_end < 0 else line_end
            for kind, pattern, is_valid in rules:
                for match in pattern.finditer(text, line_start, position):
                    if is_valid(value := canonicalize_entity(kind, match[1])):
                        yield Mention(*match.span(1), kind, value)


def _find_private_keys(text: str) -> Iterator[Mention]:
    for match in _PRIVATE_KEY_PATTERN.finditer(text):
        yield Mention(*match.span(1), "secret", match[1])


def _stem_name(lowered: str) -> str:
    return lowered if lowered.isascii() else _GENDERED_SUFFIX_PATTERN.sub("", lowered)


def _find_names_by_cue(text: str, words: "list[regex.Match]") -> dict[str, str]:
    """Return a value-to-kind mapping of the name parts cued by a title, an introduction or a common given name."""

    def get_next_name_parts(
        index: int, first_separator: regex.Pattern = _NAME_SEPARATOR_PATTERN
    ) -> list[str]:
        """Return the name parts after `index`. All-caps text hides where a name ends, so it yields at most one."""
        next_parts = []
        for prev_word, word in pairwise(
            words[index : index + (2 if words[index][0].isupper() else 4)]
        ):
            if not (
                _NAME_SEPARATOR_PATTERN if next_parts else first_separator
            ).fullmatch(text, prev_word.end(), word.start()):
                break
            next_parts.append(word[0])
            if word[0].isupper():
                break
        return [part.lower() for part in next_parts if part not in TITLES]

    name_kinds: dict[str, str] = {}
    for index, word in enumerate(words):
        lowered = word[0].lower()
        if word[0] in TITLES:
            parts = get_next_name_parts(index, _TITLE_SEPARATOR_PATTERN)
            given_kind = TITLES[word[0]]
        elif (
            text[max(word.start() - 16, 0) : word.start()]
            .lower()
            .endswith(INTRODUCTION_PHRASES)
        ):
            parts = get_next_name_parts(index)
            given_kind = name_kinds.setdefault(
                lowered, NAME_KINDS.get(lowered, "given_name")
            )
        elif (given_kind := NAME_KINDS.get(lowered)) and (
            rest := get_next_name_parts(index)
        ):
            parts = [lowered, *rest]
        else:
            continue
        for position, part in enumerate(parts, 1):
            name_kinds.setdefault(
                part,
                NAME_KINDS.get(
                    part, given_kind if position < len(parts) else "family_name"
                ),
            )
    titled_han_names = (
        {}
        if text.isascii()
        else dict.fromkeys(_TITLED_HAN_NAME_PATTERN.findall(text), "family_name")
    )
    return {
        _stem_name(part) if kind == "family_name" else part: kind
        for part, kind in name_kinds.items()
    } | titled_han_names


def _find_han_name_candidates(text: str) -> Iterator[tuple[int, str]]:
    for match in (
        () if text.isascii() else _HAN_NAME_PATTERN.finditer(text, overlapped=True)
    ):
        yield from (
            (match.start(), match[0][:length]) for length in range(len(match[0]), 1, -1)
        )


def _names(text: str, name_kinds: Mapping[str, str] | None) -> Iterator[Mention]:
    words = (
        list(_CAPITALISED_WORD_PATTERN.finditer(text))
        if name_kinds or name_kinds is None
        else []
    )
    name_kinds = _find_names_by_cue(text, words) if name_kinds is None else name_kinds
    for word in words if name_kinds else ():
        stem = _stem_name(lowered := word[0].lower())
        if kind := name_kinds.get(
            value := (
                lowered
                if lowered in name_kinds or name_kinds.get(stem) != "family_name"
                else stem
            )
        ):
            yield Mention(
                word.start(), word.end() - len(lowered) + len(value), kind, value
            )
    for start, name in _find_han_name_candidates(text) if name_kinds else ():
        if name in name_kinds:
            yield Mention(start, start + len(name), name_kinds[name], name)


def find_mentions(
    text: str | None, name_kinds: Mapping[str, str] | None = None
) -> list[Mention]:
    """Return all mentions in a text, sorted by position. On overlap, earlier rules take precedence and names rank last.

    `name_kinds` maps the value of each known name part to its kind. By default, it is inferred from cues in the text.
    """
    text = text or ""
    mentions, covered_mask = [], bytearray(len(text))
    for mention in (
        *_find_private_keys(text),
        *_find_pattern_mentions(text),
        *_names(text, name_kinds),
    ):
        if not any(covered_mask[mention.start : mention.end]):
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


class NameEvidence(NamedTuple):
    """Evidence extracted from a text before corpus-wide names are known. See `names.py` for `pairs` and `words`."""

    entities: list[tuple[str, str]]
    pairs: list[tuple[str, str, str | None, str | None]]
    words: list[tuple[str, int]]


def survey(text: str | None) -> NameEvidence:
    """Extract the kind and value of each pattern-matched entity and cued name, plus additional name candidates."""
    text = text or ""
    words = list(_CAPITALISED_WORD_PATTERN.finditer(text))
    cued_names = _find_names_by_cue(text, words)
    usage_levels = {}
    pairs = []
    prev_pair = None
    for index, word in enumerate(words):
        lowered, start = word[0].lower(), word.start()
        is_mid_sentence = (
            start > 1
            and text[start - 1] == " "
            and (text[start - 2].isalnum() or text[start - 2] == ",")
        )
        for value in {lowered, _stem_name(lowered)}:
            usage_levels[value] = max(usage_levels.get(value, 0), int(is_mid_sentence))
        if is_mid_sentence and _ends_capitalised_pair(text, words, index):
            first_word = words[index - 1]
            right_context = _RIGHT_CONTEXT_PATTERN.match(text, word.end())
            left_context = _LEFT_CONTEXT_PATTERN.match(
                text, max(first_word.start() - 32, 0), first_word.start()
            )
            pair = first_word[0].lower(), _stem_name(lowered)
            adjacent_surname = (
                prev_pair[0]
                if left_context
                and prev_pair
                and prev_pair[1] + 1 == left_context.start()
                else None
            )
            pairs.append(
                (
                    *pair,
                    left_context and f"<{left_context[1].lower()}",
                    adjacent_surname,
                )
            )
            pairs.append(
                (*pair, right_context and f">{right_context[1].lower()}", None)
            )
            usage_levels |= dict.fromkeys(pair, 2)
            prev_pair = pair[1], word.end()
    usage_levels |= {
        name: 1 for _, name in _find_han_name_candidates(text)
    } | dict.fromkeys(cued_names, 2)
    entities = {mention[2:] for mention in find_mentions(text, {})} | {
        (kind, value) for value, kind in cued_names.items()
    }
    return NameEvidence(
        sorted(entities), list(dict.fromkeys(pairs)), list(usage_levels.items())
    )


def _ends_capitalised_pair(text: str, words: "list[regex.Match]", index: int) -> bool:
    """Return whether a word ends a run of exactly two title-case words. Longer runs are usually titles, not names."""

    def is_adjacent_to_previous(i: int) -> bool:
        return 0 < i < len(words) and bool(
            _NAME_SEPARATOR_PATTERN.fullmatch(
                text, words[i - 1].end(), words[i].start()
            )
        )

    def is_name_candidate(i: int) -> bool:
        return (
            words[i][0][0].isupper()
            and words[i][0][-1].islower()
            and words[i][0] not in TITLES
        )

    if not (
        is_adjacent_to_previous(index)
        and is_name_candidate(index)
        and is_name_candidate(index - 1)
    ) or is_adjacent_to_previous(index + 1):
        return False
    # A sentence-initial word is capitalised anyway, so it doesn't count towards the run.
    return not is_adjacent_to_previous(index - 1) or not text[
        max(words[index - 2].start() - 2, 0) : words[index - 2].start()
    ].strip(" .!?\n")
