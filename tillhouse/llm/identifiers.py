"""Extract rule-matched and candidate identifiers from a single text."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

# Identifier kinds detected by rules. The order breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone")

# The first two scan each character run once; naive patterns would retry from every offset in it.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PREFILTER = re.compile(r"[0-9@\[(]")
_MIN_CANDIDATE_LENGTH = 6
_CANDIDATE = re.compile(
    r"""(?<![\w.@+-])
        (?: [\w.+-]++ \s?[\[(]at[\])]\s? [\w-]++ (?: (?: \. | \s?[\[(]dot[\])]\s? ) [\w-]++ )++
          | [+(]?[0-9] (?: [\x20()./-]{0,2}+ [0-9] ){6,}+ (?![\w@])
          | (?=[\w.+-]*?[0-9@]) [\w@]++ (?: [.+-] [\w@]++ )*+
        )""",
    re.VERBOSE,
)
# Placeholders for the identifier in a context pattern. The first one that matches is used.
_SLOTS = {
    "<address>": re.compile(r".(?:@|[\[(]at[\])])"),
    "<code>": re.compile(r"[^\W\d_]"),
    "<number>": re.compile(""),
}
_TOKEN = re.compile(r"\w+|\S")
_DIGITS = re.compile(r"[0-9]+")
_CONTEXT_CHARS = 60
# Context window sizes, as (tokens before the identifier, tokens after it).
_CONTEXTS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


def find_mentions(text: str) -> list[tuple[str | None, int, int]]:
    """Return (kind, start, end) for rule matches, followed by other candidates with kind None."""
    if not _PREFILTER.search(text):
        return []
    rule_matches = sorted(_find_rule_matches(text), key=lambda mention: mention[1])
    starts = [start for _, start, _ in rule_matches]
    max_ends = list(accumulate((end for _, _, end in rule_matches), max, initial=0))
    candidates = (match.span() for match in _CANDIDATE.finditer(text))
    return rule_matches + [
        (None, start, end)
        for start, end in candidates
        if end - start >= _MIN_CANDIDATE_LENGTH
        and max_ends[bisect_left(starts, end)] <= start
    ]


def patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical context patterns for a mention, such as `call me at <number>`."""

    def tokenize(context: str) -> list[str]:
        return _TOKEN.findall(_DIGITS.sub("0", context.lower()))

    slot = next(
        slot for slot, regex in _SLOTS.items() if regex.search(text, start, end)
    )
    before = tokenize(text[max(start - _CONTEXT_CHARS, 0) : start])
    after = tokenize(text[end : end + _CONTEXT_CHARS])
    return [
        " ".join([*before[len(before) - n_before :], slot, *after[:n_after]])
        for n_before, n_after in _CONTEXTS
        if n_before <= len(before) and n_after <= len(after)
    ]


def _find_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    for kind, regex, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, lambda value: 9 <= len(_digits(value)) <= 15),
    ):
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    """Return whether `value` has 12 to 19 digits and a valid Luhn checksum."""
    digits = _digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]
