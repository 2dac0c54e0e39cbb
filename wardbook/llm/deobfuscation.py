"""Transducers that reverse common identifier obfuscations and track the offset changes.

Each transducer rewrites text from left to right and returns an ``OffsetAlignment`` that maps output
spans back to source spans. ``TRANSDUCER_CASCADE`` lists them in dependency order. For example,
``ｏne [dоt] two`` takes three of them to normalize to ``1.2``.
"""

from __future__ import annotations

import html
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

# Cyrillic and Greek homoglyphs, mapped to their Latin equivalents.
HOMOGLYPH_MAP = {
    "асԁеһіјӏорԛѕԝху": "acdehijlopqswxy",
    "АВСЕНІЈКМОРЅТХУ": "ABCEHIJKMOPSTXY",
    "αικορυν": "aikopuv",
    "ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ": "ABEHIKMNOPTXYZ",
}
# Period and hyphen look-alikes that Unicode compatibility normalization does not cover.
PUNCTUATION_MAP = {"。｡·∙•": ".....", "−": "-"}
# Letters commonly substituted for the digits they resemble.
LETTER_TO_DIGIT = {"O": "0", "o": "0", "I": "1", "l": "1"}
# Combining accents, the soft hyphen, and zero-width characters.
INVISIBLE_CHAR_PATTERN = (
    "[\u00ad\u0300-\u036f\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]"
)

# The digits 0 to 9 in English, German, Spanish and French, with accents stripped.
DIGIT_WORDS = """
    zero one two three four five six seven eight nine
    null eins zwei drei vier funf sechs sieben acht neun
    cero uno dos tres cuatro cinco seis siete ocho nueve
    zero un deux trois quatre cinq six sept huit neuf
""".split()
# Common words that count as digits only next to another spelled-out digit.
AMBIGUOUS_DIGIT_WORDS = {"oh": "0", "un": "1"}
REPEAT_WORDS = {"double": 2, "triple": 3}
# English words for 10 to 19 and the tens from 20, used when digits are read out in pairs.
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()

AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|point|punkt|punto"
# Top-level domains that mark a bare "at" as part of an email address rather than prose.
COMMON_TLDS = "com org net edu gov info io co eu us uk ca au de fr es ch nl".split()


class OffsetAlignment:
    """Tracks a transducer's length-changing edits. Offsets between edits shift by a constant."""

    def __init__(self) -> None:
        self._start, self._end, self._source_start, self._source_end = (
            array("q", [0]) for _ in range(4)
        )

    def record(self, source_start: int, source_end: int, length: int) -> None:
        start = self._end[-1] + source_start - self._source_end[-1]
        self._start.append(start)
        self._end.append(start + length)
        self._source_start.append(source_start)
        self._source_end.append(source_end)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest input span that produces the entire given output span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        edit_idx = bisect_right(self._start, offset) - 1
        if offset < self._end[edit_idx]:
            return self._source_start[edit_idx], self._source_end[edit_idx]
        source_offset = self._source_end[edit_idx] + offset - self._end[edit_idx]
        return source_offset, source_offset + 1


@dataclass(frozen=True)
class RegexRewriter:
    """Replaces matches of ``rules`` from left to right, applying the first rule that matches.

    ``cue`` is an RE2 prefilter: text that does not match it needs no rewrite and can be skipped.
    """

    cue: str
    rules: dict[str, str | Callable[[str], str]]

    @cached_property
    def _pattern(self) -> re.Pattern:
        return re.compile(
            "|".join(f"({rule})" for rule in self.rules), re.ASCII | re.IGNORECASE
        )

    def apply(self, text: str) -> tuple[str, OffsetAlignment]:
        alignment = OffsetAlignment()
        replacements = list(self.rules.values())

        def replace_match(match: re.Match) -> str:
            replacement = replacements[match.lastindex - 1]
            new_text = replacement(match[0]) if callable(replacement) else replacement
            if len(new_text) != len(match[0]):
                alignment.record(*match.span(), len(new_text))
            return new_text

        return self._pattern.sub(replace_match, text), alignment


def _normalize_char(char: str) -> str:
    if (digit := unicodedata.digit(char, None)) is not None:
        return str(digit)
    if unicodedata.category(char) == "Pd":
        return "-"
    decomposed = unicodedata.normalize("NFKD", char)
    return "".join(part for part in decomposed if not unicodedata.combining(part))


class HomoglyphNormalizer:
    """Maps confusable characters to ASCII: fullwidth, styled and accented forms, digits from
    other scripts, dashes and homoglyphs. Offsets are preserved."""

    @cached_property
    def _table(self) -> dict[int, str]:
        forms = ((code, _normalize_char(chr(code))) for code in range(0x20000))
        table = {
            code: form for code, form in forms if len(form) == 1 and form.isascii()
        }
        for confusables, ascii_chars in (HOMOGLYPH_MAP | PUNCTUATION_MAP).items():
            table.update(zip(map(ord, confusables), ascii_chars, strict=True))
        return table

    @cached_property
    def cue(self) -> str:
        return f"[{''.join(chr(code) for code in self._table if code > 0x7F)}]"

    def apply(self, text: str) -> tuple[str, OffsetAlignment]:
        return text.translate(self._table), OffsetAlignment()


_WORD_TO_DIGIT = {
    word: str(number % 10) for number, word in enumerate(DIGIT_WORDS)
} | AMBIGUOUS_DIGIT_WORDS
_DIGIT_WORD_PATTERN = "|".join(sorted(_WORD_TO_DIGIT, key=len, reverse=True))
_UNAMBIGUOUS_DIGIT_PATTERN = "|".join(
    word for word in _WORD_TO_DIGIT if word not in AMBIGUOUS_DIGIT_WORDS
)
_REPEAT_WORD_PATTERN = "|".join(REPEAT_WORDS)
_SPELLED_DIGITS_PATTERN = (
    f"(?:(?:{_REPEAT_WORD_PATTERN}) )?(?:{_DIGIT_WORD_PATTERN})++(?![a-z])"
)


def _words_to_digits(spelled: str) -> str:
    words = re.findall(
        f"(?:({_REPEAT_WORD_PATTERN}) )?({_DIGIT_WORD_PATTERN})", spelled.lower()
    )
    if all(word in AMBIGUOUS_DIGIT_WORDS for _, word in words):
        return spelled
    return "".join(
        _WORD_TO_DIGIT[word] * REPEAT_WORDS.get(repeat, 1) for repeat, word in words
    )


_WORD_TO_TWO_DIGITS = dict(
    zip(TEENS + TENS, map(str, [*range(10, 20), *range(20, 100, 10)]), strict=True)
)
_TWO_DIGIT_WORD_PATTERN = "|".join(_WORD_TO_TWO_DIGITS)
# Consume the space after a preceding digit so that the numbers merge, as in "1 ninety-2".
_TWO_DIGIT_START_PATTERN = r"(?:(?<=[0-9]) |\b)"


def _word_to_two_digits(spelled: str) -> str:
    return _WORD_TO_TWO_DIGITS[spelled.strip(" -").lower()]


_DIGIT_LETTER_PATTERN = f"(?-i:[{''.join(LETTER_TO_DIGIT)}])"
_LETTERS_TO_DIGITS = str.maketrans(LETTER_TO_DIGIT)


def _replace_lookalike_letters(number: str) -> str:
    return number.translate(_LETTERS_TO_DIGITS)


_SPACED_SYMBOL_PATTERN = "[0-9A-Za-z] [@.] [0-9A-Za-z]"


def _remove_spacing(spaced: str) -> str:
    return (
        spaced.replace(" ", "") if re.search(_SPACED_SYMBOL_PATTERN, spaced) else spaced
    )


def _build_bracketed_pattern(words: str) -> str:
    return rf" {{0,3}}[\[({{<] {{0,3}}(?:{words}) {{0,3}}[\])}}>] {{0,3}}"


_SPELLED_DOT_PATTERN = _build_bracketed_pattern(rf"{DOT_WORDS}|\.") + "|[ _-]dot[ _-]"
_SPELLED_DOMAIN_PATTERN = (
    rf"(?!(?:an?|the) )(?:[a-z0-9-]{{1,63}}\.){{0,4}}(?:[a-z0-9-]{{1,63}}(?:{_SPELLED_DOT_PATTERN})){{1,4}}"
    rf"(?:{'|'.join(COMMON_TLDS)})\b"
)

_HTML_ENTITY_PATTERN = "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|[a-z]{2,16});"
_ASCII_ESCAPE_PATTERN = r"(?:%|\\x|\\u00)[2-7][0-9a-f]"

ESCAPE_REWRITER = RegexRewriter(
    f"(?i){_HTML_ENTITY_PATTERN}|{_ASCII_ESCAPE_PATTERN}",
    {
        _HTML_ENTITY_PATTERN: html.unescape,
        _ASCII_ESCAPE_PATTERN: lambda escape: chr(int(escape[-2:], 16)),
    },
)
INVISIBLE_CHAR_REWRITER = RegexRewriter(
    INVISIBLE_CHAR_PATTERN, {f"{INVISIBLE_CHAR_PATTERN}+": ""}
)
SPACED_TEXT_REWRITER = RegexRewriter(
    _SPACED_SYMBOL_PATTERN,
    {"(?<![a-z0-9'@._+-])[a-z0-9](?: [a-z0-9@._+-](?![a-z0-9])){5,}+": _remove_spacing},
)
SPELLED_DIGIT_REWRITER = RegexRewriter(
    f"(?i)(?:^|[^a-z])(?:{_DIGIT_WORD_PATTERN})*(?:{_UNAMBIGUOUS_DIGIT_PATTERN})(?:{_DIGIT_WORD_PATTERN})*(?:$|[^a-z])",
    {
        f"(?<![a-z]){_SPELLED_DIGITS_PATTERN}(?:(?:, |[ -]){_SPELLED_DIGITS_PATTERN})*+": _words_to_digits
    },
)
TWO_DIGIT_WORD_REWRITER = RegexRewriter(
    rf"(?i)\b(?:{_TWO_DIGIT_WORD_PATTERN}|hundred)\b",
    {
        f"{_TWO_DIGIT_START_PATTERN}(?:{'|'.join(TENS)})[ -](?=[1-9])": lambda tens: _word_to_two_digits(
            tens
        )[
            0
        ],
        rf"{_TWO_DIGIT_START_PATTERN}(?:{_TWO_DIGIT_WORD_PATTERN})\b": _word_to_two_digits,
        rf"(?<=[0-9]) hundred (?:and )?(?=(?:{_TWO_DIGIT_WORD_PATTERN})\b)": "",
        "(?<=[0-9]) hundred and (?=[1-9])": "0",
        r"(?<=[0-9]) hundred\b": "00",
    },
)
DIGIT_LETTER_REWRITER = RegexRewriter(
    f"[0-9][.-]?{_DIGIT_LETTER_PATTERN}|{_DIGIT_LETTER_PATTERN}[0-9]|[0-9] {_DIGIT_LETTER_PATTERN}{{3}}",
    {
        rf"\b{_DIGIT_LETTER_PATTERN}*+[0-9](?:[0-9]|{_DIGIT_LETTER_PATTERN})*+\b": _replace_lookalike_letters,
        f"(?<=[0-9][.-]){_DIGIT_LETTER_PATTERN}{{1,4}}(?=[.-][0-9])": _replace_lookalike_letters,
        # Shorter space-delimited groups are real words, such as "I" and the Spanish "o".
        f"(?<=[0-9] ){_DIGIT_LETTER_PATTERN}{{3,4}}(?= [0-9])": _replace_lookalike_letters,
    },
)
SPELLED_SYMBOL_REWRITER = RegexRewriter(
    rf"(?i)[\[({{<] *(?:{AT_WORDS}|{DOT_WORDS}|[@.])|[ _-]dot[ _-]| [@.] "
    rf"|(?:{DOT_WORDS}|dash|hyphen|plus) ?[0-9]",
    {
        _build_bracketed_pattern(f"{AT_WORDS}|@") + "| @ ": "@",
        f"[ _-](?:{AT_WORDS})[ _-](?={_SPELLED_DOMAIN_PATTERN})": "@",
        _SPELLED_DOT_PATTERN + r"| \. ": ".",
        f"(?<=[0-9]) (?:{DOT_WORDS}) (?=[0-9])": ".",
        "(?<=[0-9]) (?:dash|hyphen) (?=[0-9])": "-",
        r"\bplus ?(?=[0-9])": "+",
    },
)

TRANSDUCER_CASCADE = (
    ESCAPE_REWRITER,
    INVISIBLE_CHAR_REWRITER,
    HomoglyphNormalizer(),
    SPACED_TEXT_REWRITER,
    SPELLED_DIGIT_REWRITER,
    TWO_DIGIT_WORD_REWRITER,
    DIGIT_LETTER_REWRITER,
    SPELLED_SYMBOL_REWRITER,
)
