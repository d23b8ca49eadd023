"""Deobfuscate identifiers in text while tracking source character offsets.

Each transducer reads a text and yields edits, which are recorded as an alignment. A span of the
normalised text can then be mapped back through all alignments to its offsets in the source text.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

Edit = tuple[int, int, str]

# Map Cyrillic and Greek letters, and some punctuation, to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmvoptux")),
    "ı": "i",
    "−": "-",
    "。": ".",
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit) for row in _DIGIT_NAMES for digit, name in enumerate(row.split())
}
_NUMBER_WORDS = {
    **_DIGITS,
    "oh": "0",
    "plus": "+",
    "dot": ".",
    "point": ".",
    "dash": "-",
}

_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_NUMBER_PART = rf"(?:{'|'.join(_NUMBER_WORDS)}|[0-9]++)\b"
_NUMBER_PHRASE = re.compile(
    rf"\b{_NUMBER_PART}(?:[ ,.()-]{{1,3}}{_NUMBER_PART}){{2,}}+"
)
_WORD_WITH_GAPS = re.compile(r"([ ,]*)([^\W\d]+)([ ,]*)")

_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |_dot_| \. )"
_AT = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?|_at_| @ )"
_SEPARATOR = re.compile(
    rf"(?=[ _\[({{<][ ad.@\[({{<])(?:(?P<dot>{_DOT})|(?P<at>{_AT})| at )(?=\w)"
)
_OBFUSCATED_DOMAIN = re.compile(rf"(?!(?:the|a|this|that) )[a-z0-9.-]++{_DOT}\w")
_PLAIN_DOMAIN = re.compile(r"[a-z0-9-]++\.[a-z]")
_MAILBOX_END = re.compile(r"[a-z][._]?[0-9]+\Z|[a-z]_[a-z]+\Z")
_MAX_MAILBOX_LENGTH = 64


class Alignment:
    """Edited text with a mapping from its character offsets back to those of the input."""

    def __init__(self, text: str, edits: Iterable[Edit]):
        parts, input_pos, output_pos = [], 0, 0
        self._starts, self._edits = [0], [(0, 0, 0)]
        for start, end, replacement in edits:
            parts += text[input_pos:start], replacement
            self._starts.append(output_pos + start - input_pos)
            input_pos = end
            output_pos = self._starts[-1] + len(replacement)
            self._edits.append((output_pos, start, end))
        self.text = "".join([*parts, text[input_pos:]])

    def origin(self, offset: int) -> tuple[int, int]:
        """Return the input span that produced the character at ``offset``."""
        output_end, start, end = self._edits[bisect_right(self._starts, offset) - 1]
        if offset < output_end:
            return start, end
        return end + offset - output_end, end + offset - output_end + 1


@dataclass(frozen=True)
class NormalisedText:
    """Lowercased, deobfuscated text and its alignments to the source."""

    text: str
    alignments: list[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back to its offsets in the source text."""
        for alignment in reversed(self.alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end


def normalise(text: str) -> NormalisedText:
    """Lowercase the text, then normalise homoglyphs, number words and separators, in that order."""
    # The dotted capital I is the only character that becomes longer when lowercased.
    text = text.replace("İ", "I").lower()
    alignments = []
    for transducer in (plain_characters, spelled_numbers, spelled_separators):
        alignments.append(Alignment(text, transducer(text)))
        text = alignments[-1].text
    return NormalisedText(text, alignments)


def plain_characters(text: str) -> Iterator[Edit]:
    """Fold homoglyphs, wide or styled forms and digits to ASCII, and drop invisible characters."""
    replacements = {
        char: _fold_to_ascii(char) for char in set(_NON_LATIN_CHAR.findall(text))
    }
    if replacements:
        for match in _NON_LATIN_CHAR.finditer(text):
            if replacements[match[0]] is not None:
                yield *match.span(), replacements[match[0]]


def spelled_numbers(text: str) -> Iterator[Edit]:
    """Convert phrases such as ``plus one five five`` to digits and symbols.

    A phrase with only one distinct number word is treated as prose unless it starts with "plus".
    """
    for phrase in _NUMBER_PHRASE.finditer(text):
        words = list(_WORD_WITH_GAPS.finditer(text, *phrase.span()))
        if len({word[2] for word in words}) > 1 or phrase[0].startswith("plus"):
            for word in words:
                yield word.start(), word.start(2), ""
                yield *word.span(2), _NUMBER_WORDS[word[2]]
                yield word.end(2), word.end(), ""


def spelled_separators(text: str) -> Iterator[Edit]:
    """Replace obfuscated separators such as ``[at]`` and ``(dot)`` with ``@`` and ``.``.

    A bare "at" is common in prose, so it is only replaced before a domain with an obfuscated dot,
    or between a likely email local part and a plain domain.
    """
    for match in _SEPARATOR.finditer(text):
        start, end = match.span()
        preceding_text = text[max(start - _MAX_MAILBOX_LENGTH, 0) : start]
        if match["dot"]:
            yield start, end, "."
        elif match["at"] or _OBFUSCATED_DOMAIN.match(text, end):
            yield start, end, "@"
        elif _PLAIN_DOMAIN.match(text, end) and _MAILBOX_END.search(preceding_text):
            yield start, end, "@"


def _fold_to_ascii(character: str) -> str | None:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    folded = unicodedata.normalize("NFKC", character).lower()
    folded = {"Cf": "", "Pd": "-"}.get(category, _HOMOGLYPHS.get(folded, folded))
    return folded if folded.isascii() else None
