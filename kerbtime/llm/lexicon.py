"""Match the terms of a weighted lexicon in text that may be obfuscated."""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cached_property

import ahocorasick

# Cyrillic and Greek lowercase letters that look like Latin ones, or whose uppercase forms do.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ην",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak digits and symbols. Since "1" can mean "i" or "l", all three normalize to "i".
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1l!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_VARIANT_TO_LETTER = {
    variant: letter
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
    for letter, variants in table.items()
    for variant in variants
}
# Plain numbers, prices and trailing symbols are not treated as leetspeak.
_NON_LEET_PATTERN = re.compile(
    r"[\d@$!] (?: (?<=[\d$]) (?<![\w@$].) \d*+ (?![\w@$]) | (?<=[@$!]) [@$!]*+ (?!\w) )",
    re.VERBOSE,
)


class _SkeletonTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", unicodedata.normalize("NFKD", chr(code_point)).casefold()
        )
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code_point] = "".join(
            _VARIANT_TO_LETTER.get(c, c if c.isalnum() else " ") for c in base_chars
        )
        return self[code_point]


_SKELETON_TABLE = _SkeletonTable()


def normalize_words(text: str | None) -> list[str]:
    """Tokenize text, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
    return _NON_LEET_PATTERN.sub(" ", text or "").translate(_SKELETON_TABLE).split()


class TermMatcher:
    """Find all terms in a single pass over a text using an Aho-Corasick automaton.

    Terms and exceptions are words or phrases; a trailing ``*`` makes the last word a prefix match.
    A term match contained in an exception match is ignored.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()) -> None:
        self._entries = [*enumerate(terms), *((None, phrase) for phrase in exceptions)]

    def hits(self, words: list[str]) -> list[int]:
        """Return the term index of each match in the normalized words."""
        if not len(self._automaton):
            return []
        matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = [
            (end - length, term_index is not None, end, term_index)
            for end, (term_index, length) in matches
        ]
        term_indices, exception_end = [], -1
        for _, is_term, end, term_index in sorted(spans):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_indices.append(term_index)
        return term_indices

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_index, entry in self._entries:
            if normalized := normalize_term(entry):
                pattern = f" {normalized} ".replace("* ", "")
                automaton.add_word(pattern, (term_index, len(pattern)))
        automaton.make_automaton()
        return automaton


def normalize_term(term: str) -> str:
    """Return the normalized form used to match a term, or an empty string if it has no words."""
    words = " ".join(normalize_words(term))
    return f"{words}*" if words and term.endswith("*") else words
