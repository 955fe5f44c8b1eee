"""Normalization of obfuscated spellings (homoglyphs, leetspeak) used to evade word filters."""

import re
import unicodedata

# Characters substituted for each Latin letter: Cyrillic and Greek homoglyphs, and common leetspeak
# digits. "1" can stand for either "i" or "l", so all three normalize to the same letter.
_HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ηп",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ω",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, variants in _HOMOGLYPHS.items()
    for homoglyph in variants
}
# Symbols map to letters only when a word character follows, so "fool!!" still ends in "l".
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_IN_WORD_SYMBOL_PATTERN = re.compile(r"[@$!](?:(?<=\w!)|(?<=[@$])[@$]?)(?=\w)")


class TextNormalizer(dict):
    """Splits text into normalized words, caching the normalized form of each character."""

    def words(self, text: str) -> list[str]:
        """Return the normalized, lowercase words, with accents and invisible characters removed."""
        substituted = _IN_WORD_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_SYMBOL_TO_LETTER), text
        )
        return substituted.translate(self).split()

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point)).casefold()
        visible = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code_point] = "".join(
            _HOMOGLYPH_TO_LATIN.get(c, c) if c.isalnum() else " " for c in visible
        )
        return self[code_point]
