"""Character folding to normalise obfuscated spellings used to evade word filters."""

from __future__ import annotations

import re
import unicodedata

import numpy as np

# Substitutes for each Latin letter: Cyrillic and Greek homoglyphs, small capitals and digits.
# The digit 1 can replace either i or l, so both letters fold to i.
_HOMOGLYPHS = {
    "a": "аАαΑᴀ4",
    "b": "вВьβΒʙ8",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ3",
    "g": "ɡɢ69",
    "h": "һнНΗʜ",
    "i": "lіІӏιΙıɪʟł1",
    "j": "јЈ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟᴏø0",
    "p": "рРρΡᴘ",
    "r": "гʀ",
    "s": "ѕЅꜱ5",
    "t": "тТτΤᴛ7",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУΥʏ",
    "z": "Ζᴢ2",
}
_HOMOGLYPH_TO_LATIN = {
    char: letter for letter, chars in _HOMOGLYPHS.items() for char in chars
}

_SYMBOL_AS_LETTER = re.compile(r"[@$]|!\w")
_INNER_EXCLAMATION = re.compile(r"!(?=\w)")
_DROPPED = 0
_SPACE = ord(" ")
_UNSEEN = 0xFFFFFFFF


def _fold_char(char: str) -> int:
    category = unicodedata.category(char)
    if category in ("Mn", "Me", "Cf"):
        return _DROPPED
    base, *rest = unicodedata.normalize("NFKD", char)
    if char not in _HOMOGLYPH_TO_LATIN and all(map(unicodedata.combining, rest)):
        char = base
    char = _HOMOGLYPH_TO_LATIN.get(char) or _HOMOGLYPH_TO_LATIN.get(
        char.lower(), char.lower()[0]
    )
    return ord(char) if char.isalnum() or category == "Mc" else _SPACE


class TextFolder:
    """Normalises text, caching each character's folded form in a lookup table."""

    def __init__(self) -> None:
        self._table = np.empty(0, "<u4")

    def fold(self, text: str) -> str:
        """Normalise `text` to lower-case words, separated and surrounded by single spaces.

        Accents and invisible characters are removed. Styled letters, homoglyphs and digits are
        mapped to the letters they resemble.
        """
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        if (n_missing := int(code_points.max()) + 1 - len(self._table)) > 0:
            self._table = np.append(self._table, np.full(n_missing, _UNSEEN, "<u4"))
        if (folded := self._table.take(code_points)).max() == _UNSEEN:
            uncached = np.unique(code_points[folded == _UNSEEN])
            self._table[uncached] = [
                _fold_char(chr(code_point)) for code_point in uncached
            ]
            folded = self._table.take(code_points)
        if not folded.all():
            folded = folded[folded != _DROPPED]
        is_letter = folded != _SPACE
        return " " + folded[1:][is_letter[1:] | is_letter[:-1]].tobytes().decode(
            "utf-32-le"
        )

    def readings(self, text: str) -> list[str]:
        """Return the folded text, plus a variant with @, $ and in-word ! as letters if any occur."""
        if not _SYMBOL_AS_LETTER.search(text):
            return [self.fold(text)]
        substituted = (
            _INNER_EXCLAMATION.sub("i", text).replace("@", "a").replace("$", "s")
        )
        return [self.fold(text), self.fold(substituted)]
