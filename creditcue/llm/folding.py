"""Normalise common forms of text obfuscation: case, accents, homoglyphs and leetspeak."""

import re
import unicodedata

# Map Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁԛԝ" "ΗΜΝΥαβεζικνορτυχ" "ıłøđɡ",
    "abekmhopctyxsijdqw" "hmnyabezikvoptux" "ilodg",
)
# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = str.maketrans("0134578@$", "oieastbas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")


class TextNormaliser(dict):
    """Normalises text, caching the normalised form of each character."""

    def words(self, text: str) -> list[str]:
        """Return normalised words. ``1`` can mean ``i`` or ``l``, so all three map to ``i``."""
        return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.translate(self)).split()

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        casefolded = decomposed.translate(_HOMOGLYPHS).casefold().translate(_HOMOGLYPHS)
        self[code_point] = "".join(map(_normalise_character, casefolded)).replace(
            "l", "i"
        )
        return self[code_point]


class AccentPreservingNormaliser(TextNormaliser):
    """Normalises like :class:`TextNormaliser`, character for character, but preserves accents."""

    def words(self, text: str) -> list[str]:
        """Return normalised words, treating precomposed and combining accents as equivalent."""
        return super().words(unicodedata.normalize("NFC", text))

    def __missing__(self, code_point: int) -> str:
        normalised = super().__missing__(code_point)
        lowered = chr(code_point).lower()
        if (
            len(normalised) == len(lowered) == 1
            and normalised.isalpha()
            and has_accents(lowered)
        ):
            self[code_point] = lowered
        return self[code_point]


def has_accents(folded: str) -> bool:
    """Return whether text normalised by :class:`AccentPreservingNormaliser` contains accents."""
    return not unicodedata.is_normalized("NFD", folded)


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    return character if category[0] in "LMN" or character in "@$" else " "


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter and symbols before one, preserving standalone numbers."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_MAP)
    if text[start - 1 : start].isalpha():
        return run[0].rstrip("@$").translate(_LEETSPEAK_MAP)
    return run[0].strip("@$")
