"""Candidate detection and feature extraction for secret scanning."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc

# Capture group 1 is the candidate. Each pattern is valid in both Python's re and Arrow's RE2.
PATTERNS = {
    "private key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{15,})",
    "url password": r"://[^\s/:@]+:([^\s/@]{3,})@",
    "quoted value": r"""[=:]>?[ \t]*["']([^\s"']{6,})["']""",
    "named value": r"""(?i:password|passwd|pwd|secret|token|key)[ \t]*[=:][ \t]*([^\s"',;]{6,})""",
    "long token": r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}
CONTEXT_CHARS = 48

# Keywords that indicate a credential, a benign lookalike or a placeholder, respectively.
SECRET_WORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password"
    " private pwd secret token".split()
)
BENIGN_WORDS = frozenset(
    "checksum class color commit digest etag file fingerprint hash href id image integrity md name"
    " path public request revision sha src trace type url uuid version".split()
)
DUMMY_WORDS = frozenset(
    "change dummy example fake here insert none placeholder redacted replace sample test todo"
    " your".split()
)
# All keywords above, plus other words commonly used in identifiers.
DICTIONARY = (
    SECRET_WORDS
    | BENIGN_WORDS
    | DUMMY_WORDS
    | frozenset(
        "access account admin application assets backup base bucket build cache client config"
        " connection content controller data default deploy docs environment error event factory"
        " handler header host index input library local login main manager message model module"
        " output package page production project provider queue release report resource response"
        " server service session settings source static storage string system table update user"
        " utils value worker".split()
    )
)

# Credential prefixes of well-known services.
_ISSUER_PREFIX = re.compile(
    r"A[KS]IA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|[rs]k[-_]|xox[abp]-"
)
# Path categories: tests and documentation, configuration, and generated checksum files.
_PATH_KINDS = [
    re.compile(r"test|spec|fixture|example|sample|docs?/|readme|\.md$"),
    re.compile(
        r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem|tf|toml)$"
    ),
    re.compile(r"lock|\.sum$|checksum|\.min\.js$|\.svg$"),
]
_IDENTIFIER_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DICTIONARY_WORD = re.compile(
    "|".join(
        sorted(
            (word for word in DICTIONARY if len(word) > 2), key=lambda w: (-len(w), w)
        )
    )
)


def find_candidates(texts: Sequence[str]) -> list[dict[tuple[int, int], str]]:
    """For each text, map candidate secret spans to the name of the first matching pattern."""
    text_array = pa.array(texts, pa.large_string())
    candidates = [{} for _ in texts]
    for kind, pattern in PATTERNS.items():
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row_index], re.ASCII):
                if kind != "long token" or not _is_long_word(match[1]):
                    candidates[row_index].setdefault(match.span(1), kind)
    return candidates


def _is_long_word(token: str) -> bool:
    has_word_casing = token[1:].islower() or token.isupper()
    return token.isalpha() and has_word_casing and not _ISSUER_PREFIX.match(token)


def describe(value: str, before: str, after: str, path: str) -> list[float]:
    """Build the feature vector for a candidate from its ``value``, context and file path."""
    length = max(len(value), 1)
    char_classes = [_character_class(character) for character in value]
    class_counts = Counter(char_classes)
    transitions = Counter(pairwise(char_classes))
    words_before = [
        word.lower() for word in _IDENTIFIER_WORD.findall(before[-CONTEXT_CHARS:])
    ][-3:]
    words_after = [
        word.lower() for word in _IDENTIFIER_WORD.findall(after[:CONTEXT_CHARS])
    ][:3]
    features = [
        math.log2(length),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(class_counts[char_class] / length for char_class in "aA0."),
        bool(re.fullmatch("[0-9a-fA-F]+", value)),
        bool(_ISSUER_PREFIX.match(value)),
        *(
            (transitions[a, b] + transitions[b, a]) / length
            for a, b in ("aA", "a0", "A0")
        ),
        sum(count for (a, b), count in transitions.items() if a != b) / length,
        sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)) / length,
        sum(map(len, _DICTIONARY_WORD.findall(value.lower()))) / length,
        *(bool(pattern.search(path.lower())) for pattern in _PATH_KINDS),
        before.rstrip("\"' \t>").endswith(("=", ":")),
        *(
            not keywords.isdisjoint(words_before[-1:])
            for keywords in (SECRET_WORDS, BENIGN_WORDS)
        ),
        *(
            not keywords.isdisjoint(words_before)
            for keywords in (SECRET_WORDS, BENIGN_WORDS)
        ),
        not DUMMY_WORDS.isdisjoint(words_before + words_after),
    ]
    return [float(feature) for feature in features]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "."
