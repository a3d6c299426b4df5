"""Synthetic labelled findings for training an initial random forest until reviewed data exists.

All values are randomly generated. None is, or ever was, a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditcue.llm.secret_features import (
    DICTIONARY,
    DUMMY_WORDS,
    BENIGN_WORDS,
    SECRET_WORDS,
)
from creditcue.llm.secret_scan import FINDING_SCHEMA
from creditcue.sources.tables import create_report_df

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
# Publicly known service token formats: (prefix, alphabet, length after the prefix).
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _BASE62 + "-_", 35),
    ("eyJ", _BASE62 + "-_.", 140),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 50),
)
_PATHS = (
    "",
    "",
    "",
    "src/app/main.py",
    "lib/client.js",
    "notes/todo.txt",
    "config/app.yaml",
)
_SECRET_PATHS = (".env", "deploy/prod.tf", "app/settings.py")
_BENIGN_PATHS = ("tests/test_auth.py", "docs/README.md", "package-lock.json")
_SECRET = sorted(SECRET_WORDS)
_HARMLESS = sorted(BENIGN_WORDS)
_DUMMY = sorted(DUMMY_WORDS)
_NEUTRAL_WORDS = sorted(DICTIONARY - SECRET_WORDS - BENIGN_WORDS - DUMMY_WORDS)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings, split evenly between secrets and common false positives."""
    generator = _FindingGenerator(seed)
    factories = (generator.false_alarm, generator.secret)
    return create_report_df(
        spark, [(*factories[i % 2](), i % 2) for i in range(count)], FINDING_SCHEMA
    )


class _FindingGenerator(random.Random):
    """Generates random findings as (value, preceding text, following text, file path) tuples."""

    def secret(self) -> tuple[str, str, str, str]:
        secret_context = self._assignment(_SECRET)
        value, contexts = self.choice(
            [
                (self._random_key(), [secret_context]),
                (self._random_key(), [secret_context]),
                (
                    self._random_key(),
                    [secret_context, ("Authorization: Bearer ", "\n")],
                ),
                (self._password(), [secret_context]),
                (self._password(), [self._in_url()]),
                (
                    self._issued_key(),
                    [secret_context, self._assignment(_HARMLESS), self._prose()],
                ),
                (
                    self._string(_BASE64, 64, 1700),
                    [("-----BEGIN PRIVATE KEY-----\n", "-----END")],
                ),
            ]
        )
        paths = _PATHS * 2 + _SECRET_PATHS * 2 + _BENIGN_PATHS
        return value, *self.choice(contexts), self.choice(paths)

    def false_alarm(self) -> tuple[str, str, str, str]:
        secret_context = self._assignment(_SECRET)
        benign_context = self._assignment(_HARMLESS)
        non_secret_contexts = [
            benign_context,
            self._assignment(_NEUTRAL_WORDS),
            self._prose(),
        ]
        plain_alphabet = self.choice([string.ascii_lowercase + "-/", string.digits])
        value, contexts = self.choice(
            [
                (self._random_key(), [benign_context]),
                (
                    self._string(_HEX, 32, 64),
                    [(f"{self.choice(_HARMLESS)} ", " "), *non_secret_contexts],
                ),
                (str(uuid.UUID(int=self.getrandbits(128))), non_secret_contexts),
                (
                    self._identifier(),
                    [secret_context, secret_context, *non_secret_contexts],
                ),
                (self._placeholder(), [secret_context]),
                (self._placeholder(), [secret_context, self._in_url()]),
                (self._string(plain_alphabet, 6, 40), non_secret_contexts),
                (self._string(_BASE64, 100, 3000), [("data:image/png;base64,", '">')]),
            ]
        )
        paths = _PATHS * 2 + _BENIGN_PATHS * 2 + _SECRET_PATHS
        return value, *self.choice(contexts), self.choice(paths)

    def _string(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _random_key(self) -> str:
        return self._string(
            self.choice([_HEX, _HEX, _HEX.upper(), _BASE62, _BASE64]), 16, 64
        )

    def _issued_key(self) -> str:
        prefix, alphabet, length = self.choice(_TOKEN_FORMATS)
        return prefix + self._string(alphabet, length, length)

    def _password(self) -> str:
        word = self._string(string.ascii_lowercase, 5, 9) + self._string(
            string.digits + "!", 1, 4
        )
        return self.choice([self._string(_BASE62 + "!#%&*", 8, 20), word, word.title()])

    def _name(self, words: list[str]) -> str:
        snake_case = "_".join(words)
        return self.choice(
            [snake_case, snake_case.upper(), "".join(map(str.title, words))]
        )

    def _identifier(self) -> str:
        words = self.sample(_NEUTRAL_WORDS, self.randint(1, 5))
        base_name = self.choice([self._name(words), self.choice("-/").join(words)])
        return base_name + self.choice(["", "", "2", "_v1"])

    def _placeholder(self) -> str:
        name = self._name(
            [self.choice(_DUMMY + _NEUTRAL_WORDS[:20]), self.choice(_SECRET)]
        )
        filler = self.choice(
            ["x" * 40, "0" * 40, "*" * 40, "1234567890" * 4, string.ascii_lowercase]
        )
        variants = [name, f"<{name}>", f"${{{name}}}", f"{name}_HERE", f"config.{name}"]
        words = [f"[{self.choice(_DUMMY).upper()}]", self.choice(_SECRET)]
        return self.choice([*variants, *words, filler[: self.randint(6, 40)]])

    def _in_url(self) -> tuple[str, str]:
        return f"postgres://{self.choice(_NEUTRAL_WORDS)}:", "@db.invalid/main"

    def _assignment(self, suffixes: list[str]) -> tuple[str, str]:
        name = self._name(
            [*self.sample(_NEUTRAL_WORDS, self.randint(0, 2)), self.choice(suffixes)]
        )
        separator = self.choice([" = ", "=", ": "])
        quote = self.choice(['"', "'", ""])
        before, after = self.choice([self._prose(), ("\n", "\n")])
        return f"{before}{name}{separator}{quote}", quote + after

    def _prose(self) -> tuple[str, str]:
        words = [self._string(string.ascii_lowercase, 2, 9) for _ in range(8)]
        return " ".join(words[:4]) + " ", " " + " ".join(words[4:])
