"""Synthetic labelled findings for training the secret scanner until reviewed data is available.

Every value is randomly generated to resemble a credential or a common false positive. None of
them is a real secret.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_SECRET_NAMES = (
    "password passwd pwd token secret api_key apiKey access_token DB_PASSWORD".split()
)
_NON_SECRET_NAMES = (
    "commit sha256 checksum etag request_id uuid version file url name md5".split()
)
_ASSIGNMENT_SEPARATORS = ("=", " = ", ": ", '="', ' = "', '": "', " = '")
_NEUTRAL_PATHS = ("", "", "web", "forum/thread", "src/app/main.py")
_HIGH_RISK_PATHS = (".env", "config/settings.yml", "deploy/credentials.ini")
_LOW_RISK_PATHS = (
    "docs/readme.md",
    "tests/fixtures/user.json",
    "package.lock",
    "build.log",
)


class _FindingGenerator(random.Random):
    def __init__(self, seed: int, words: Sequence[str]):
        super().__init__(seed)
        self.words = words

    def drawn(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def phrase(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self.choices(self.words, k=self.randint(min_words, max_words))
        )

    def service_key(self) -> str:
        """Return a key whose format identifies it as a secret regardless of context."""
        jwt = ".".join(f"eyJ{self.drawn(_ALPHANUMERIC, 20, 60)}" for _ in range(3))
        prefix = self.choice(["ghp_", "AIza", "sk_live_", "sk-"])
        pem_body = self.drawn(_BASE64, 64, 600)
        return self.choice(
            [
                "AKIA" + self.drawn(string.ascii_uppercase + string.digits, 16),
                "AKIA"
                + self.drawn(
                    string.ascii_uppercase + "234567"[: self.randint(0, 6)], 16
                ),
                prefix + self.drawn(_ALPHANUMERIC, 24, 48),
                f"xoxb-{self.drawn(string.digits, 12)}-{self.drawn(_ALPHANUMERIC, 24)}",
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
                jwt,
            ]
        )

    def opaque(self) -> str:
        """Return a random string that counts as a secret only when assigned to a sensitive name."""
        alphabet = self.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64])
        return self.drawn(alphabet, 12, 64)

    def password(self) -> str:
        suffix = self.drawn(string.digits, 1, 4) + self.drawn("!#$", 0, 1)
        word_password = self.phrase("", 1, 2).title() + suffix
        return self.choice([word_password, self.drawn(_ALPHANUMERIC + "!#$%*", 8, 20)])

    def placeholder(self) -> str:
        return self.choice(
            [
                f"your_{self.phrase('_', 1, 2)}_here",
                "${" + self.phrase("_", 1, 3).upper() + "}",
                self.phrase(self.choice("._-"), 2, 3),
                self.phrase("", 2, 3),
                self.choice("xX*0") * self.randint(6, 40),
                self.choice([string.digits * 3, string.ascii_lowercase])[
                    : self.randint(8, 26)
                ],
            ]
        )

    def look_alike(self) -> str:
        syllables = (
            self.drawn("bcdghlmnrstw", 1, 2) + self.choice("aeiou") for _ in range(9)
        )
        return self.choice(
            [
                str(uuid.UUID(int=self.getrandbits(128))),
                self.drawn(string.digits, 6, 24),
                self.phrase(" ", 3, 5).title().replace(" ", ""),
                self.phrase(self.choice(["", "_"]), 2, 4).upper(),
                self.phrase(self.choice("/-_"), 2, 5) + self.drawn(string.digits, 0, 4),
                "".join(syllables).upper()[: self.randint(16, 24)],
                self.phrase("", 1, 2),
            ]
        )

    def finding(self) -> dict:
        secret_lhs, non_secret_lhs, neutral_lhs = (
            self.choice(names) + self.choice(_ASSIGNMENT_SEPARATORS)
            for names in (_SECRET_NAMES, _NON_SECRET_NAMES, self.words)
        )
        url_prefix = f"postgres://{self.choice(self.words)}:"
        is_secret, generate_value, prefixes = self.choice(
            [
                (
                    True,
                    self.service_key,
                    ["", "", secret_lhs, neutral_lhs, non_secret_lhs],
                ),
                (
                    True,
                    self.opaque,
                    [
                        secret_lhs,
                        secret_lhs,
                        secret_lhs.upper(),
                        "Authorization: Bearer ",
                    ],
                ),
                (True, self.password, [secret_lhs, secret_lhs, url_prefix]),
                (
                    False,
                    self.opaque,
                    ["", non_secret_lhs, non_secret_lhs, neutral_lhs, "commit "],
                ),
                (
                    False,
                    self.placeholder,
                    [secret_lhs, secret_lhs, neutral_lhs, url_prefix],
                ),
                (False, self.look_alike, ["", "", non_secret_lhs, neutral_lhs]),
            ]
        )
        prefix = self.choice(prefixes)
        suffix = (
            "@"
            if prefix == url_prefix
            else prefix[-1] if prefix.endswith(("'", '"')) else " "
        )
        likely_paths = _HIGH_RISK_PATHS if is_secret else _LOW_RISK_PATHS
        return {
            "value": generate_value(),
            "before": f"{self.phrase(' ', 0, 4)} {prefix}",
            "after": suffix + self.phrase(" ", 0, 4),
            "path": self.choice(
                2 * _NEUTRAL_PATHS + _HIGH_RISK_PATHS + _LOW_RISK_PATHS + likely_paths
            ),
            "is_secret": is_secret,
        }


def generate_starter_findings(
    spark: SparkSession, dictionary: frozenset[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return `count` synthetic findings, about half of them secrets, for `fit_secret_model`."""
    generator = _FindingGenerator(seed, sorted(dictionary))
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding() for _ in range(count)])
    )
