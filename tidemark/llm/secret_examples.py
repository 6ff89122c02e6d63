"""Labelled examples from which the secret scan's forest learns.

Each rule writes short texts around one opaque string that is made up on the spot;
no value was ever valid.  Naming a credential does not make a value secret here:
versions, placeholders, settings and sample passwords stand behind such names too,
and the forest has to learn what tells them from keys.

Secret are: random keys of all usual forms behind a credential's name, also near
words such as "example"; keys right after "Bearer" or "token is"; short passwords with digits.
Harmless are, behind a credential's name: versions, dates and sizes, plain words,
placeholders, and passwords in a line marked as an example; and elsewhere: checksums,
commits and random hexadecimal digits without a name, numbers, addresses and long words.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

NAMES = ("token", "api_key", "API_KEY", "secret", "password", "passwd", "auth", "access_key", "AWS_SECRET_ACCESS_KEY", "private-key", "credential", "SECRET_KEY", "db_password", "auth_token")
GIVEN = ('{} = "{}"', "{}={}", "{}: {}", "{}: '{}'", "--{}={}", '"{}": "{}"', "{} = {}", "?{}={}&page=2")
MARKS = ("example", "sample", "dummy value", "placeholder", "for the docs", "test fixture", "mock")
PLACEHOLDERS = ("changeme{}", "your-token-{}", "xxxxxxxx{}", "example_key_{}", "test{}", "dummy-{}", "placeholder{}", "sample{}secret", "mock_password_{}", "insert-key-here-{}")
SETTINGS = ("required", "none", "disabled", "string", "basic", "optional", "rotated-daily", "see-the-manual", "unknown")
HASHES = ("commit", "sha256", "md5", "checksum", "digest", "uuid", "hash")
BEFORE_SECRET = "\0"  # marks where a secret value starts while a text is put together
HEX, ALNUM = "0123456789abcdef", string.ascii_letters + string.digits


class Examples:
    """Draws texts from the rules; equal seeds give equal texts."""

    def __init__(self, words: list[str], seed: int = 11):
        self.draw = random.Random(seed)
        self.words = sorted({w for w in words if 2 < len(w) < 13 and w.isalpha()}) or ["the", "and", "run"]

    def run(self, alphabet: str, least: int, most: int) -> str:
        return "".join(self.draw.choices(alphabet, k=self.draw.randint(least, most)))

    def prose(self, least: int = 0) -> str:
        return " ".join(self.draw.choices(self.words, k=self.draw.randint(least, 6)))

    def key(self) -> str:
        """A random key: hexadecimal, base64, with a prefix, or in three parts."""
        part = lambda n: self.run(ALNUM + "-_", n, n + 20)
        forms = (
            lambda: self.run(HEX, 32, 64),
            lambda: self.run(HEX, 40, 40),
            lambda: self.run(ALNUM, 16, 48),
            lambda: self.run(ALNUM + "+/", 22, 60) + "=" * self.draw.randint(0, 2),
            lambda: f"{self.run(string.ascii_lowercase, 2, 3)}_{self.run(ALNUM, 20, 40)}",
            lambda: f"eyJ{part(8)}.eyJ{part(8)}.{part(16)}",
        )
        return self.draw.choice(forms)()

    def password(self) -> str:
        """A short password: a word with digits, one with digits for letters, or random."""
        word, swaps = self.draw.choice(self.words).lower(), str.maketrans("aeio", "4310")
        forms = (
            lambda: word + self.run(string.digits, 1, 4),
            lambda: word.translate(swaps) + self.run(string.digits, 1, 2),
            lambda: self.run(string.ascii_lowercase, 1, 3) + self.run(string.ascii_lowercase + string.digits, 3, 8) + self.run(string.digits, 1, 2),
            lambda: "".join(self.run(string.ascii_lowercase, 1, 1) + self.run(string.digits, 1, 1) for _ in range(self.draw.randint(2, 5))),
        )
        return self.draw.choice(forms)()

    def setting(self) -> str:
        """A harmless value that a credential's name may be given."""
        number = lambda most: self.draw.randint(0, most)
        forms = (
            lambda: f"{self.draw.choice(['v', ''])}{number(20)}.{number(30)}.{number(99)}{self.draw.choice(['', '', '-rc1', '-beta2'])}",
            lambda: f"v{number(9)}.{number(20)}",
            lambda: f"20{number(9)}{number(9)}-0{number(9)}-1{number(9)}",
            lambda: f"{number(4096)}",
            lambda: self.draw.choice(SETTINGS),
            lambda: self.draw.choice(PLACEHOLDERS).format(number(999)),
        )
        return self.draw.choice(forms)()

    def unnamed(self) -> str:
        """An opaque string that no credential's name stands before."""
        number = lambda n: self.run(string.digits, n, n)
        forms = (
            lambda: f"{self.draw.choice(HASHES)}{self.draw.choice([' ', ': ', '='])}{self.run(HEX, 32, 64)}",
            lambda: self.run(HEX, 32, 64),
            lambda: number(16),
            lambda: f"{number(3)}.{number(3)}.{number(3)}.{number(3)}",
            lambda: f"{number(2)}@mail{number(1)}.{self.draw.choice(['example', *self.words])}.company.com",
            lambda: "".join(self.draw.choices(self.words, k=5)),
            lambda: "".join(self.draw.choices(self.words, k=5)).capitalize(),
            lambda: "-".join(self.draw.choices(self.words, k=5)),
            lambda: "/".join(self.draw.choices(self.words, k=5)) + ".html",
        )
        return self.draw.choice(forms)()

    def texts(self, each: int) -> Iterator[tuple[str, str, int]]:
        """``text, path, secret_at``, ``each`` times for every rule.

        The last is where the secret value starts, -1 where there is none.
        """
        given = lambda value: self.draw.choice(GIVEN).format(self.draw.choice(NAMES), value)
        near = lambda: self.draw.choice(["", "", f"mail7.example.com {self.prose()} ", f"{self.draw.choice(MARKS)} "])
        rules = (
            lambda: f"{near()}{given(BEFORE_SECRET + self.key())} {near()}",
            lambda: f"{self.draw.choice(['Authorization: Bearer', 'Bearer', 'token', 'the token is'])} {BEFORE_SECRET}{self.key()} ",
            lambda: f"{given(BEFORE_SECRET + self.password())} ",
            lambda: f"{given(self.setting())} ",
            lambda: f"{given(self.password())} {self.draw.choice(['# ', '// ', '('])}{self.draw.choice(MARKS)} ",
            lambda: f"{near()}{self.unnamed()} ",
            lambda: f"{self.draw.choice(['the token of ', 'a secret, ', 'password and '])}{self.prose(1)} {self.unnamed()} ",
        )
        for rule in rules:
            for _ in range(each):
                text, path = f"{self.prose()} {rule()}{self.prose()}", self.draw.choice(["", "web", "src/app.py", "books"])
                text = text.upper() if self.draw.random() < 0.1 else text
                yield text.replace(BEFORE_SECRET, ""), path, text.find(BEFORE_SECRET)
