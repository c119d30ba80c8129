"""Synthetic training data for the secret tagger: credentials and hard negatives in filler text.

Real credentials cannot be collected for training, so every value is randomly generated.
"""

from __future__ import annotations

import re
import string
from random import Random
from typing import NamedTuple

_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "u": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "w": string.ascii_letters + string.digits + "-_",
    "b": string.ascii_letters + string.digits + "+/",
}
# Template syntax: <a20-32> is 20 to 32 characters from alphabet a, <> is a word, and «» delimit the secret.
# <C2-4> is a PascalCase identifier of 2 to 4 words.
_PLACEHOLDER = re.compile(r"<(?:(\w)(\d+)(?:-(\d+))?)?>")
_SECRET_VALUE_TEMPLATES = (
    "<a10-48>",
    "<h16-64>",
    "<w20-44>",
    "<b24-60>",
    "<u16-32>",
    "<><d2-4><a2-5>",
)
_SECRET_NAMES = """password passwd pwd passphrase db_password secret client_secret secret_key
    api_key apiKey access_key private_key token auth_token access_token credentials""".split()
_NON_SECRET_NAMES = """name host user id version path title checksum sha256 commit digest etag request_id
    build color size encoding timeout author file""".split()
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
)
_SECRET_TEMPLATES = (
    "«ghp_<a36>»",
    "«glpat-<w20>»",
    "«xoxb-<d12>-<d12>-<a24>»",
    "«sk_live_<a24>»",
    "«AIza<w35>»",
    "«AKIA<u16>»",
    "«eyJh<w16-32>.eyJz<w30-90>.<w43>»",
    "Authorization: Bearer «<w24-64>»",
    "Authorization: Basic «<a20-40>»",
    "postgres://<>:«<a10-24>»@<>.example/<>",
    "https://<>:«<a10-32>»@<>.example",
    "the password is «<a10-20>»",
    "--password «<a10-20>»",
    "curl -u <>:«<a10-32>» https://<>.example",
    "CREATE USER <> IDENTIFIED BY '«<a10-24>»';",
    '<>.login("<>", "«<a10-32>»")',
    "-----BEGIN PRIVATE KEY-----\n«<b64>\n<b64>\n<b64>\n<b20-60>»\n-----END PRIVATE KEY-----",
    "-----BEGIN RSA PRIVATE KEY-----\n«<b64>\n<b64>\n<b20-60>»==\n-----END RSA PRIVATE KEY-----",
)
_NON_SECRET_TEMPLATES = (
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "commit <h40>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "+<d1> (<d3>) <d3>-<d4>",
    "<d13-19>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>",
    "<>.<d2>@<><d1>.example.com",
    "https://<>.example/<>/<>-<>?page=<d1-3>",
    "/usr/<>/<>_<>/<><d1>.txt",
    "Version <d1>.<d1>",
    "get<>By<>And<>()",
    "the password is <> <>",
    "a secret <> and the key <>",
    "-----BEGIN CERTIFICATE-----\n<b64>\n<b64>\n<b20-60>\n-----END CERTIFICATE-----",
)
_CODE_TEMPLATES = (
    "raise <C2-4>",
    "except (<C2-4>, <C2-3>):",
    "class <C2-4>(<C1-3>):",
    "['<C1-4>', '<C2-5>', '<>_<C1-3>']",
    '<>.<>("<>", "<C1-4>")',
    '["<C1-3>", "<C1-3><d1-2>", "<>_<><d1-2>"]',
    "<>(<>, '<>_<>_<>')",
    ":<>:`<C2-4>`",
)
_CODE_VALUE_TEMPLATES = ("<C2-4>", "<><C2-4>(<>)", "self.<>_<>()", "<>_<>_<>")
_DUMMY_VALUES = "None null true false ${<>} os.environ YOUR_KEY_HERE xxxxxxxx".split()
_SEPARATORS = [" "] * 14 + [
    ", ",
    ", ",
    ". ",
    ".\n",
    ": ",
    " | ",
    "! ",
    "? ",
    " (",
    ") ",
    ' "',
    '" ',
]


class LabelledExample(NamedTuple):
    """A text and the spans of its secrets, as code point offsets (end exclusive)."""

    text: str
    spans: list[tuple[int, int]]


def generate_examples(count: int, seed: int = 0) -> list[LabelledExample]:
    """Generate ``count`` short labelled texts, about half of which contain a secret."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> LabelledExample:
    snippet = _PLACEHOLDER.sub(
        lambda match: _random_string(rng, *match.groups()), _choose_template(rng)
    )
    prefix, suffix = (_random_filler_text(rng) + rng.choice(" \n") for _ in range(2))
    marked_text = prefix + snippet + rng.choice(" \n") + suffix
    spans = (
        [(marked_text.index("«"), marked_text.index("»") - 1)]
        if "«" in marked_text
        else []
    )
    return LabelledExample(re.sub("[«»]", "", marked_text), spans)


def _choose_template(rng: Random) -> str:
    def build_assignment(names: list[str], value: str) -> str:
        name = rng.choice(names)
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice([name, name.upper()]), value
        )

    template_weights = {
        rng.choice(_SECRET_TEMPLATES): 10,
        build_assignment(_SECRET_NAMES, f"«{rng.choice(_SECRET_VALUE_TEMPLATES)}»"): 5,
        rng.choice(_NON_SECRET_TEMPLATES): 5,
        build_assignment(
            _NON_SECRET_NAMES,
            rng.choice([*_SECRET_VALUE_TEMPLATES, "<>", "<>", "<d1-6>"]),
        ): 3,
        build_assignment(_SECRET_NAMES, rng.choice(_DUMMY_VALUES)): 1,
        build_assignment(_SECRET_NAMES, rng.choice(_CODE_VALUE_TEMPLATES)): 1,
        rng.choice(_CODE_TEMPLATES): 3,
    }
    return rng.choices(list(template_weights), list(template_weights.values()))[0]


def _random_string(
    rng: Random, alphabet: str | None, min_length: str | None, max_length: str | None
) -> str:
    if alphabet is None:
        return _random_word(rng)
    length = rng.randint(int(min_length), int(max_length or min_length))
    if alphabet == "C":
        return "".join(_random_word(rng).title() for _ in range(length))
    return "".join(rng.choices(_ALPHABETS[alphabet], k=length))


def _random_word(rng: Random) -> str:
    letters = string.ascii_lowercase + rng.choice(["", "", "éèäüñó"])
    word = "".join(rng.choices(letters, k=1 + int(rng.expovariate(1 / 6))))
    return rng.choices([word, word.title(), word.upper()], [8, 2, 1])[0]


def _random_filler_text(rng: Random) -> str:
    return "".join(
        _random_word(rng) + rng.choice(_SEPARATORS) for _ in range(rng.randint(0, 7))
    )
