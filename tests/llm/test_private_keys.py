"""Private keys are found and masked whole, in whatever form they stand in a text."""

from __future__ import annotations

import random
import string

import pytest

from statemint.llm import secrets

# A made-up key: random characters in lines of 64, a short last one and a checksum.
_RNG = random.Random(8)
LINES = ["".join(_RNG.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(24)] + ["Zq3xT9==", "=k7Qd"]

FORMS = {
    "plain": lambda b, lines, e: "\n".join([b, *lines, e]),
    "windows": lambda b, lines, e: "\r\n".join([b, *lines, e]),
    "json": lambda b, lines, e: '{"key": "' + "\\n".join([b, *lines, e]) + '"}',
    "joined": lambda b, lines, e: " +\n".join(f'  "{x}\\n"' for x in [b, *lines, e]),
    "list": lambda b, lines, e: ",\n".join(f"    '{x}'" for x in [b, *lines, e]),
    "quoted mail": lambda b, lines, e: "\n".join(f"> > {x}" for x in [b, *lines, e]),
    "indented": lambda b, lines, e: "\n".join(f"\t    {x}" for x in [b, *lines, e]),
    "with header": lambda b, lines, e: "\n".join([b, "Version: GnuPG v2", "Comment: made up", "", *lines, e]),
}


@pytest.mark.parametrize("kind", ["RSA PRIVATE KEY", "PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
@pytest.mark.parametrize("form", FORMS)
def test_every_line_of_a_key_is_masked(spark, form, kind):
    key = FORMS[form](f"-----BEGIN {kind}-----", LINES, f"-----END {kind}-----")
    text = f"Made-up example, not a key in use:\n{key}\nregards"
    masked = secrets.mask_secrets(spark.createDataFrame([(text,)], "text string")).first().text
    assert not [x for x in LINES if x in masked]
    assert masked.startswith("Made-up example, not a key in use:\n") and masked.endswith("\nregards")
    assert "PRIVATE KEY" in masked


def test_spans_of_a_key_touch_no_pattern():
    # The second made-up line holds a run that looks like hexadecimal text.
    lines = [LINES[0], LINES[1][:20] + "0123456789abcdef0123" + LINES[1][40:], *LINES[2:]]
    text = FORMS["plain"]("-----BEGIN PRIVATE KEY-----", lines, "-----END PRIVATE KEY-----")
    spans = secrets.find_spans(text)
    assert all(a.end <= b.start for a, b in zip(spans, spans[1:], strict=False))
    assert "".join(text[s.start : s.end] for s in spans) == "".join(lines)


def test_placeholders_and_open_blocks_are_no_keys():
    for text in (
        "-----BEGIN PRIVATE KEY-----\n<the contents of your private key file>\n-----END PRIVATE KEY-----",
        "-----BEGIN PRIVATE KEY-----\n" + "yourprivatekeyhere" * 3 + "\n-----END PRIVATE KEY-----",
        "-----BEGIN PRIVATE KEY-----\n" * 20_000,
    ):
        assert secrets.find_spans(text) == []


def test_names_that_a_text_repeats_are_no_secrets():
    name = "qxzvkPrmtWgblDfhnJcTokenBridge"  # made up, and no word in any language
    text = f"token {name} " + "".join(f"x{i} {name}Factory{name[:9]} " for i in range(200))
    assert secrets.identifiers("first_name last_name first_name last_name first_name") == b"last_name first_name"
    assert secrets.identifiers(text).find(b"qxzvk") < 0
