"""All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from jobgrid.llm.secrets import SecretScanner, find_secrets

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXTS = [
    None,
    "",
    "the password = 'short' and PassWord:longenough1",
    "secret: token: abcdefghijk",
    'é api_key="Zx81_kk-3/f=" AKIAABCDEFGHIJKL AKIASHORT',
    "d41d8cd98f00b204e9800998ecf8427e and d41d8cd98f00b204e9800998ecf842",
    "key Qz7Xv9Kp2Wm4Rt8Yb3Nc6Jd1Hg5Fs0L in the text",
    "id 123e4567-e89b-12d3-a456-426614174000 is public",
    "internationalization_of_documentation_standards",
    "\u017fecret=longenough12 to\u212aen=longenough12 TOKEN=longenough12",
    "word " * 30_000 + "token=" + "ab12" * 20_000,
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def plain(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_forms_equal_plain_search(documents, rank_file):
    found = {r["doc_id"]: r for r in find_secrets(documents([(i, t, None) for i, t in enumerate(TEXTS)]), rank_file).collect()}
    for i, text in enumerate(TEXTS):
        spans = plain(text)
        written = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(found[i]["spans"].split(","))
        assert [found[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [
            sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")
        ]


def test_random_strings_take_many_tokens(rank_file):
    scanner = SecretScanner.from_file(rank_file)
    assert [len(scanner.random(t or "")) for t in TEXTS[6:9]] == [1, 0, 0]
