"""Secrets in texts: known forms, and random strings that a tokenizer cannot compress.

A byte-pair vocabulary learned from ordinary text spells words with few
tokens and random strings with many.  A long string with few characters
per token is therefore likely a key or password, once digests and
identifiers, which are random by design but not secret, are set aside.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: How the rank files split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Known forms of secrets: kind, pattern, the group whose length counts, its least length.
KNOWN_FORMS = (
    (
        "assign",
        re.compile(
            r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)

#: Random by design but public: digests in hex (MD5, SHA-1, SHA-2) and UUIDs.
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.I)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)

_LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_HEX_RUN = re.compile(r"[0-9a-f]{32,}")

_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"


@dataclass(frozen=True)
class SecretScanner:
    """Finds secret spans ``(start, kind, end)`` in code points, end exclusive."""

    encoding: object
    max_chars_per_token: float = 2.0

    @classmethod
    def from_file(cls, rank_file: str, max_chars_per_token: float = 2.0) -> SecretScanner:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return cls(encoding, max_chars_per_token)

    def known(self, text: str) -> list[tuple[int, str, int]]:
        """Spans of the known forms, by start, then in the order of the forms."""
        found = []
        for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
            # A run of 32 or more hex digits is found directly; short runs are in every word.
            matches = _HEX_RUN.finditer(text) if kind == "hex" else pattern.finditer(text)
            found += [(m.start(), order, kind, m.end()) for m in matches if m.end(group) - m.start(group) >= least]
        return [(start, kind, end) for start, _, kind, end in sorted(found)]

    def random(self, text: str) -> list[tuple[int, str, int]]:
        """Long strings of mixed characters that take many tokens."""
        found = []
        for m in _LONG_STRING.finditer(text):
            word = m.group()
            kinds = any(c.isdigit() for c in word) + any(c.islower() for c in word) + any(c.isupper() for c in word)
            if kinds < 2 or _DIGEST.fullmatch(word.strip("=-_/")) or _UUID.fullmatch(word.strip("=-_/")):
                continue
            # In parts, since merging takes longer than in proportion to a part's length.
            tokens = sum(len(self.encoding.encode_ordinary(word[i : i + 1000])) for i in range(0, len(word), 1000))
            if len(word) <= self.max_chars_per_token * tokens:
                found.append((m.start(), "random", m.end()))
        return found

    def scan(self, text: str) -> tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]:
        """Known spans, and random strings that no known span touches."""
        known = self.known(text)
        extra = [r for r in self.random(text) if not any(k[0] < r[2] and r[0] < k[2] for k in known)]
        return known, extra


def _written(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, rank_file: str, max_chars_per_token: float = 2.0) -> DataFrame:
    """Secrets of each text: counts by kind, a digest of the known spans, and all spans.

    ``spans`` lists ``kind:start:end`` by start, comma-joined, in code
    points with the end exclusive.  NULL and empty texts have none.  One row
    per input row, repeated ones too; columns other than ``doc_id`` and
    ``text`` are ignored.  Each executor reads ``rank_file`` once.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner.from_file(rank_file, max_chars_per_token)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                known, extra = scanner.scan(text.as_py() or "")
                kinds = [kind for _, kind, _ in known]
                rows.append(
                    {
                        "doc_id": doc_id,
                        "n_assign": kinds.count("assign"),
                        "n_access": kinds.count("access"),
                        "n_hex": kinds.count("hex"),
                        "n_random": len(extra),
                        "base_sha256": hashlib.sha256(_written(known).encode()).hexdigest(),
                        "spans": _written(sorted(known + extra, key=lambda s: s[0])),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return documents.select("doc_id", "text").mapInArrow(scan, _SCHEMA)


_ARROW = pa.schema(
    [("doc_id", pa.int64())]
    + [(n, pa.int64()) for n in ("n_assign", "n_access", "n_hex", "n_random")]
    + [("base_sha256", pa.string()), ("spans", pa.string())]
)


def document_secrets(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Passwords, access keys, long hex strings and random strings in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_secrets(documents, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
