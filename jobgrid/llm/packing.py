"""Packing token sequences by powers of two.

Each document's tokens are cut into pieces whose lengths are the powers of
two that add up to its length, the longest allowed length as often as it
fits.  Every piece is a sequence of its own; batches take sequences of
equal length.  So no sequence crosses documents and none needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Closing punctuation that the vocabulary always splits from a preceding letter or digit.
_CLOSING = ".,;:!?"
_SEGMENT_CHARS = 1 << 20

#: How byte-level vocabularies write bytes: printable ones as they are, the others from character 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer:
    """Token IDs of whole texts, encoding each distinct word once.

    For vocabularies that drop white space and never merge across it, the
    IDs of a text are those of its words in order.  Words of Latin letters
    skip the steps that leave them as they are.  Words are kept up to
    ``kept_words``, then forgotten, so memory is bounded.
    """

    def __init__(self, tokenizer_file: str, kept_words: int = 600_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer, self.kept_words = Tokenizer.from_file(tokenizer_file), kept_words
        self.model = self.tokenizer.model
        self.ids: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> None:
        other = []
        for word in words:
            # Lower-casing these letters changes neither their number nor their composition.
            if word.isascii() and word.isalpha():
                written = word.lower()
            elif word.isalpha() and max(word) < "\u0250" and "\u0130" not in word:
                written = word.lower().encode().decode("latin-1").translate(_BYTE_NAMES)
            else:
                other.append(word)
                continue
            self.ids[word] = b"".join([p.id.to_bytes(4, "little") for p in self.model.tokenize(written)])
        encodings = self.tokenizer.encode_batch(other, add_special_tokens=False)
        self.ids.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(other, encodings))

    def _learn(self, words: set[str]) -> None:
        """Adds words; one that ends in punctuation after a letter or digit joins the IDs of its two parts."""
        cut = {}
        for word in words:
            core = word.rstrip(_CLOSING)
            if core and core != word and core[-1].isalnum():
                cut[word] = core, word[len(core) :]
        parts = {p for pair in cut.values() for p in pair} | (words - cut.keys())
        self._encode([p for p in parts if p not in self.ids])
        self.ids.update((word, self.ids[core] + self.ids[rest]) for word, (core, rest) in cut.items())

    def encode(self, text: str) -> bytes:
        """The text's IDs as little-endian unsigned 32-bit numbers."""
        parts, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _SEGMENT_CHARS)
            end = len(text) if end < 0 else end
            words = text[start:end].replace("\n", " ").split(" ")
            missing = {w for w in words if w not in self.ids}
            if len(self.ids) + len(missing) > self.kept_words:
                self.ids, missing = {"": b""}, set(words)
            self._learn(missing)
            parts.append(b"".join(map(self.ids.__getitem__, words)))
            start = end + 1
        return b"".join(parts)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(
    documents: DataFrame, tokenizer_file: str, longest: int = 4096, end_id: int = 2, with_ids: bool = True
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset.

    ``longest`` is a power of two.  ``end_id`` ends every document, so NULL
    and empty texts give one piece of one token.  Each input row is packed,
    repeated ones too; other columns are ignored.  ``ids`` is NULL without
    ``with_ids``, for a plan of the sequences without their content.  Write
    the result partitioned by ``length`` to get one bucket per length.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        + [("doc_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(tokenizer_file), np.uint32(end_id).tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = memoryview(tokenizer.encode(text.as_py() or "") + end), 0
                for length in piece_lengths(len(ids) // 4, longest):
                    piece = ids[4 * start : 4 * (start + length)]
                    kept = np.frombuffer(piece, "<i4") if with_ids else None
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids) // 4, kept))
                    start += length
                if len(rows) >= 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    pieces = documents.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The plan of all sequences of at most 4096 tokens, without their token IDs."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(folder, "word_bpe_49k.json"), with_ids=False).drop("ids")
