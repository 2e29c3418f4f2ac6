from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from jobgrid.llm.packing import WordTokenizer, pack_documents

TEXTS = [
    None,
    "",
    "Hello, World!! don't we'll X's",
    "  two  spaces\n\nand\ttabs here   end. ",
    "İstanbul ΣΑΣ J̌ é ́x 한국어 漢字 １２ 3.14 a_b-c...",
    "a<|endoftext|>b <|startoftext|> x1f\x1fy",
    "".join(chr(c) + ("" if c % 7 else " ") for c in range(0x20, 0x2FF)) + " STRAßE Ça Ŀa ŉ ǅ",
    "word," * 3000 + " tail: " + "long " * 9000,
]


def test_words_give_the_ids_of_the_whole_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for kept_words in (400_000, 3):
        words = WordTokenizer(path, kept_words)
        for text in TEXTS:
            expected = whole.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(words.encode(text or ""), "<u4").tolist() == expected


def test_pieces_cover_each_document_once(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i, t, None) for i, t in enumerate(TEXTS)]
    pieces = pack_documents(documents([*rows, rows[2]]), path, longest=1024).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] <= 1024 and p["length"] & (p["length"] - 1) == 0 and p["offset"] == 0 for p in pieces)
    for i, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert {p["doc_tokens"] for p in own} == {len(ids)}
        if i != 2:
            assert [t for p in own for t in p["ids"]] == ids
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes())
    assert set(Counter(p["start"] for p in pieces if p["doc_id"] == 2).values()) == {2}
    assert pack_documents(documents([]), path).count() == 0
