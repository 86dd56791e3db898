"""Word tokens of every character against the tokenizers library."""

import os

import pyarrow as pa
import pytest

from fathom.llm import bpe

tokenizers = pytest.importorskip("tokenizers")


def test_every_character_is_encoded_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library, own = tokenizers.Tokenizer.from_file(path), bpe.WordTokenizer(path)
    points = [c for c in (*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x18D00), *range(0x1C000, 0x1FC00), *range(0xE0000, 0xE0200))
              if not 0xD800 <= c < 0xE000]
    texts = [f"a{chr(c)}1 {chr(c)}B" for c in points]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = own.encode(pa.array(texts)).to_pylist()
    assert [hex(c) for c, a, b in zip(points, want, got) if a != b] == []
