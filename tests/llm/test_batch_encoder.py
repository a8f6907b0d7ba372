"""Ids of the batch encoder against the tokenizer's own, text by text."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanlens.llm.batch_encoder import BatchEncoder

# Made-up texts: letters that split or change in lower case, marks, odd spaces, repeated and missing texts.
TEXTS = ["İstanbul straße ǅ ªb aªb Ünïcode ŉ x", "a b  c", None, "", "É é ﬁ ŀl K Å", "don't stop it's ok I'm",
         "word, word. WORD! " * 50 + "end", "one\ntwo\tthree four", "x1 y2 3z <|endoftext|> z", "word, word."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("max_words", [0, 1000])
def test_ids_are_those_of_the_tokenizer(name, max_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encoder = BatchEncoder(path, max_words)
    expected = [plain.encode(x or "", add_special_tokens=False).ids for x in TEXTS]
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(pa.array(TEXTS))] == expected
    assert [x.tolist() for x in encoder.encode(pa.array(["new words only"]))] == [
        plain.encode("new words only", add_special_tokens=False).ids]
