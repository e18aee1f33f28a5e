"""Ids found word by word are those that the tokenizer gives."""

import os

from tokenizers import Tokenizer

from seaframe.llm.packing import WordEncoder


def test_every_character_gets_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    encode, tokenizer = WordEncoder(definition), Tokenizer.from_str(definition)
    characters = [chr(c) for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    for form in ("a{0}b", "B{0}, {0}"):
        texts = [form.format(c) for c in characters]
        expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        found = encode([text.encode() for text in texts])
        assert [t for t, a, b in zip(texts, found, expected) if a.tolist() != b.ids] == []
