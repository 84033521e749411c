"""Ids of new words against the library's own."""

import random

import numpy as np
import pytest

from tallyboard.llm import vocabulary
from tallyboard.llm.vocabulary import Remembered, WordEncoder, read_file, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_latin_words_are_encoded_by_their_parts(name, monkeypatch):
    encoder, chance = WordEncoder(read_file(tokenizer_file(name))), random.Random(5)
    # Made-up words of characters that meet in names, prices, quotes and line breaks.
    letters = "abcXYZéßÑøŁſ0129.,'’-–&_\n\t"
    words = ["it's", "WE'LL", "Straße,", *["".join(chance.choices(letters, k=chance.randint(1, 9))) for _ in range(3000)]]
    texts = [" ".join(words[i:i + 30]) for i in range(0, len(words), 30)]
    texts = [t for t in texts if not encoder.RUN.search(t)]
    expected = [np.array(e.ids, dtype="<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(encoder, "_encode", lambda texts: pytest.fail("a word was encoded as a text of its own"))
    assert len(texts) > 50
    assert [encoder.ids(t) for t in texts] == expected


def test_frequent_words_stay_in_memory_while_others_pass():
    asked = []

    def find(word):
        asked.append(word)
        return word.encode()

    memory = Remembered(find, 10)
    for i in range(100):
        assert [memory["the"], memory[f"w{i}"]] == [b"the", f"w{i}".encode()]
    assert asked.count("the") == 1 and len(asked) == 101
    assert len(memory) + len(memory.older) <= 20


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_stay_right_when_words_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "WORDS", 8)
    encoder = WordEncoder(read_file(tokenizer_file(name)))
    # Made-up sentences whose words come back with other signs, cases and scripts around them.
    texts = ["Stone, stone. (stone) stone's 12 stones\nStone", "", " a  b", "stone мост 桥 Straße, straße", "x\ny, y. 'S s 's", "stone"] * 3
    expected = [np.array(e.ids, dtype="<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.ids(t) for t in texts] == expected
