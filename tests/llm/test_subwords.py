import random

import pytest

from pvcube.llm import subwords
from pvcube.llm.packing import default_vocabulary
from pvcube.llm.subwords import SubwordEncoder

# Made-up pieces of text that meet in ways real text seldom shows.
PIECES = ["a", "B", "é", "İ", "Σ", "ΟΣ", "\n", "\n\n", " ", "  ", ".", ",.", "***", "'s", "'", "\t", "\r", "́", "1", "９", "中", "<|endoftext|>", "<|", "|>",
          " ", " ", "한", "ᄒ", "ᅡ", "ŉ", "\x1c", "\x85", "&", "Å", "_", "ª", "ǅ"]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coder(request):
    return SubwordEncoder(default_vocabulary(request.param))


def test_ids_are_those_of_the_whole_text(coder):
    draws = random.Random(1)
    for _ in range(20_000):
        text = "".join(draws.choices(PIECES, k=draws.randint(0, 7)))
        assert coder.ids(text) == coder.encode_whole(text), repr(text)


def test_every_letter_is_encoded_as_in_a_text(coder):
    for letter in filter(str.isalpha, map(chr, range(0x30000))):
        word = f"a{letter}b"
        assert coder.encode_letters(word) == coder.encode_whole(word), repr(letter)


def test_new_words_skip_the_search_for_pieces(coder):
    text = "Made-up words: thonening erhendon,\nétreaux ***"
    want, whole, calls = coder.encode_whole(text), coder.encode_whole, []
    coder.encode_whole = lambda unit: calls.append(unit) or whole(unit)
    assert coder.ids(text) == want
    assert not [unit for unit in calls if unit.strip().isalpha() or "thonening" in unit or "erhendon" in unit or "étreaux" in unit]


def test_words_in_use_are_not_forgotten(coder, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED", 40)
    letters, calls = coder.encode_letters, []
    coder.encode_letters = lambda word: calls.append(word.strip()) or letters(word)
    for i in range(500):
        # Made-up words, new in each text but for one.
        text = f"x often {chr(0x4E00 + i)}word, {chr(0x4E00 + i)}other."
        assert coder.ids(text) == coder.encode_whole(text)
        assert len(coder) + len(coder.earlier) < 60
    assert calls.count("often") == 1
