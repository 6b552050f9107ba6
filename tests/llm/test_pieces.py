"""Texts encoded piece by piece equal the libraries' results. All texts are made up."""

import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from quayline.llm import chunks
from quayline.llm.chunks import PieceMemory, split_for, whole_texts, words
from quayline.llm.sentencepiece_codec import Codec, Decoder
from quayline.llm.token_counts import _piece_memory as counting_memory
from quayline.llm.token_files import _piece_memory as encoding_memory

CHARACTERS = [*"abcXYZ019  \n\t.,;:!?*#$%&'\"-_éÉß×÷İıÿ", "́", "̇", "İ&", "TEKİRDAĞ, İL!", "<|endoftext|>", "漢", "😀", "क़",
              " ", "\x1f", "'s", "'LL", "²", "ʹ", "<s>", "▁", " "]


def made_up_texts():
    pick = random.Random(3)
    return ["", "  ", "x" * 3000, "a", *("".join(pick.choices(CHARACTERS, k=pick.randrange(25))) for _ in range(5000))]


def vocabulary(name, mode="r"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as file:
        return file.read()


def in_batches(texts, size=700):
    return (texts[k:k + size] for k in range(0, len(texts), size))


def test_word_pieces(monkeypatch):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 100_000)  # forget several times
    monkeypatch.setattr(chunks, "BLOCK_BYTES", 2000)  # one piece is longer than a block
    plain = vocabulary("word_bpe_49k.json")
    library, ids, counts = Tokenizer.from_str(plain), encoding_memory(plain), counting_memory(plain)
    for texts in in_batches(made_up_texts()):
        for text, (found, _), (count, _) in zip(texts, ids.ids(texts), counts.ids(texts)):
            expected = library.encode(text, add_special_tokens=False).ids
            assert found.tolist() == expected and count.sum() == len(expected), text


def test_plain_words_are_encoded_together():
    plain = vocabulary("word_bpe_49k.json")
    library, memory = Tokenizer.from_str(plain), encoding_memory(plain)
    # The second text has words that fall apart when normalized.
    for text in ("Undergrowth STRASSE größer überhaupt 漢字 tea, 1984 growing", "shoreline İzmir क़लम harbour", "ǅungla"):
        assert memory.ids([text])[0][0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_searches_take_few_steps():
    memory = PieceMemory(lambda pieces: (np.zeros(len(pieces)), np.ones(len(pieces), np.int64)), words)
    for first in range(0, 100_000, 20_000):
        memory.ids([" ".join(map(str, range(first, first + 20_000)))])
    assert len(memory.starts) == 100_000 and np.diff(memory.firsts).max() < 20


def test_only_known_vocabularies_are_parted():
    assert split_for(vocabulary("word_bpe_49k.json")) is words
    assert split_for(vocabulary("byte_bpe_50k.json")) is whole_texts


def test_sentencepiece_pieces():
    model = vocabulary("piece_bpe_32k.model", "rb")
    library, codec, decoder = sentencepiece.SentencePieceProcessor(model_proto=model), Codec(model), Decoder(model)
    for texts in in_batches(made_up_texts()):
        for text, (ids, agree) in zip(texts, codec.encode(texts)):
            assert agree and ids.tolist() == library.encode(text), text
            assert decoder.decode(ids) == library.decode(ids.tolist())
