"""Token counts and BPE ids equal those of the tokenizers library, whatever the text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from songline.llm.bpe import TreeEncoder, encode_digests, encode_texts
from songline.llm.token_counts import PieceCounter, count_tokens, tokenizer_file

PARTS = ["a", "the", "'", "'s", "'ll", " ", "  ", "\n", "\t", "!", "!!'", "é", "中", "́", "12", " ", "\x1c", "\U0001F600",
         "ing", " world", "K", "ſ", "Σ", "=" * 9, "<|endoftext|>", "<|start", "x" * 20, "_", "\r\n"]


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_level():
    return tokenizer_file("word_bpe_49k.json")


def made_up_texts(n):
    draw = random.Random(7)
    return ["".join(draw.choices(PARTS, k=draw.choice([1, 5, 30, 120]))) for _ in range(n)]


@pytest.mark.parametrize("leaf", [4, 16, 4096])
def test_joined_leaves_equal_the_library(byte_level, leaf):
    library, encoder = Tokenizer.from_str(byte_level), TreeEncoder(byte_level, leaf_chars=leaf)
    for text in made_up_texts(1500):
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == expected
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False) == text


@pytest.mark.parametrize("run", ["ab" * 9000, "na" * 9000, "=" * 9000, "0123456789" * 900, "語" * 5000, " " * 9000, "'" * 9000])
def test_long_text_without_words_to_split(byte_level, run):
    library = Tokenizer.from_str(byte_level)
    assert TreeEncoder(byte_level, leaf_chars=512).encode(run) == library.encode(run, add_special_tokens=False).ids


def test_decoding_broken_bytes(byte_level):
    encoder = TreeEncoder(byte_level)
    ids = encoder.encode("é")
    assert encoder.decode(ids) == "é" and encoder.decode(encoder.encode("語")[:1]) == "�"


def test_piece_counts_equal_the_library(word_level):
    library, counter = Tokenizer.from_str(word_level), PieceCounter(word_level, remembered=50)
    texts = made_up_texts(1500)
    for i in range(0, len(texts), 100):
        part = texts[i:i + 100]
        assert counter.count(part) == [len(library.encode(t, add_special_tokens=False).ids) for t in part]


def test_jobs_over_odd_rows(documents, odd_rows, byte_level, word_level):
    docs = documents(odd_rows)
    library = Tokenizer.from_str(word_level)
    expected = sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_rows)
    assert sorted(map(tuple, count_tokens(docs, word_level).collect())) == expected
    texts = sorted((r.doc_id, r.decoded) for r in encode_texts(docs, byte_level).collect())
    assert texts == sorted((i, t or "") for i, t in odd_rows)
    digests = {r.doc_id: r for r in encode_digests(docs, byte_level).collect()}
    ids = Tokenizer.from_str(byte_level).encode(odd_rows[3][1], add_special_tokens=False).ids
    assert digests[4].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert digests[1].n_tokens == 0 and digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert count_tokens(documents([]), word_level).count() == encode_texts(documents([]), byte_level).count() == 0


def test_tokenizer_folder_can_be_given():
    folder = os.environ["TOKENIZER_DIR"]
    assert tokenizer_file("byte_bpe_50k.json", folder) == tokenizer_file("byte_bpe_50k.json")


def test_other_kinds_of_tokenizers_are_refused(word_level):
    with pytest.raises(ValueError):
        TreeEncoder(word_level)
