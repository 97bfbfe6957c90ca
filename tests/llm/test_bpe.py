"""The token automaton against merging step by step, and against the installed tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import product

import pytest
from corpus import documents, odd_texts, read
from tokenizers import Tokenizer

from tessella.llm import bpe, jobs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    return bpe.WordEncoder(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def merged(word: str, merges: list) -> list[str]:
    parts = list(word)
    for x, y in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (x, y):
                parts[i : i + 2] = [x + y]
            i += 1
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_every_short_word_under_random_merges(seed):
    """Includes tokens of equal parts, runs of one letter and merges that never apply."""
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    automaton = bpe.Automaton(list("abc"), merges)
    for length in range(1, 9):
        for letters in product("abc", repeat=length):
            word = "".join(letters)
            assert [tokens[t] for t in automaton.path(word)] == merged(word, merges), (word, merges)


def test_bad_merge_lists():
    with pytest.raises(ValueError, match="same token"):
        bpe.Automaton(list("ab"), [("a", "b"), ("ab", "a"), ("b", "a"), ("a", "ba")])
    with pytest.raises(ValueError, match="before"):
        bpe.Automaton(list("ab"), [("ab", "a"), ("a", "b")])
    with pytest.raises(ValueError, match="white space"):
        bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_awkward_texts_equal_the_library(encoder, library):
    """Made-up texts: special tokens inside words, marks that stand alone, sigma at a word's end, control characters, any characters at all."""
    rng = random.Random(3)
    texts = ["a<|endoftext|>́b <|startoftext|>", "ΑΣ ΑΣΑ", "a\x1cb\x85c\xa0d", "İstanbul can't 'sit", "</w> a</w>b", "", " \n", "x" * 50_000, "ab" * 20_000, "<|endoftext"]
    texts += ["".join(rng.choices("aabcdehilnorst'", k=rng.randint(1, 40))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x2FFF), rng.randrange(0x1F000, 0x1FFFF)])) for _ in range(30)) for _ in range(1000)]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_whole_table_equals_the_library(spark, mid_dir, library):
    docs = read(spark, mid_dir, "documents")
    want = {}
    for doc, text in zip(docs.doc_id, docs.text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want[doc] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)))
    assert {r[0]: tuple(r)[1:] for r in jobs.document_tokens(spark, mid_dir).collect()} == want


def test_odd_rows_and_empty_tables(spark, encoder, library):
    docs = documents(spark, odd_texts())
    rows = docs.withColumn("ids", bpe.token_ids("text", encoder)).withColumn("again", bpe.text_of_ids("ids", encoder)).collect()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.again) == (ids, library.decode(ids, skip_special_tokens=False))
    assert docs.limit(0).select(bpe.token_ids("text", encoder)).collect() == []
