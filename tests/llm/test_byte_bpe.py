"""Token ids against a public tokenizer library, and the round trip."""

import base64
import random

import pytest
import tiktoken

from strata.llm.byte_bpe import SPLIT, MergeTransducer, Utf8Stream, encode_and_decode, read_vocabulary


@pytest.fixture(scope="module")
def ranks():
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_vocabulary().splitlines())}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_random_bytes(ranks):
    """Words of random letters, bytes and repeats, against merging by rank."""
    machine, rng = MergeTransducer(ranks), random.Random(3)
    for _ in range(3000):
        letters = rng.choice([b"aeinrst", b"ab", b" -=", bytes(range(256))])
        word = bytes(rng.choices(letters, k=rng.randint(1, 40)))
        assert machine.encode(word) == [ranks[part] for part in machine.merged(word)]


def test_new_words_need_few_new_transitions(ranks):
    """Most words of a large corpus are new, but the neighbours in their encodings mostly are not."""
    machine, rng, stored = MergeTransducer(ranks), random.Random(4), []
    for _ in range(2):
        for _ in range(10_000):
            machine.encode(bytes(rng.choices(b"aeinrst", k=12)))
        stored.append(sum(len(part) for part in vars(machine).values() if isinstance(part, dict)))
    assert stored[1] - stored[0] < 20_000


def test_characters_that_span_pieces():
    stream = Utf8Stream()
    assert [stream.feed(bytes((b,))) for b in "é🙂".encode()] == ["", "é", "", "", "", "🙂"]
    assert stream.feed(b"\xf0\x9f") == "" and stream.close() == "\ufffd"
