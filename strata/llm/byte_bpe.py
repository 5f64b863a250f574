"""Byte-level BPE by a finite-state transducer, and decoding through a UTF-8 state machine."""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.staging import give_back_memory

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS, WORDS, PAIRS = 1_000_000, 400_000, 500_000  # per piece of work, and kept per worker
OPENING = 4  # bytes that tell how long a token may be
SHORT = tuple(range(OPENING - 1, 0, -1))
NEVER = 1 << 60  # rank of neighbours that do not merge


class MergeTransducer:
    """Reads the bytes of a word and emits the tokens that BPE merges give.

    BPE has one property that makes it a finite-state job: a token sequence is the encoding of
    its bytes exactly if each two neighbours are the encoding of theirs. So the states are the
    tokens, and a transition reads and emits a token that fits the one before. Only one path
    reads a whole word. Longer tokens are tried first, and a place from where no path goes on
    is left for good, as only one path leads there. Transitions are made on first use.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) >= OPENING:
                lengths.setdefault(token[:OPENING], {*range(1, OPENING)}).add(len(token))
        self.lengths = {opening: tuple(sorted(found, reverse=True)) for opening, found in lengths.items()}
        self.edges: tuple[dict[int, list[tuple[bytes, int]]], ...] = {}, {}
        self.pairs: dict[int, bool] = {}  # by the two tokens: whether there is a transition

    def reset(self) -> None:
        self.pairs = {}

    def merged(self, word: bytes, until: int = 1) -> list[bytes]:
        """Encode by the definition: merge the neighbours of lowest rank, down to ``until`` parts."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the first (0) or last (-1) place while ``token`` forms, each with the rank that ends it."""
        if token not in self.edges[side]:
            word, edge = self.bytes[token], []
            if len(word) > 1:
                part = self.ranks[self.merged(word, 2)[side]]
                edge = [*self._edge(part, side)[:-1], (self.bytes[part], token)]
            self.edges[side][token] = [*edge, (word, NEVER)]
        return self.edges[side][token]

    def _fits(self, before: int, token: int) -> bool:
        """Whether no merge across the border comes before those that form the two tokens."""
        left, right = iter(self._edge(before, -1)), iter(self._edge(token, 0))
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while not (crossed := (rank := self.ranks.get(a + b, NEVER)) < a_ends and rank <= b_ends):
            if a_ends == b_ends == NEVER:
                break
            if a_ends <= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)
        self.pairs[before << 32 | token] = not crossed
        return not crossed

    def encode(self, word: bytes) -> list[int]:
        ranks, pairs, lengths = self.ranks, self.pairs, self.lengths
        if word in ranks:
            return [ranks[word]]
        out: list[int] = []
        start, before, most, left = 0, -1, len(word), set()
        while start < len(word):
            for length in lengths.get(word[start:start + OPENING], SHORT):
                end = start + length
                if end > most:
                    continue
                token = ranks.get(word[start:end])
                if token is None or end in left:
                    continue
                fits = before < 0 or pairs.get(before << 32 | token)
                if fits or fits is None and self._fits(before, token):
                    out.append(token)
                    start, before, most = end, token, len(word)
                    break
            else:  # go back, and on with a shorter token
                if not out:
                    raise ValueError("the vocabulary lacks a byte of the text")
                left.add(start)
                most = start - 1
                start -= len(self.bytes[out.pop()])
                before = out[-1] if out else -1
        return out


class _Seen(dict):
    """Number of each word met so far; a new word is encoded once."""

    def __init__(self, transducer: MergeTransducer) -> None:
        self.transducer, self.ids, self.ends = transducer, array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        if len(self.transducer.pairs) > PAIRS:
            self.transducer.reset()
        self.ids.extend(self.transducer.encode(word.encode()))
        self.ends.append(len(self.ids))
        self[word] = len(self)
        return len(self) - 1


def gathered(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the value runs that ``picks`` names; also the end of each in the result."""
    sizes = np.diff(ends)[picks]
    until = np.cumsum(sizes)
    return values[np.repeat(ends[:-1][picks] - until + sizes, sizes) + np.arange(until[-1] if len(until) else 0)], until


@lru_cache(maxsize=2)
def _compiled(vocabulary: bytes) -> tuple[MergeTransducer, np.ndarray, np.ndarray]:
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    transducer = MergeTransducer({base64.b64decode(token): int(rank) for token, rank in pairs})
    tokens = [transducer.bytes.get(n, b"") for n in range(max(transducer.bytes) + 1)]
    return transducer, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


class Utf8Stream:
    """Turns token bytes into text as they come; a character may span tokens.

    Bytes that cannot be UTF-8 become U+FFFD, as they would in a chat that streams tokens.
    """

    def __init__(self) -> None:
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, piece: bytes) -> str:
        return self.machine.decode(piece)

    def close(self) -> str:
        return self.machine.decode(b"", True)


def _encoded(texts: list[str], seen: _Seen, split) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text ends."""
    picks, ends = array("q"), [0]
    for text in texts:
        picks.extend(map(seen.__getitem__, split.findall(text)))
        ends.append(len(picks))
    ids, until = gathered(np.array(seen.ids, np.int32), np.array(seen.ends), np.array(picks))
    return ids, np.concatenate([[0], until])[ends]


def _decoded(ids: np.ndarray, ends: np.ndarray, values: np.ndarray, starts: np.ndarray) -> list[str]:
    data, until = gathered(values, starts, ids)
    cuts, data, texts = np.concatenate([[0], until])[ends], data.tobytes(), []
    for a, b in zip(cuts, cuts[1:]):
        stream = Utf8Stream()
        texts.append("".join([*(stream.feed(data[n:min(n + 65536, b)]) for n in range(a, b, 65536)), stream.close()]))
    return texts


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: bytes | None = None, split: str = SPLIT) -> DataFrame:
    """Encode each text and decode its ids again: doc_id, token_ids, decoded.

    ``vocabulary`` is the content of a rank file. Each match of ``split`` is encoded for itself
    and special tokens are ordinary text. Null and empty texts give no ids. Every row gives
    one row, also where it repeats another or doc_id is null; extra columns are ignored. Work
    goes on in pieces of about a million characters, a longer text being one piece. The
    vocabulary (1 MB) is broadcast, so its file is read on the driver only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, values, starts = _compiled(shared.value)
        pattern, seen = regex.compile(split), _Seen(transducer)
        for batch in batches:
            sizes = np.cumsum(batch.column(1).nbytes and np.diff(np.frombuffer(
                batch.column(1).cast(pa.large_string()).buffers()[1], np.int64, len(batch) + 1)))
            cuts = np.flatnonzero(np.diff(sizes // CHARS)) + 1 if len(batch) > 1 else []
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if len(seen) > WORDS:
                    seen = _Seen(transducer)
                ids, ends = _encoded([t or "" for t in batch.column(1)[a:b].to_pylist()], seen, pattern)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     pa.array(_decoded(ids, ends, values, starts), pa.string())],
                    names=["doc_id", "token_ids", "decoded"])
        seen = None
        transducer.reset()
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, token_ids array<int>, decoded string")
