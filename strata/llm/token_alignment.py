"""Where the tokens of two tokenizers cover the same bytes of a text, and how often they do.

A is a byte-level BPE, whose library gives spans of characters; B is a BPE of pieces with byte
fallback, whose library gives spans of bytes. The spans are coarse cuts: a token that covers
whole characters ends where its span ends. A token that holds only some bytes of a character
shares its span with its neighbours, and its end follows from the bytes it decodes to.

Neither tokenizer joins anything over a single space between two words, so each different word
is encoded and aligned once, and a text is put together from its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.byte_bpe import gathered, read_vocabulary
from strata.llm.staging import staged
from strata.operators.joins import broadcast_if_small

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
CHARS = 1_000_000  # characters of text that are put together at a time
WORDS = 600_000  # aligned words that a worker remembers
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
           "links array<struct<a_id: int, b_id: int, times: int>>")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """The bytes of a piece: U+2581 is a space, ``<0xHH>`` one byte."""
    return bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()


def packed(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each begins."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


@dataclass
class Encoded:
    """Tokens of many words in a row, and the byte at which each token's span stops."""

    ids: np.ndarray
    word: np.ndarray
    stop: np.ndarray

    def decoded(self, vocabulary: tuple[np.ndarray, np.ndarray], words: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Byte at which each token ends, and for each word whether its tokens give back its bytes.

        A token as long as its span ends with it. One that holds a part of a character ends as
        many bytes after the start of its word as it and the tokens before it decode to.
        """
        sizes = np.diff(vocabulary[1])[self.ids]
        data, _ = gathered(*vocabulary, self.ids)
        until, text, begins = np.cumsum(sizes), *words
        totals = np.bincount(self.word, sizes, len(begins) - 1).astype(np.int64)
        shift = (begins[:-1] - np.cumsum(totals) + totals)[self.word]
        places = np.minimum(np.arange(len(data)) + np.repeat(shift, sizes), len(text) - 1)
        wrong = np.bincount(np.repeat(self.word, sizes), text[places] != data, len(begins) - 1)
        before = np.where(np.diff(self.word, prepend=-1) > 0, begins[self.word], np.roll(self.stop, 1))
        return (np.where(self.stop - before == sizes, self.stop, until + shift),
                (totals == np.diff(begins)) & (wrong == 0))

    def only(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep = words[self.word]
        return self.ids[keep], self.word[keep], ends[keep]


class WordAligner:
    """Aligned words by their text; a word whose tokens do not give back its bytes has none."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet, special = byte_level_alphabet(), self.a.get_added_tokens_decoder()
        self.a_bytes = packed([name.encode() if n in special else bytes(map(alphabet.__getitem__, name))
                               for name, n in sorted(self.a.get_vocab().items(), key=itemgetter(1))])
        names = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the piece vocabulary joins words, which are aligned one by one here")
        self.b_bytes = packed([piece_bytes(name, self.b.is_byte(n)) for n, name in enumerate(names)])
        self.names = np.array([str(n) for n in range(max(self.a.get_vocab_size(), len(names)))], object)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.valid = np.zeros((0, 3), np.int64), np.zeros(0, bool)
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, words: list[str], starts: np.ndarray, first: np.ndarray) -> tuple[Encoded, Encoded]:
        """Both encodings of words with a space before each.

        ``starts`` is the byte at which each character begins, ``first`` each word's first character.
        """
        in_a = self.a.encode_batch([f" {w}" for w in words], add_special_tokens=False)
        word = np.repeat(np.arange(len(words)), [len(e) for e in in_a])
        stops = np.array([stop for e in in_a for _, stop in e.offsets], np.int64)
        a = Encoded(np.array([n for e in in_a for n in e.ids], np.int64), word, starts[stops + first[word]])

        in_b = [e.pieces for e in self.b.encode(words, return_type="proto", num_threads=1)]
        word = np.repeat(np.arange(len(words)), list(map(len, in_b)))
        stops = np.array([piece.end for e in in_b for piece in e], np.int64)
        # The library does not count the space that it adds.
        return a, Encoded(np.array([piece.id for e in in_b for piece in e], np.int64), word, stops + starts[first[word]] + 1)

    def learn(self, words: list[str]) -> None:
        """Encode and align the words that are not known yet."""
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if not new:
            return
        text = np.frombuffer("".join(f" {w}" for w in new).encode(), np.uint8)
        starts = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        first = np.cumsum([0, *(len(w) + 1 for w in new)])
        a, b = self.encode(new, starts, first[:-1])
        (a_ends, a_valid), (b_ends, b_valid) = (x.decoded(y, (text, starts[first])) for x, y in ((a, self.a_bytes), (b, self.b_bytes)))
        valid = a_valid & b_valid
        a_ids, a_word, a_ends = a.only(valid, a_ends)
        b_ids, b_word, b_ends = b.only(valid, b_ends)

        # Between two neighbouring ends of either tokenizer, one token of each covers the bytes.
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.diff(both, prepend=-1) == 0
        cuts, shared = both[~again], both[again]
        a_at, b_at = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        count = lambda word: np.bincount(word, minlength=len(new))
        link_counts = count(a_word[a_at])
        sizes = np.stack([count(a_word), count(b_word), count(a_word[np.searchsorted(a_ends, shared)])], 1)
        self._name_groups(a_ids, a_ends, b_ids, b_ends, shared, sizes)
        self.links = np.concatenate([self.links, a_ids[a_at] << 32 | b_ids[b_at]])
        self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum(link_counts)])
        self.sizes, self.valid = np.concatenate([self.sizes, sizes]), np.concatenate([self.valid, valid])
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))

    def _name_groups(self, a_ids, a_ends, b_ids, b_ends, shared, sizes) -> None:
        """Write each word's groups as text: A's ids, a bar, B's ids, and a semicolon between groups."""
        ids, ends = np.concatenate([a_ids, b_ids]), np.concatenate([a_ends, b_ends])
        in_b = np.arange(len(ids)) >= len(a_ids)
        group = np.searchsorted(shared, ends)
        order = np.argsort(2 * group + in_b, kind="stable")
        after = np.array([",", "|", ";"], object)[(shared[group] == ends) * (1 + in_b)]
        texts = (self.names[ids] + after)[order].tolist()
        until = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups.extend("".join(texts[x:y])[:-1] for x, y in zip([0, *until], until))

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns n_a, n_b, n_groups, groups and links of some texts."""
        parts = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        words = list(chain.from_iterable(parts))
        if len(self.places) > WORDS:
            self.clear()
        self.learn(words)
        picks = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        row = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        good = np.bincount(row, ~self.valid[picks], len(texts)) == 0
        picks, row = picks[good[row]], row[good[row]]
        counts = [np.bincount(row, n[picks], len(texts)).astype(np.int64) for n in self.sizes.T]
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
        each = picks.tolist()
        groups = [";".join(map(self.groups.__getitem__, each[x:y])) for x, y in zip(ends, ends[1:])]

        links, until = gathered(self.links, self.link_ends, picks)
        until = np.concatenate([[0], until])[ends]
        pairs = [np.unique(links[x:y], return_counts=True) for x, y in zip(until, until[1:])]
        ids, times = (np.concatenate([links[:0], *x]) for x in zip(*pairs))
        struct = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (ids >> 32, ids & 0xFFFFFFFF, times)], ["a_id", "b_id", "times"])
        return [*map(pa.array, counts), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x) for x, _ in pairs)]), pa.int32()), struct)]


@lru_cache(maxsize=1)
def _aligner(vocabularies: tuple[bytes, bytes]) -> WordAligner:
    """One aligner for all tasks of a worker, which then share the words that it knows."""
    return WordAligner(*vocabularies)


def align_tokens(docs: DataFrame, byte_level: bytes | None = None, pieces: bytes | None = None) -> DataFrame:
    """Encode each text by both tokenizers and align the tokens.

    ``byte_level`` and ``pieces`` are the contents of the vocabulary files (2 MB in all); they are
    read on Spark's driver and broadcast. A encodes a space and the text, B the text, to which it adds
    a space itself. Returns per row doc_id; n_a and n_b, the numbers of tokens; n_groups; groups, the ids
    of tokens between bytes at which both tokenizers end one, as ``a1,a2|b1;a3|b2,b3``; and
    links, each pair of ids whose tokens overlap, with how often they do.

    Null and empty texts, and texts that either tokenizer does not give back byte by byte, have
    zeros, an empty string and no links. Every row gives one row, also where doc_id is null or
    repeats; extra columns are ignored. Memory follows the longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((
        byte_level or read_vocabulary(name="byte_bpe_50k.json"), pieces or read_vocabulary(name="piece_bpe_32k.model")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(text or "") for text in texts]) // CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *aligner.align(texts[a:b])],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def score_links(aligned_rows: DataFrame) -> DataFrame:
    """Hold each row's links against how often the whole corpus links the same two ids.

    Adds per row n_links; n_best, the links whose pair is the most frequent of its B id, ties
    included; and count_sum, the sum of the pairs' frequencies over the links. The frequencies
    are counted per task first, and sent to all tasks only after a check of their number.
    """
    rows = staged(aligned_rows.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = links.groupBy("a_id", "b_id").agg(F.sum("times").alias("count"))
    counts = staged(counts, "link-counts")
    highest = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    scores = staged(counts.join(highest, "b_id").select("a_id", "b_id", "count", (F.col("count") == F.col("highest")).alias("best")),
                    "link-scores")
    times = F.col("times").cast("long")
    sums = links.join(broadcast_if_small(scores), ["a_id", "b_id"]).groupBy("_row").agg(
        F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"),
        F.sum(times * F.col("count")).alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(sums, "_row", "left").select(*aligned_rows.columns, *filled)
