"""Fingerprints of texts that keep the same share of every text's shingles.

A fingerprint holds each shingle hash below a fixed fraction of all possible hashes, so it grows
with its text, and what it holds does not depend on the texts it is compared with. That makes it
fit to tell how much of a short text a very long one contains. Fingerprints of parts merge into
that of the whole. A text with only a few hashes below the fraction would be badly described, so
it keeps its smallest hashes up to a limit of its own, which its fingerprint states first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.shingles import MIX, mixed
from strata.llm.staging import give_back_memory

DOUBLINGS = 3  # a shingle has 2**3 characters
LIMIT = np.uint64((1 << 64) // 32)  # one hash in 32 is kept
LEAST = 64  # hashes that a fingerprint holds if its text has as many
EVERY = np.uint64((1 << 64) - 1)


def character_shingles(text: str) -> np.ndarray:
    """Hash of each run of eight characters; a shorter text is one shingle, an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    factor = MIX[:1]
    for n in range(DOUBLINGS):
        width = 1 << n
        codes = np.append(codes, np.zeros(max(0, width + 1 - len(codes)), np.uint64)) if len(codes) else codes
        codes = codes[:-width] * factor + codes[width:]
        factor = factor * factor
    return mixed(codes)


def sketch(text: str | None) -> np.ndarray:
    """The limit, then all shingle hashes up to it in ascending order."""
    hashes = character_shingles(text or "")
    kept, limit = np.unique(hashes[hashes <= LIMIT]), LIMIT
    if len(kept) < LEAST:
        every = np.unique(hashes)
        kept, limit = every[:LEAST], every[LEAST - 1] if len(every) > LEAST else EVERY
    return np.append(limit, kept).astype(np.uint64)


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts together: what both tell up to the lower of their limits."""
    limit = min(a[0], b[0])
    both = np.union1d(a[1:], b[1:])
    return np.append(limit, both[both <= limit])


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller text's shingles that the larger one has too, as far as both tell."""
    limit = min(a[0], b[0])
    a, b = a[1:][a[1:] <= limit], b[1:][b[1:] <= limit]
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def written(values: np.ndarray) -> str:
    return values.astype(">u8").tobytes().hex()


def read(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text. Texts leave their Arrow buffer one at a time, as a batch of them is large."""
    prints = pa.array((written(sketch(text.as_py())) for text in texts), pa.string())
    give_back_memory()
    return prints


def fingerprint(text: Column | str) -> Column:
    """A text's fingerprint as a string of 16 hexadecimal digits per number.

    Null counts as empty, whose fingerprint has a limit and no hashes. Equal texts have equal
    fingerprints. Whole texts are read, one at a time.
    """
    return F.arrow_udf(fingerprints, "string")(text)


def containment(a: Column | str, b: Column | str) -> Column:
    """How much of the smaller of two fingerprinted texts the other contains, from 0 to 1.

    Two empty texts contain each other; an empty text and another one share nothing. Numbers of
    equal width sort as text, so Spark compares the fingerprints itself, without Python workers.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    limit = F.least(a.substr(1, 16), b.substr(1, 16))

    def hashes(c: Column) -> Column:
        numbers = F.regexp_extract_all(c, F.lit("[0-9a-f]{16}"), F.lit(0))
        return F.filter(F.slice(numbers, 2, 1 << 30), lambda n: n <= limit)

    def share(both: Column) -> Column:
        fewer = F.least(F.size(both["a"]), F.size(both["b"]))
        return F.when(fewer > 0, F.size(F.array_intersect(both["a"], both["b"])) / fewer).otherwise(
            (F.size(both["a"]) == F.size(both["b"])).cast("double"))

    # One element, so that each list of hashes is made once.
    return F.transform(F.array(F.struct(hashes(a).alias("a"), hashes(b).alias("b"))), share)[0]
