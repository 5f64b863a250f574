"""Near duplicates by an LSH forest over MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import shingle_hashes, word_hashes
from strata.llm.staging import sifted, slices, staged

HASHES, TREES = 96, 24
LEAST_DEPTH = HASHES // TREES  # values that neighbours share at least
REGION = 512  # sets that are compared with each other at once
PARITY_BITS = 2048

_rng = np.random.default_rng(7)
FACTORS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None] | np.uint32(1)
SALTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> bytes:
    """One byte of each of the minima under 96 hash functions."""
    low, parts = (shingles >> np.uint64(32)).astype(np.uint32), []
    for at in range(0, len(low), 4096):
        parts.append((((low[at:at + 4096] ^ SALTS) * FACTORS)).min(axis=1))
    least = np.min(parts, axis=0)
    return ((least ^ least >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(24)).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls in each of 2048 bins, as bits.

    Where two sets differ in a bit, they differ in a shingle. So the number of different bits
    never exceeds that of different shingles, and ruling a pair out by it loses no link.
    """
    return np.packbits(np.bincount((shingles % np.uint64(PARITY_BITS)).astype(int), minlength=PARITY_BITS) & 1).tobytes()


def shingle_sets(texts: list[str], size: int) -> Iterator[np.ndarray]:
    words, ends = word_hashes(texts)
    for a, b in zip(ends, ends[1:]):
        yield np.unique(shingle_hashes(words[a:b], size))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document the size and digest of its shingle set, and its signature."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, chars=500_000):
            rows = [(len(s), blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, signature(s) if len(s) else None)
                    for s in shingle_sets([t or "" for t in frame["text"]], size)]
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()}).join(pd.DataFrame(rows, columns=["n_shingles", "set_key", "sign"]))

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n_shingles bigint, set_key binary, sign binary")


def regions(signs: np.ndarray, parts: np.ndarray, work: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cut sorted signatures where neighbours share fewer than four values: start, end, rows.

    ``rows`` are the places in a region that are to be compared with all of it: every one, or in
    a crowded region those outside its largest part. A region that would take over ``work``
    comparisons is cut again one value deeper. If even all values agree for too many, it is cut
    into overlapping runs of neighbours.
    """
    shared = (signs[1:] == signs[:-1]).cumprod(axis=1).sum(axis=1) if len(signs) > 1 else np.zeros(0, int)
    todo = [(0, len(signs), LEAST_DEPTH)]
    while todo:
        start, end, depth = todo.pop()
        if end - start < 2:
            continue
        rows = np.arange(end - start)
        if depth > LEAST_DEPTH and len(rows) > REGION:
            _, part, sizes = np.unique(parts[start:end], return_inverse=True, return_counts=True)
            rows = rows if sizes.max() == 1 else np.flatnonzero(part != sizes.argmax())
        if depth > LEAST_DEPTH and len(rows) * (end - start) <= work:
            yield start, end, rows
        elif depth > HASHES:
            for a in range(start, end - REGION // 2, REGION // 2):
                yield a, min(a + REGION, end), np.arange(min(REGION, end - a))
        else:
            cuts = [start, *(np.flatnonzero(shared[start:end - 1] < depth) + start + 1), end]
            todo += [(a, b, depth + 1) for a, b in zip(cuts, cuts[1:]) if b - a > 1]


def crowded(signs: np.ndarray) -> np.ndarray:
    """Places in sorted signatures whose first values are shared by more sets than are compared at once."""
    cuts = np.flatnonzero((signs[1:, :LEAST_DEPTH] != signs[:-1, :LEAST_DEPTH]).any(axis=1)) + 1
    sizes = np.diff(np.concatenate([[0], cuts, [len(signs)]]))
    return np.flatnonzero(np.repeat(sizes > REGION, sizes))


def candidates(sets: DataFrame, alike: float, percent: int | None = None) -> DataFrame:
    """Pairs (a, b) of sets whose signatures are neighbours in a tree and agree in ``alike`` values.

    ``sets`` has rep, sign and part. Pairs within a part are left out. Each set gives only its
    most similar partner of smaller id, or of larger id if it has none, which is enough to
    connect most groups; a set in a region that had to be cut, so that it did not meet all of it,
    also comes paired with itself. With ``percent``, ``sets`` also has n_shingles and odd (its parities),
    and all pairs of a region come but those whose parities rule out that similarity.

    Each tree sorts the signatures by its own order of values. Rows are dealt out by ranges of
    that order, so a large family spreads over many tasks.
    """

    def possible(odd: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(a), bool)
        for at in range(0, len(a), 16384):
            x, y = a[at:at + 16384], b[at:at + 16384]
            differ = np.bitwise_count(odd[x] ^ odd[y]).sum(axis=1, dtype=np.int64)
            keep[at:at + 16384] = (100 + percent) * differ <= (100 - percent) * (sizes[x] + sizes[y])
        return keep

    def pairs(frame: pd.DataFrame) -> Iterator[np.ndarray]:
        reps, parts = frame["rep"].to_numpy(), frame["part"].to_numpy()
        signs = np.frombuffer(b"".join(frame["place"]), np.uint8).reshape(-1, HASHES)
        if percent is not None:
            sketches = np.frombuffer(b"".join(frame["odd"]), np.uint64).reshape(-1, PARITY_BITS // 64)
            sizes = frame["n_shingles"].to_numpy()
        else:
            yield np.repeat(reps[crowded(signs)][:, None], 2, axis=1)
        for start, end, asked in regions(signs, parts, REGION ** 2 if percent is None else 64 * REGION ** 2):
            ids, near, own = reps[start:end], np.ascontiguousarray(signs[start:end].T), parts[start:end]
            for at in range(0, len(asked), REGION):
                rows = asked[at:at + REGION]
                same = np.stack([(near == near[:, n:n + 1]).view(np.uint8).sum(axis=0, dtype=np.uint8) for n in rows])
                enough = (same >= alike * HASHES) & (own[rows][:, None] != own)
                if percent is None:
                    lower = enough & (ids[rows][:, None] > ids)
                    enough = np.where(lower.any(axis=1)[:, None], lower, enough)
                    a, b = np.flatnonzero(enough.any(axis=1)), np.where(enough, same, 0).argmax(axis=1)
                    a, b = rows[a], b[a]
                else:
                    a, b = np.nonzero(enough)
                    keep = possible(sketches, sizes, rows[a] + start, b + start)
                    a, b = rows[a[keep]], b[keep]
                yield np.sort(np.stack([ids[a], ids[b]], axis=1), axis=1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: pd.DataFrame | None = None
        for frame in frames:
            frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            heads = frame["tree"].astype(str).to_numpy() + frame["place"].str[:LEAST_DEPTH].map(bytes.hex).to_numpy()
            last = int(np.flatnonzero(heads != heads[-1]).max(initial=-1)) + 1
            last = last if len(frame) - last < 20 * REGION else len(frame)
            kept = frame.iloc[last:]
            yield from found(frame.iloc[:last])
        if kept is not None:
            yield from found(kept)

    def found(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, rows in frame.groupby("tree"):
            edges = [e for e in pairs(rows) if len(e)]
            if edges:
                yield pd.DataFrame(np.unique(np.concatenate(edges), axis=0), columns=["a", "b"])

    first = F.col("tree") * LEAST_DEPTH
    place = F.concat(F.substring("sign", first + 1, F.lit(HASHES)), F.substring("sign", F.lit(1), first))
    rows = sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "tree", place.alias("place"), "rep", "part", *([] if percent is None else ["n_shingles", "odd"]))
    order = ["tree", "place", "rep"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, "a bigint, b bigint").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``percent`` of their union in common."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for x, y in zip(frame["x"], frame["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[keep, ["a", "b"]]

    return (pairs.join(sets.select(F.col("rep").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("rep").alias("b"), F.col("members").alias("y")), "b")
            .select("a", "b", "x", "y").mapInPandas(run, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a similarity of ``percent`` or more of their word shingles.

    Returns per row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id reachable
    over links), kept (it is that document). Words are in lower case (A-Z only). A text with
    fewer words than ``size`` is one shingle; texts without words and null texts have none and
    stay alone. Repeated rows share their fate; extra columns are ignored; an empty table gives
    an empty result.

    Documents with equal sets count once from here on. A first search links each set to its
    most similar neighbour, confirmed on full sets. A second compares what is still apart among
    the sets that had a neighbour or did not meet all of their region. Two
    sets at the threshold of 85 % miss each other in all 24 trees once in 50 million cases; in
    regions with over 512 near neighbours, trees go deeper and lean on links among them.
    """
    signed = staged(signatures(docs, size), "signatures")
    classes = staged(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "sign")
                     .agg(F.min("doc_id").alias("rep"), F.count("*").alias("n")), "classes")
    alike = max(0.3, percent / 100 - 0.19)
    pairs = staged(candidates(classes.select("rep", "sign", F.col("rep").alias("part")), alike), "pairs")
    near = pairs.select(F.col("a").alias("rep")).unionByName(pairs.select(F.col("b").alias("rep"))).distinct()

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, chars=500_000):
            found = list(shingle_sets([t or "" for t in frame["text"]], size))
            yield pd.DataFrame({"rep": frame["rep"].to_numpy(), "n_shingles": [len(s) for s in found],
                                "odd": [parities(s) for s in found], "members": [s.tobytes() for s in found]})

    texts = sifted(docs.select(F.col("doc_id").alias("rep"), "text"), "rep", near)
    sets = staged(texts.mapInPandas(members, "rep bigint, n_shingles bigint, odd binary, members binary").join(near, "rep", "left_semi")
                  .dropDuplicates(["rep"]), "sets")
    links = staged(confirmed(pairs.where("a <> b"), sets, percent), "links")
    parts = staged(connected_components(links), "parts")
    apart = (classes.join(sets.select("rep", "n_shingles", "odd"), "rep").join(parts, F.col("rep") == F.col("node"), "left")
             .select("rep", "sign", "n_shingles", "odd", F.coalesce("component", "rep").alias("part")))
    more = staged(confirmed(candidates(apart, alike, percent), sets, percent), "links")
    if not more.isEmpty():
        parts = staged(connected_components(links.unionByName(more)), "parts")
    groups = (classes.join(parts, F.col("rep") == F.col("node"), "left")
              .where("n > 1 OR component IS NOT NULL").select("set_key", F.coalesce("component", "rep").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
