"""Toxicity by a small recurrent network over overlapping windows of each text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE, UNITS, INPUTS = 32, 16, 6, 4
GRAM_BITS, WORD_BITS = 16, 18
CHARS = 1_000_000  # of text held in arrays at once

# Letters in lower case, bytes of other alphabets as they are, everything else as a gap.
LETTERS = np.zeros(256, np.uint8)
LETTERS[128:] = np.arange(128, 256)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


@dataclass
class Words:
    """Words of some texts as hashes: ``grams`` by letter, ``words`` by word, ``per_text`` counts."""

    grams: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    per_text: np.ndarray


def read_words(texts: list[str]) -> Words:
    """Split at everything but letters; a letter's gram is itself, the one before and two after."""
    pieces = [text.encode("utf-8", "replace") for text in texts]
    letters = LETTERS[np.frombuffer(b" " + b" ".join(pieces) + b"   ", np.uint8)]
    inside = letters > 0
    places = np.flatnonzero(inside)
    codes = letters.astype(np.uint32)
    third = codes[places + 1]
    grams = (codes[places] * np.uint32(0x9E3779B1) ^ codes[places - 1] * np.uint32(0x85EBCA6B)
             ^ third * np.uint32(0xC2B2AE35) ^ codes[places + 2] * (third > 0) * np.uint32(0x27D4EB2F))
    grams = (grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    starts = np.flatnonzero(~inside[places - 1])
    sums = np.add.reduceat(grams, starts, dtype=np.uint32) if len(starts) else np.zeros(0, np.uint32)
    words = (sums ^ sums >> np.uint32(13)) * np.uint32(0x297A2D39) >> np.uint32(32 - WORD_BITS)
    begins = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    return Words(grams >> np.uint32(32 - GRAM_BITS), starts, words, np.diff(np.searchsorted(places[starts], begins + 1)))


def windows(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of every window, its valid places, and its text; texts without words have none."""
    counts = np.where(per_text > 0, 1 + -(-np.maximum(per_text - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(per_text)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    size, first = per_text[text], (np.cumsum(per_text) - per_text)[text]
    start = np.minimum(nth * STRIDE, np.maximum(size - WINDOW, 0))
    place = start[:, None] + np.arange(WINDOW)
    valid = place < size[:, None]
    return np.where(valid, place + first[:, None], per_text.sum()), valid, text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ToxicityModel:
    """Evidence tables for letter groups and words, the network's weights, and its calibration."""

    grams: np.ndarray
    words: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    scale: tuple[float, float] = (1.0, 0.0)

    def inputs(self, read: Words) -> np.ndarray:
        """Per word: sum and peak of its letters' evidence, its own evidence, and a constant."""
        out = np.zeros((len(read.words) + 1, INPUTS), np.float32)
        if len(read.words):
            letters = self.grams[read.grams]
            out[:-1, 0] = np.add.reduceat(letters, read.starts) / 4
            out[:-1, 1] = np.maximum.reduceat(letters, read.starts)
            out[:-1, 2] = self.words[read.words]
            out[:-1, 3] = 1
        return out

    def forward(self, inputs: np.ndarray, places: np.ndarray, valid: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window: both directions, then attention over the places."""
        w, size = self.weights, len(places)
        states = np.zeros((size, WINDOW, 2 * UNITS), np.float32)
        for d, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
            fed, h = inputs @ w[f"x{d}"] + w[f"b{d}"], np.zeros((size, UNITS), np.float32)
            for t in order:
                p, q = fed[places[:, t]], h @ w[f"h{d}"]
                gates = sigmoid(p[:, :2 * UNITS] + q[:, :2 * UNITS])
                r, z = gates[:, :UNITS], gates[:, UNITS:]
                n = np.tanh(p[:, 2 * UNITS:] + r * q[:, 2 * UNITS:])
                new = n + z * (h - n)
                if keep is not None:
                    keep.append((d, t, h, r, z, n, q[:, 2 * UNITS:]))
                h = states[:, t, d * UNITS:(d + 1) * UNITS] = new
        scores = np.where(valid, states @ w["attend"], -1e9)
        share = np.exp(scores - scores.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", share, states)
        if keep is not None:
            keep.append((states, share, pooled))
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, inputs: np.ndarray, places: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, back through attention and time."""
        w, keep = self.weights, []
        error = (sigmoid(self.forward(inputs, places, valid, keep)) - labels) / len(labels)
        states, share, pooled = keep.pop()
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["bias"] = pooled.T @ error, np.array([error.sum()], np.float32)
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("bth,bh->bt", states, to_pooled)
        to_scores = share * (to_share - (share * to_share).sum(1, keepdims=True))
        grads["attend"] = np.einsum("bt,bth->h", to_scores, states)
        to_states = share[:, :, None] * to_pooled[:, None] + to_scores[:, :, None] * w["attend"]
        back = np.zeros((len(places), UNITS), np.float32)
        for n_step, (d, t, h, r, z, n, q) in enumerate(reversed(keep)):
            if n_step == WINDOW:
                back = np.zeros_like(back)
            to_h = back + to_states[:, t, d * UNITS:(d + 1) * UNITS]
            to_n = to_h * (1 - z) * (1 - n * n)
            to_z, to_r = to_h * (h - n) * z * (1 - z), to_n * q * r * (1 - r)
            to_p, to_q = np.hstack([to_r, to_z, to_n]), np.hstack([to_r, to_z, to_n * r])
            grads[f"x{d}"] += inputs[places[:, t]].T @ to_p
            grads[f"b{d}"] += to_p.sum(0)
            grads[f"h{d}"] += h.T @ to_q
            back = to_h * z + to_q @ w[f"h{d}"].T
        return grads

    def peaks(self, texts: list[str]) -> np.ndarray:
        """The highest window logit of each text; texts without words get a low one."""
        read = read_words(texts)
        return self.peaks_of(self.inputs(read), *windows(read.per_text), len(texts))

    def peaks_of(self, inputs: np.ndarray, places: np.ndarray, valid: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
        best = np.full(size, -10.0, np.float32)
        for at in range(0, len(text), 4096):
            part = slice(at, at + 4096)
            np.maximum.at(best, text[part], self.forward(inputs, places[part], valid[part]))
        return best

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.scale[0] * self.peaks(texts).astype(float) + self.scale[1])


def evidence(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each letter group and word, by the number of texts of either label that have it."""
    counts = [np.zeros((2, 1 << GRAM_BITS)), np.zeros((2, 1 << WORD_BITS))]
    for text, label in zip(texts, labels):
        read = read_words([text])
        for count, found in zip(counts, (read.grams, read.words)):
            count[int(label), np.unique(found)] += 1
    sizes = np.bincount(labels.astype(int), minlength=2)
    smooth = 2.0
    return tuple(np.log((c[1] + smooth * sizes[1] / sizes.sum()) / sizes[1] / ((c[0] + smooth * sizes[0] / sizes.sum()) / sizes[0])).astype(np.float32)
                 for c in counts)


def fit(texts: list[str], labels: np.ndarray, batches: int = 250, seed: int = 5) -> ToxicityModel:
    """Fit on labelled texts; without texts of both labels, all scores are the share of toxic ones.

    The network trains on each half of the texts with the evidence of the other half, so that
    it learns how far evidence from other texts can be trusted; scoring uses that of all.
    A toxic text need not be toxic throughout, so in each pass it teaches by its highest
    window; other texts teach by their highest and by a random one.
    """
    rng, labels = np.random.default_rng(seed), np.asarray(labels)
    model = ToxicityModel(np.zeros(1 << GRAM_BITS, np.float32), np.zeros(1 << WORD_BITS, np.float32), start_weights(rng))
    sizes = np.bincount(labels.astype(int), minlength=2)
    if sizes.min() < 2:
        model.scale = (0.0, float(np.log((sizes[1] + 0.5) / (sizes[0] + 0.5))))
        return model
    half = np.zeros(len(texts), bool)
    for label in (0, 1):
        half[np.flatnonzero(labels == label)[::2]] = True
    parts = []
    for own in (half, ~half):
        model.grams, model.words = evidence([t for t, mine in zip(texts, own) if not mine], labels[~own])
        cut, size, last = [], 0, np.flatnonzero(own)[-1]
        for n in np.flatnonzero(own):
            cut.append(n)
            size += len(texts[n])
            if size > CHARS or n == last:
                read = read_words([texts[i] for i in cut])
                places, valid, text_of = windows(read.per_text)
                parts.append((model.inputs(read), places.astype(np.int32), valid, text_of, labels[cut]))
                cut, size = [], 0
    moments, step = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.weights.items()}, 0
    while step < batches and any(len(part[3]) for part in parts):
        for inputs, places, valid, text_of, truth in parts:
            if not len(text_of):
                continue
            logits = np.concatenate([model.forward(inputs, places[i:i + 4096], valid[i:i + 4096]) for i in range(0, len(places), 4096)])
            order = np.lexsort((-logits, text_of))
            top = order[np.flatnonzero(np.diff(text_of[order], prepend=-1))]
            clean = np.flatnonzero(truth[text_of] == 0)
            chosen = np.concatenate([top, rng.choice(clean, min(len(clean), len(top)), replace=False)])
            rng.shuffle(chosen)
            for at in range(0, len(chosen), 128):
                pick = chosen[at:at + 128]
                step += 1
                for k, g in model.gradients(inputs, places[pick], valid[pick], truth[text_of[pick]]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    model.weights[k] -= (0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    peaks = [(model.peaks_of(*part[:4], len(part[4])), part[4]) for part in parts]
    model.scale = calibrated(*map(np.concatenate, zip(*peaks)))
    model.grams, model.words = evidence(texts, labels)
    return model


def start_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"attend": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
    for d in (0, 1):
        weights |= {f"x{d}": draw(INPUTS, 3 * UNITS), f"h{d}": draw(UNITS, 3 * UNITS), f"b{d}": np.zeros(3 * UNITS, np.float32)}
    return weights


def calibrated(peaks: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the highest logits probabilities, with a slight pull to slope 1."""
    x = np.stack([peaks, np.ones_like(peaks)]).astype(float)
    w, pull = np.array([1.0, 0.0]), np.diag([1.0, 0.01])
    for _ in range(25):
        p = sigmoid(w @ x)
        w = w - np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + pull, x @ (p - labels) + pull @ (w - [1.0, 0.0]))
    return float(w[0]), float(w[1])


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum; their labels are for tests only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of either label, of up to 20,000 characters.

    They are those whose ids hash lowest, without the held-out third. Every other part of the
    work covers all rows. ``labels`` has doc_id and toxic (0 or 1).
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for x in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= 20_000)
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").toPandas().sort_values("doc_id", kind="stable"))
    if rows.empty:
        return fit([], np.zeros(0))
    return fit(list(rows["text"]), rows["toxic"].to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, by its most toxic window; null counts as empty.

    All windows of the whole text count, each overlapping the next by half. Texts without
    letters get the score of a text without any sign. Equal texts get equal scores.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            sizes = np.cumsum([len(t) for t in texts]) // CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
            yield pd.Series(np.concatenate([model.score(texts[a:b]) for a, b in zip(cuts, cuts[1:])] or [[]]))

    return score(text)
