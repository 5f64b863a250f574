"""Personal data: validated patterns, and a semi-Markov conditional random field beside them."""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Credentials that the field learns from: access key ids and assigned secrets.
SECRET = re.compile(r"AKIA[0-9A-Z]{16}\b|\b(?:password|passwd|secret|token|api_key)\s?=\s?\"?[0-9A-Za-z_-]{12,80}\"?")
TRIGGER = re.compile(r"[0-9@]\S*")
LONGEST, ATOMS = 80, 5  # of an entity: characters, and runs of characters without white space

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits)))
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from each @ so that long runs of letters cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end, "email"
        else:
            end = max(end, at + 1)
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans whose form and check digits prove their kind; each kind for itself, without retries."""
    spans = list(emails(text))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((*found.span(), "ip"))
    for found in CARD.finditer(text):
        if 12 <= len(digits := digits_of(found[0])) <= 19 and luhn(digits):
            spans.append((*found.span(), "card"))
    for found in PHONE.finditer(text):
        if 9 <= len(digits_of(found[0])) <= 15:
            spans.append((*found.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring atoms around a digit or an @; nowhere else can an entity lie.

    An atom is a run of characters without white space. An island also holds the two atoms
    before each trigger, since an entity may begin with words (``token = "..."``).
    """
    island: list[tuple[int, int]] = []
    for found in TRIGGER.finditer(text):
        start, floor, new = found.start(), island[-1][1] if island else 0, []
        while start > floor and not text[start - 1].isspace():
            start -= 1
        new.append((start, found.end()))
        for _ in range(2):
            stop = start - 1
            if stop <= floor or text[stop] != " " or text[stop - 1].isspace():
                break
            start = stop
            while start > floor and stop - start < LONGEST and not text[start - 1].isspace():
                start -= 1
            new.append((start, stop))
        new.reverse()
        if island and (new[0][0] > floor + 1 or len(island) > 400):
            yield island
            island = []
        island += new
    if island:
        yield island


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation of the sentence around it."""
    while end > start and text[end - 1] in ".,;:!?)'|":
        end -= 1
    while start < end and text[start] in ",;:'|":
        start += 1
    return start, end


def features(text: str, start: int, end: int) -> list[str]:
    """What a whole candidate span shows; a tagger of single words could not see most of it."""
    span = text[start:end]
    digits = digits_of(span)
    shape = re.sub(r"9{3,}", "9*", re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", span)))[:24]
    named = re.match(r"(\w+)\s?=\s?", span)
    found = [
        f"shape {shape}", f"digits {min(len(digits), 20)}", f"length {min(len(span) // 4, 16)}",
        f"begins {'9' if span[:1].isdigit() else 'a' if span[:1].isalpha() else span[:1]}",
        f"ends {'9' if span[-1:].isdigit() else 'a' if span[-1:].isalpha() else span[-1:]}",
        f"spaces {span.count(' ')}", f"@ {span.count('@')} . {min(span.count('.'), 4)}",
    ]
    if 12 <= len(digits) <= 19:
        found.append(f"luhn {luhn(digits)}")
    if named:
        found.append(f"named {named[1].lower()}")
    code = max(re.findall(r"[0-9A-Za-z]+", span), key=len, default="")
    if len(code) >= 12 and not code.isdigit():
        kinds = re.sub(r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", code))))
        found += [f"code of {''.join(sorted(set(kinds)))} changing {min(len(kinds), 8)}", f"code fills {8 * len(code) // len(span)} of 8"]
    return found


def candidates(text: str, atoms: list[tuple[int, int]], last: int) -> Iterator[tuple[int, int, int]]:
    """(first atom, start, end) of each span of up to five atoms that ends with atom ``last``."""
    for first in range(last, max(-1, last - ATOMS), -1):
        if first < last and atoms[first + 1][0] - atoms[first][1] != 1:
            return
        start, end = trimmed(text, atoms[first][0], atoms[last][1])
        if end - start > LONGEST:
            return
        if end > start:
            yield first, start, end


class SemiMarkovField:
    """Scores each way to cut an island into entities of some kind and other atoms."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def scores(self, text: str, atoms: list[tuple[int, int]]) -> list[list[tuple[int, int, int, list[str], dict[str, float]]]]:
        get = self.weights.get
        table = []
        for last in range(len(atoms)):
            row = []
            for first, start, end in candidates(text, atoms, last):
                found = features(text, start, end)
                row.append((first, start, end, found, {k: sum(get((k, f), 0.0) for f in found) - 2.0 for k in KINDS}))
            table.append(row)
        return table

    def best(self, text: str, atoms: list[tuple[int, int]], margin: float = 0.0) -> list[Span]:
        """Boundaries and kinds of the best cut; an entity has to beat its atoms by ``margin``."""
        total, back = [0.0], []
        for last, row in enumerate(self.scores(text, atoms)):
            choice, come = total[last], None
            for first, start, end, _, by_kind in row:
                kind = max(by_kind, key=by_kind.get)
                if (score := total[first] + by_kind[kind] - margin) > choice:
                    choice, come = score, (first, (start, end, kind))
            total.append(choice)
            back.append(come)
        spans, at = [], len(atoms)
        while at:
            at, span = back[at - 1] or (at - 1, None)
            if span:
                spans.append(span)
        return spans[::-1]

    def learn(self, text: str, atoms: list[tuple[int, int]], truth: set[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the true cut, by the forward-backward sums."""
        table, size = self.scores(text, atoms), len(atoms)
        join = lambda xs: (m := max(xs)) + math.log(sum(math.exp(x - m) for x in xs))
        ahead = [0.0]
        for last, row in enumerate(table):
            ahead.append(join([ahead[last], *(ahead[first] + s for first, _, _, _, k in row for s in k.values())]))
        after: list[list[float]] = [[] for _ in range(size)] + [[0.0]]
        behind = [0.0] * (size + 1)
        for last in range(size - 1, -1, -1):
            behind[last + 1] = join(after[last + 1])
            after[last].append(behind[last + 1])
            for first, _, _, _, k in table[last]:
                after[first] += [behind[last + 1] + s for s in k.values()]
        for last, row in enumerate(table):
            for first, start, end, found, by_kind in row:
                for kind, score in by_kind.items():
                    step = ((start, end, kind) in truth) - math.exp(min(0.0, ahead[first] + score + behind[last + 1] - ahead[-1]))
                    if abs(step) > 1e-3:
                        for f in found:
                            self.weights[kind, f] += rate * step


def made_up_credential(rng: random.Random) -> str:
    """An invented credential of some usual form: a key id, a prefixed token, a hash or an assigned secret."""
    draw = lambda letters, size: "".join(rng.choices(letters, k=size))
    upper, mixed = string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
    value = rng.choice([
        lambda: rng.choice(["AKIA", "ASIA", "AIDA", ""]) + draw(upper, rng.randint(14, 20)),
        lambda: rng.choice(["ghp_", "sk-", "xoxb-", "key-", ""]) + draw(mixed, rng.randint(20, 44)),
        lambda: draw("0123456789abcdef", rng.choice([20, 32, 40, 64])),
    ])()
    name = rng.choice(["password", "passwd", "secret", "token", "api_key", "access_key", "auth"])
    return rng.choice([value, value, f"{name}={value}", f'{name} = "{value}"'])


def with_credentials(text: str, rng: random.Random) -> tuple[str, set[Span]]:
    """The text with invented credentials between its words, and where they stand."""
    parts, truth, size = [], set(), 0
    for n, word in enumerate(text.split(" ")):
        if n and rng.random() < 0.02:
            secret = made_up_credential(rng)
            truth.add((size, size + len(secret), "secret"))
            parts.append(secret)
            size += len(secret) + 1
        parts.append(word)
        size += len(word) + 1
    return " ".join(parts), truth


def train(docs: DataFrame, sample: int = 1500, rounds: int = 4) -> SemiMarkovField:
    """Fit the field on at most ``sample`` documents of up to 20,000 characters.

    They are those with a digit or an @ whose ids hash lowest. The validated patterns and the
    form of known credentials label them. Invented credentials of many forms are put between
    their words, so that the field knows more forms than the documents happen to hold.
    """
    usable = docs.where(F.length("text").between(1, 20_000) & F.col("text").rlike("[0-9@]"))
    picked = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = usable.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi").toPandas().sort_values(["doc_id", "text"])
    field, rng = SemiMarkovField(), random.Random(7)
    for turn in range(rounds):
        for text in rows["text"].head(sample):
            text, invented = with_credentials(text, rng)
            found = [*pattern_spans(text), *((*trimmed(text, *m.span()), "secret") for m in SECRET.finditer(text))]
            truth = invented | {s for s in found if all(s[1] <= a or s[0] >= b for a, b, _ in invented)}
            for atoms in islands(text):
                field.learn(text, atoms, truth, 0.3 / (1 + turn))
    return field


def find_personal_data(docs: DataFrame, field: SemiMarkovField | None = None, margin: float = 1.0) -> DataFrame:
    """Spans of personal data per document: doc_id, spans (array of start, end, kind, proven).

    Proven spans come from validated patterns and always stay; they may overlap between kinds.
    The field adds spans that touch none of them. Offsets are code points, end exclusive.
    Null and empty texts have no spans. Each row gives one row, also where it repeats another
    or doc_id is null; extra columns are ignored.
    """
    weights = dict((field or train(docs)).weights)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = SemiMarkovField()
        model.weights.update(weights)
        for frame in slices(frames):
            found = []
            for text in frame["text"]:
                text = text or ""
                proven = pattern_spans(text)
                spans = [(a, b, kind, True) for a, b, kind in proven]
                starts, reached = [s[0] for s in proven], list(accumulate((s[1] for s in proven), max))
                for atoms in islands(text):
                    near = proven[bisect_right(reached, atoms[0][0]):bisect_left(starts, atoms[-1][1])]
                    spans += [(*s, False) for s in model.best(text, atoms, margin)
                              if all(s[1] <= a or s[0] >= b for a, b, _ in near)]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([dict(zip(("start", "end", "kind", "proven"), s)) for s in spans])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": found})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, spans array<struct<start: int, end: int, kind: string, proven: boolean>>")
