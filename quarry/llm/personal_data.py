"""Personal data in documents: fixed patterns, and a character-level neural tagger.

The tagger is a bidirectional LSTM whose outputs are the tag scores of a conditional random
field. It is trained in numpy on windows labelled by the patterns' spans, an equal share
around spans of each kind and the rest from other places, and then finds forms that the
patterns miss.

Every kind of data here holds a digit or an at sign, so only windows around these characters
are read; the rest of a text cannot hold any. Windows overlap by half. Where they do, their
scores are averaged, and each stretch of joined windows is decoded as one sequence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import add_columns
from quarry.llm.crf import Adam, gradients, viterbi
from quarry.llm.spans import Span, add_new, columns
from quarry.sources.tables import read_table, spread_for_parsing

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
HALF = WINDOW // 2
HIDDEN = 16
#: Most training windows around spans of each kind, and around other digits and at signs.
TRAINING_WINDOWS = 300
#: Most training windows of each of these groups from one text.
WINDOWS_OF_TEXT = 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")

#: Character classes: marks by themselves, digits, lower case, capitals, blanks, the rest.
_MARKS = "@.+-()_,:/%"
CLASSES = len(_MARKS) + 5


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[Span]:
    """What the patterns find, as (kind, start, end)."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _class_table() -> np.ndarray:
    table = np.full(128, CLASSES - 1)
    table[[*range(0x30, 0x3A)]] = len(_MARKS)
    table[[*range(0x61, 0x7B)]] = len(_MARKS) + 1
    table[[*range(0x41, 0x5B)]] = len(_MARKS) + 2
    table[[0x20, *range(0x09, 0x0E)]] = len(_MARKS) + 3
    for i, mark in enumerate(_MARKS):
        table[ord(mark)] = i
    return table


_TABLE = _class_table()


def _classes(piece: str, size: int) -> np.ndarray:
    codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.full(size, CLASSES - 1)
    classes[:len(codes)] = np.where(codes < 128, _TABLE[np.minimum(codes, 127)], CLASSES - 1)
    return classes


def _stretches(text: str) -> list[tuple[int, int]]:
    """First and last half-window of every stretch to read: those with triggers, and one around."""
    found: list[list[int]] = []
    for block in dict.fromkeys(m.start() // HALF for m in _TRIGGER.finditer(text)):
        if found and block - 1 <= found[-1][1] + 1:
            found[-1][1] = block + 1
        else:
            found.append([max(0, block - 1), block + 1])
    return [(a, b) for a, b in found]


def _windows(text: str) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Character classes (n, WINDOW), and for each stretch its start, first window and windows."""
    stretches, windows = [], []
    for first, last in _stretches(text):
        piece = text[first * HALF:(last + 1) * HALF]
        classes = _classes(piece, (last - first + 1) * HALF)
        stretches.append((first * HALF, len(windows), last - first))
        windows += [classes[i * HALF:i * HALF + WINDOW] for i in range(last - first)]
    return np.array(windows, int).reshape(-1, WINDOW), stretches


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(chars: np.ndarray, w: dict[str, np.ndarray], side: str, memory: list | None = None) -> np.ndarray:
    """Hidden states (time, n, HIDDEN) over character classes (time, n)."""
    n = chars.shape[1]
    hidden, cell = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    out = np.empty((len(chars), n, HIDDEN), np.float32)
    for t, now in enumerate(chars):
        gates = w[side + "in"][now] + hidden @ w[side + "rec"]
        three = _sigmoid(gates[:, :3 * HIDDEN])
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, old = hidden, cell
        cell = three[:, :HIDDEN] * old + three[:, HIDDEN:2 * HIDDEN] * new
        squashed = np.tanh(cell)
        hidden = three[:, 2 * HIDDEN:] * squashed
        out[t] = hidden
        if memory is not None:
            memory.append((now, before, old, three, new, squashed))
    return out


def _lstm_back(error: np.ndarray, memory: list, w: dict, side: str, gradient: dict) -> None:
    """Back-propagation through time; adds to ``gradient``."""
    into, recurrent = np.zeros_like(w[side + "in"]), np.zeros_like(w[side + "rec"])
    later_h, later_c = np.zeros_like(error[0]), np.zeros_like(error[0])
    for t in range(len(memory) - 1, -1, -1):
        now, before, old, three, new, squashed = memory[t]
        forget, enter, leave = np.split(three, 3, axis=1)
        h = error[t] + later_h
        c = later_c + h * leave * (1 - squashed ** 2)
        gates = np.concatenate([c * old * forget * (1 - forget), c * new * enter * (1 - enter),
                                h * squashed * leave * (1 - leave), c * enter * (1 - new ** 2)], axis=1)
        np.add.at(into, now, gates)
        recurrent += before.T @ gates
        later_h, later_c = gates @ w[side + "rec"].T, c * forget
    gradient[side + "in"], gradient[side + "rec"] = into, recurrent


def _scores(windows: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Tag scores (n, WINDOW, tags)."""
    chars = windows.T
    states = np.concatenate([_lstm(chars, w, "f"), _lstm(chars[::-1], w, "b")[::-1]], axis=2)
    return (states @ w["out"] + w["bias"]).transpose(1, 0, 2)


def training_windows(texts: Iterable[str]) -> dict[tuple[int, int], tuple[int, bytes, bytes]]:
    """Order, character classes and tags of a training window by (tag, place).

    Tag 0 stands for windows without a span. Each place takes the window of least order, a
    hash of the window, so copies count once and the choice does not depend on how the texts
    are dealt out.
    """
    chosen: dict[tuple[int, int], tuple[int, bytes, bytes]] = {}
    for text in texts:
        if not text or not _TRIGGER.search(text):
            continue
        spans = base_spans(text)
        starts: dict[int, list[int]] = {}
        for kind, start, _ in spans:
            starts.setdefault(KINDS.index(kind) + 1, []).append(start)
        starts[0] = [m.start() for m in islice(_TRIGGER.finditer(text), 100 * WINDOWS_OF_TEXT)]
        for tag, found in starts.items():
            taken = 0
            for at in found[::max(1, len(found) // (4 * WINDOWS_OF_TEXT))]:
                first = max(0, at // HALF - at % 2) * HALF  # the span begins in either half
                inside = [s for s in spans if s[1] < first + WINDOW and s[2] > first]
                if tag == 0 and inside:
                    continue
                labels = np.zeros(WINDOW, np.uint8)
                for kind, start, end in inside:
                    labels[max(0, start - first):end - first] = KINDS.index(kind) + 1
                classes = _classes(text[first:first + WINDOW], WINDOW).astype(np.uint8).tobytes()
                order = int.from_bytes(hashlib.blake2b(classes, digest_size=8).digest(), "little") >> 1
                key, window = (tag, order % TRAINING_WINDOWS), (order, classes, labels.tobytes())
                chosen[key] = min(chosen.get(key, window), window)
                taken += 1
                if taken == WINDOWS_OF_TEXT:
                    break
    return chosen


def train(texts: list[str], steps: int = 250) -> dict[str, np.ndarray]:
    """Fit the tagger on texts labelled by the patterns' spans."""
    return fit([w[1:] for _, w in sorted(training_windows(texts).items())], steps)


def fit(examples: list[tuple[bytes, bytes]], steps: int = 250, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the tagger on windows of character classes and tags."""
    rng = np.random.default_rng(seed)
    size = len(KINDS) + 1
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = {"fin": normal(CLASSES, 4 * HIDDEN), "bin": normal(CLASSES, 4 * HIDDEN), "frec": normal(HIDDEN, 4 * HIDDEN),
         "brec": normal(HIDDEN, 4 * HIDDEN), "out": normal(2 * HIDDEN, size), "bias": np.zeros(size, np.float32),
         "move": np.zeros((size, size), np.float32)}
    w["bias"][0] = 1
    if not examples:
        return w
    every, labels = (np.frombuffer(b"".join(part), np.uint8).reshape(-1, WINDOW).astype(int) for part in zip(*examples))
    optimizer = Adam(w, 0.02)
    for _ in range(steps):
        chosen = rng.integers(0, len(every), 64)
        chars, ahead, behind = every[chosen].T, [], []
        states = np.concatenate([_lstm(chars, w, "f", ahead), _lstm(chars[::-1], w, "b", behind)[::-1]], axis=2)
        scores = (states @ w["out"] + w["bias"]).transpose(1, 0, 2)
        by_score, by_move = gradients(scores, np.full(len(chosen), WINDOW), labels[chosen], w["move"])
        error = by_score.transpose(1, 0, 2).astype(np.float32)
        gradient = {"out": np.einsum("tnh,tnk->hk", states, error), "bias": error.sum((0, 1)), "move": by_move.astype(np.float32)}
        back = error @ w["out"].T
        _lstm_back(back[:, :, :HIDDEN], ahead, w, "f", gradient)
        _lstm_back(back[::-1, :, HIDDEN:], behind, w, "b", gradient)
        optimizer.step(gradient)
    return w


def model_spans(texts: list[str], w: dict[str, np.ndarray]) -> list[list[Span]]:
    """What the tagger finds in each text; windows of all texts are scored in batches."""
    parts = [_windows(text) for text in texts]
    found: list[list[Span]] = [[] for _ in texts]
    waiting: list[int] = []

    def decode(chosen: list[int]) -> None:
        windows = np.concatenate([parts[i][0] for i in chosen])
        scores = np.concatenate([_scores(windows[i:i + 1024], w) for i in range(0, len(windows), 1024)])
        offset = 0
        for i in chosen:
            for start, first, n in parts[i][1]:
                own = scores[offset + first:offset + first + n]
                joined = np.zeros(((n + 1) * HALF, scores.shape[2]), np.float32)
                joined[:-HALF] += own[:, :HALF].reshape(-1, scores.shape[2])
                joined[HALF:] += own[:, HALF:].reshape(-1, scores.shape[2])
                joined[HALF:-HALF] /= 2
                tags = viterbi(joined[:len(texts[i]) - start], w["move"])
                edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
                for low, high in zip(edges, edges[1:]):
                    if tags[low]:
                        found[i].append((KINDS[tags[low] - 1], start + int(low), start + int(high)))
            offset += len(parts[i][0])

    for i, (windows, _) in enumerate(parts):
        if len(windows):
            waiting.append(i)
        if sum(len(parts[j][0]) for j in waiting[-64:]) >= 4096 or len(waiting) >= 64:
            decode(waiting)
            waiting = []
    if waiting:
        decode(waiting)
    return found


def _plausible(text: str, span: Span) -> bool:
    """Whole values only: an address has its at sign, anything else seven digits or more."""
    value = text[span[1]:span[2]]
    return "@" in value[1:-1] if span[0] == "email" else sum(c.isdigit() for c in value) >= 7


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the personal data of every whole text.

    New columns: ``n_email, n_ip, n_card, n_phone`` count the patterns' findings,
    ``base_sha256`` digests their spans, and ``spans`` lists all spans as ``kind:start:end``
    in code points, with those that the tagger adds. A null text is empty. Input columns
    named like new ones are replaced.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = training_windows(value for batch in batches for value in batch.column(0).to_pylist())
        rows = [{"tag": tag, "place": place, "window": dict(zip(("order", "classes", "tags"), window))}
                for (tag, place), window in chosen.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("tag", pa.int32()), ("place", pa.int32()), ("window", pa.struct(
            [("order", pa.int64()), ("classes", pa.binary()), ("tags", pa.binary())]))]))

    texts = spread_for_parsing(docs.select(F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]")))
    windows = (texts.mapInArrow(choose, "tag INT, place INT, window STRUCT<order: BIGINT, classes: BINARY, tags: BINARY>")
               .groupBy("tag", "place").agg(F.min("window").alias("window")).orderBy("tag", "place").collect())
    examples = [(bytes(r.window.classes), bytes(r.window.tags)) for r in windows]
    weights = docs.sparkSession.sparkContext.broadcast(fit(examples))

    def scan(column: pa.Array) -> dict:
        base, every = [], []
        for start in range(0, len(column), 256):
            values = [v or "" for v in column.slice(start, 256).to_pylist()]
            own = [base_spans(v) if _TRIGGER.search(v) else [] for v in values]
            for value, known, new in zip(values, own, model_spans(values, weights.value)):
                base.append(known)
                every.append(add_new(known, [s for s in new if _plausible(value, s)]))
        return columns(base, every, KINDS)

    fields = ", ".join(f"n_{k} BIGINT" for k in KINDS) + ", base_sha256 STRING, spans STRING"
    return add_columns(spread_for_parsing(docs), text, fields, scan, keep)


def document_personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
