"""Secrets in documents: fixed patterns, and a conditional random field for what they miss.

The field tags every piece of a text as part of a secret or not, from its shape, the words
and marks before it and features of the whole text. A piece is a run of characters without
blanks, cut after quotes, colons and equals signs. The field is trained on a sample of the
corpus in which the patterns' findings are the labels, so it learns how secrets look and where
they stand, and then finds those that no pattern covers.

A piece's share of the scores depends on the piece alone and is worked out once per batch.
Where a score is so low that no neighbours could turn the tag, the piece is outside for
certain, and decoding the stretches between such pieces gives the same tags as decoding the
whole text.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import add_columns
from quarry.llm.crf import Adam, gradients, viterbi
from quarry.llm.samples import training_texts
from quarry.llm.spans import Span, add_new, columns
from quarry.sources.tables import read_table, spread_for_parsing

KINDS = ("assign", "access", "hex")
#: Expected number of documents from which the field is trained.
TRAINING_DOCUMENTS = 10_000
FEATURES = 1 << 16
#: Pieces in a training window, and the most windows with secrets, with unusual pieces and of others.
WINDOW = 16
TRAINING_WINDOWS = 500

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_PIECE = re.compile(r"""(?=\S)["'`]*[^\s"'`=:]*["'`=:]*""")
_CREDENTIAL = re.compile(r"passw|passphrase|pwd|secret(?!ar)|token|(?<![a-z])key|api_?key|credential|authori[sz]ation|bearer", re.I)
_SET = re.compile(r"""[:=]["'`]*$""")
_DIGITS, _UPPER, _LOWER = re.compile("[0-9]+"), re.compile("[A-Z]+"), re.compile("[^\\W\\d_A-Z]+")
_NOT_HEX, _WORD, _WORD_CHAR = re.compile("[^0-9a-f]"), re.compile(r"[^\W\d_]+"), re.compile(r"\w")
_PLAIN = re.compile(r"\W*[^\W\d_][^\W\d_A-Z]*\W*")
_UNUSUAL = re.compile(r"\d|\w[^\w\s]+\w")
QUOTES = frozenset("\"'`")
#: The features of every piece, and of one that is set as a credential.
EVERY, VALUE = [zlib.crc32(b"") % FEATURES], [zlib.crc32(b"value") % FEATURES]


def _assigned(text: str) -> list[re.Match]:
    return [m for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]


def base_spans(text: str) -> list[Span]:
    """What the patterns find, as (kind, start, end)."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _assigned(text)]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _hashed(names: list[str]) -> list[int]:
    return [zlib.crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names]


def _form(piece: str) -> tuple:
    """What a piece looks like: quote, shape, length, part of digits, and whether it is hexadecimal."""
    if piece.isalpha() and piece.islower():
        return False, "a", len(piece), 0, False
    value = piece.strip("\"'`")
    digits = sum(map(str.isdigit, value))
    shape = _LOWER.sub("a", _UPPER.sub("A", _DIGITS.sub("0", value) if digits else value))
    return piece[0] in QUOTES, shape[:12], min(len(value), 24), digits * 5 // max(1, len(value)), 0 < digits < len(value) and not _NOT_HEX.search(value)


def _form_features(form: tuple) -> list[int]:
    quote, shape, size, digits, hexadecimal = form
    return _hashed([f"s{shape}", *["quote"] * quote, *["hex"] * hexadecimal, *[f"d{digits}"] * (digits > 0), *[f"l{n}" for n in (12, 20) if size >= n],
                    *["mixed"] * (len(shape) >= 6)])


def _next_features(piece: str) -> list[int]:
    """Features that a piece gives to the next one: its last word, and a mark at its end."""
    if piece.isalpha():
        return _hashed([f"w{piece[-40:].lower()}"])
    return _hashed([f"w{w.lower()}" for w in _WORD.findall(piece[-40:])[-1:]] + [f"m{piece[-1]}"] * (not piece[-1].isalnum() and _SET.search(piece) is None))


def _context(piece: str) -> tuple[bool, bool, bool, bool]:
    """Whether a piece names a credential, ends in a colon or equals sign, is marks only, and is a plain word."""
    named, plain = _CREDENTIAL.search(piece) is not None, _PLAIN.fullmatch(piece) is not None
    return (named, False, False, plain) if piece.isalnum() else (
        named, _SET.search(piece) is not None, _WORD_CHAR.search(piece) is None, plain)


def _is_value(context: np.ndarray) -> np.ndarray:
    """Which pieces are set as a credential: ``password: x1``, ``password = x1``, ``Authorization: Basic x1``.

    A plain word there (``the secret: nobody came``) is judged without this sign.
    """
    named, sets, mark, plain = np.concatenate([np.zeros((2, 4), bool), context.astype(bool)]).T
    given = named & sets
    return (given[1:-1] | named[:-2] & (sets & mark)[1:-1] | given[:-2] & plain[1:-1]) & ~(mark | plain)[2:]


def _whole_text(text: str) -> list[int]:
    marks = sum(text.count(c) for c in "{}=;")
    return _hashed([f"t{min(int(100 * marks / len(text)), 5)}", f"n{len(str(len(text)))}"])


def _examples(texts: list[str]) -> list[tuple[list[tuple[list[int], ...]], np.ndarray]]:
    """Training windows with secrets, with unusual pieces, and others: features of form, place and text, and tags."""
    groups: list[list] = [[], [], []]
    for text in texts:
        secrets = [m.span(2) for m in _assigned(text or "")] + [s[1:] for s in base_spans(text or "") if s[0] != "assign"]
        if not text or not secrets and all(len(g) >= TRAINING_WINDOWS for g in groups[1:]):
            continue
        places = [m.span() for m in _PIECE.finditer(text)]
        pieces, tags = [text[a:b] for a, b in places], np.zeros(len(places), int)
        starts = np.array([a for a, _ in places])
        for start, end in secrets:
            tags[np.searchsorted(starts, start, "right") - 1:np.searchsorted(starts, end)] = 1
        value = np.zeros(len(pieces), bool)
        if _CREDENTIAL.search(text):
            value = _is_value(np.array([_context(p) for p in pieces]).reshape(-1, 4))
        whole, taken = _whole_text(text), [0, 0, 0]
        for first in range(0, len(pieces), WINDOW):
            part = slice(first, first + WINDOW)
            if (value[part] & (tags[part] == 0)).any():
                continue  # what may be a credential that no pattern covers is no example of other text
            kind = 0 if tags[part].any() else 1 if _UNUSUAL.search(text, places[first][0], places[part][-1][1]) else 2
            taken[kind] += 1
            if taken[kind] <= 8 and len(groups[kind]) < TRAINING_WINDOWS:
                before = [_next_features(pieces[i - 1]) if i else [] for i in range(first, min(first + WINDOW, len(pieces)))]
                groups[kind].append(([(_form_features(_form(p)), b + VALUE * bool(v), whole)
                                      for p, b, v in zip(pieces[part], before, value[part])], tags[part]))
    return [x for g in groups for x in g] if groups[0] else []


def train(texts: list[str], steps: int = 150) -> dict[str, np.ndarray]:
    """Fit the field on texts labelled by the patterns."""
    examples = _examples(texts)
    weights = {"tag": np.zeros(FEATURES), "move": np.zeros((2, 2))}
    weights["tag"][EVERY] = -1.0 if examples else -100.0  # without an example of a secret none is found
    if not examples:
        return weights
    lengths = np.array([len(w) for w, _ in examples])
    labels = np.zeros((len(examples), WINDOW), int)
    for i, (_, tags) in enumerate(examples):
        labels[i, :len(tags)] = tags
    entries = np.array([(i * WINDOW + j, f, side) for i, (w, _) in enumerate(examples) for j, sides in enumerate(w)
                        for side, features in enumerate((*sides, EVERY)) for f in features])
    row, index, side = entries.T
    rng, optimizer = np.random.default_rng(1), Adam(weights, 0.1)
    scores = np.zeros((labels.size, 2))
    for _ in range(steps):
        shown = rng.random((labels.size, 4)) < (0.7, 0.7, 0.3, 1)  # any sign is missing at times, so that each alone can tell a secret
        seen = shown[row, side]
        scores[:, 1] = np.bincount(row, weights["tag"][index] * seen, labels.size)
        by_score, by_move = gradients(scores.reshape(*labels.shape, 2), lengths, labels, weights["move"])
        by_tag = np.bincount(index, by_score.reshape(-1, 2)[row, 1] * seen, FEATURES)
        optimizer.step({"tag": by_tag + 1e-4 * weights["tag"], "move": by_move})
    return weights


class PieceScores(dict):
    """Row of ``parts`` by piece: its score for itself and for the next piece, and its context."""

    def __init__(self, weights: dict[str, np.ndarray]):
        super().__init__()
        self.weights, self.parts = weights["tag"], np.empty((1024, 6))
        self.forms: dict[tuple, float] = {}

    def __missing__(self, piece: str) -> int:
        row = len(self)
        if row == len(self.parts):
            self.parts = np.concatenate([self.parts, np.empty_like(self.parts)])
        form = _form(piece)
        if form not in self.forms:
            self.forms[form] = self.weights[_form_features(form)].sum()
        self.parts[row] = self.forms[form], sum(self.weights[f] for f in _next_features(piece)), *_context(piece)
        self[piece] = row
        return row


def _secret_pieces(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Pieces that the best tags of a whole text put in a secret."""
    gain = max(moves[a, 1] - moves[a, 0] + after for a in (0, 1) for after in (0, *(moves[1] - moves[0])))
    unsure = np.flatnonzero(scores >= -gain)
    found: list[int] = []
    for stretch in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
        if len(stretch):
            own = scores[stretch[0]:stretch[-1] + 2]  # with the piece outside that ends the stretch
            found += (stretch[0] + np.flatnonzero(viterbi(np.stack([np.zeros(len(own)), own], axis=1), moves))).tolist()
    return found


def model_spans(text: str, weights: dict[str, np.ndarray], known: PieceScores | None = None) -> list[Span]:
    """Secrets by the field; each runs on to the next blank, or to the quote that closes it."""
    known = PieceScores(weights) if known is None else known
    rows = np.fromiter(map(known.__getitem__, _PIECE.findall(text)), int)
    if not len(rows):
        return []
    parts = known.parts[rows]
    scores = parts[:, 0] + weights["tag"][EVERY + _whole_text(text)].sum() + weights["tag"][VALUE].sum() * _is_value(parts[:, 2:])
    scores[1:] += parts[:-1, 1]
    chosen = _secret_pieces(scores, weights["move"])
    if not chosen:
        return []
    starts, found = [m.start() for m in _PIECE.finditer(text)], []
    for i in chosen:
        start = starts[i]
        while text[start:start + 1] and text[start] in QUOTES:
            start += 1
        quote = text[start - 1] if start and text[start - 1] in QUOTES else ""
        end = re.compile(rf"[^\s{quote}]*").match(text, start).end()
        if end > start and (not found or start >= found[-1][2]):
            found.append(("secret", start, end))
    return found


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the secrets of every whole text.

    New columns: ``n_assign, n_access, n_hex`` count the patterns' findings, ``base_sha256``
    digests their spans, and ``spans`` lists all spans as ``kind:start:end``, those of the
    field as kind ``secret``. Offsets are code points. A null text is empty. Input columns
    named like new ones are replaced.
    """
    texts = docs.select(F.col(text).alias("text"))
    sample = training_texts(texts, TRAINING_DOCUMENTS, docs.count()).toArrow()
    weights = docs.sparkSession.sparkContext.broadcast(train(sample.column("text").to_pylist()))

    def scan(column: pa.Array) -> dict:
        base, every, known = [], [], PieceScores(weights.value)
        for value in column:
            value = value.as_py() or ""
            base.append(base_spans(value))
            every.append(add_new(base[-1], model_spans(value, weights.value, known)))
        return columns(base, every, KINDS)

    fields = "n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING"
    return add_columns(spread_for_parsing(docs), text, fields, scan, keep)


def document_secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
