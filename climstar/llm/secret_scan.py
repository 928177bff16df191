"""Find secrets in texts: fixed patterns, and a conditional random field for the rest.

Patterns find assignments (``password = ...``), access keys and long hexadecimal
strings.  The field tags every token of a text as beginning of a secret, inside
or outside, from the token's shape and word, those of the tokens before and after
it, and the text it stands in; the best tags come from Viterbi's algorithm.  It
learns from texts whose secrets the patterns know, with the telling words hidden
half of the time, so that it must also go by shape and context.

A token's part in the scores is worked out once per distinct token.  Viterbi's
algorithm runs over the stretches that could add more as a secret than as plain
text; the other tokens are outside on every best path, so nothing is lost.
"""

from __future__ import annotations

import math
import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.llm.tables import sample_per_label, stored

_KEY = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
                for word in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGN = re.compile(rf"""({_KEY})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")

# A token runs to white space or to a quote that closes a value.
_TOKEN = re.compile(r"""(?:[^\s"'`]++|["'`](?![\s,;:.)\]}>]|\Z))++""")
_HINT = re.compile(rf"{_KEY}|[Bb]earer|[Cc]redential|[Aa]uth|[Kk]ey")
_NAME = re.compile(r"[^\W\d_]++(?!\d)")
_OPENING, _CLOSING = "\"'`([{<,;", ",;.)]}>"
OUTSIDE, BEGIN, INSIDE = range(3)
SLOTS = 1 << 14
EDGE = ""  # stands before the first and after the last token of a text


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret that a pattern finds, leftmost and without overlap within a kind."""
    spans = []
    if ":" in text or "=" in text:
        # A short value uses up its text too, so length is checked after matching.
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _slot(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % SLOTS


_shape_slot = lru_cache(10_000)(_slot)


@lru_cache(10_000)
def _plain_slot(length: int, lower: bool) -> int:
    return _slot(f"plain{min(10, length)}{lower}")


def token_features(token: str, hide_names: bool = False) -> list[int]:
    """Hashed features of a token's shape and word; ``hide_names`` leaves out what tells the name of a secret."""
    core = token.strip("\"'`,;.()[]{}<>")
    hint = bool(_HINT.search(token))
    if not hint and core.isalpha() and (core.islower() or core.istitle()):
        return [_plain_slot(len(core) // 4, core.islower()), _slot("word" + core.lower())]
    digits, letters = sum(map(str.isdigit, core)), sum(map(str.isalpha, core))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", core))[:8]
    names = [f"len{min(10, len(core) // 4)}", f"mix{min(9, 10 * digits // max(1, len(core)))}", f"shape{shape}",
             f"case{core.islower()}{core.isupper()}", f"distinct{4 * len(set(core)) // max(1, len(core))}",
             f"hex{bool(re.fullmatch('[0-9a-fA-F]+', core))}", f"sign{'=' in token}{':' in token}{'@' in token}{'/' in token}",
             f"runs{min(6, len(re.findall('[0-9]+', core)))}letters{min(5, letters // 4)}",
             f"humps{min(3, len(re.findall('[a-z][A-Z]', core)))}", f"quoted{token[:1] in chr(34) + chr(39)}", f"edge{not token}"]
    slots = [_shape_slot(n) for n in names]
    if not (hint and hide_names):
        name = _NAME.match(core)
        slots += [_shape_slot(f"hint{hint}"), _slot(f"word{name[0].lower() if name else ''}")]
    return slots


def text_features(text: str) -> list[int]:
    """Hashed features of a text's length and its number of lines, always two."""
    lines = int(math.log2(1 + text.count("\n")))
    return [_shape_slot(f"size{min(8, len(text) // 1000)}"), _shape_slot(f"lines{min(5, lines)}")]


def _padded(features: list[list[int]]) -> np.ndarray:
    """One row per list; the slot after the last, whose weight is zero, fills them up."""
    width = max(map(len, features))
    return np.array([[*x, *[SLOTS] * (width - len(x))] for x in features])


class _TokenScores(dict):
    """Row number of each token met so far; ``rows`` holds what it adds to its own tags and its neighbours'."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.rows, self.new = np.concatenate([weights, np.zeros((1, 9))]), np.zeros((1024, 9)), []

    def __missing__(self, token: str) -> int:
        self.new.append(token_features(token))
        self[token] = row = len(self)
        return row

    def numbers(self, tokens: list[str]) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if self.new:
            while len(self.rows) < len(self):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            first = len(self) - len(self.new)
            # Plain words have two features and are by far the most.
            for plain in (True, False):
                chosen = [i for i, x in enumerate(self.new) if (len(x) == 2) == plain]
                for start in range(0, len(chosen), 4096):
                    part = chosen[start:start + 4096]
                    self.rows[np.array(part) + first] = self.weights[_padded([self.new[i] for i in part])].sum(1)
            self.new = []
        return found


@dataclass
class SecretTagger:
    """A linear-chain conditional random field over outside, begin and inside.

    A feature has nine weights: for the tags of its own token, of the token after
    it and of the token before it.
    """

    weights: np.ndarray  # SLOTS x 9
    moves: np.ndarray  # from tag x to tag; a text starts as after an outside token
    known: _TokenScores | None = field(default=None, repr=False, compare=False)

    def scores(self, text: str, tokens: list[str]) -> np.ndarray:
        """Score of each tag for every token, moves left aside."""
        if self.known is None or len(self.known) > 150_000:
            self.known = _TokenScores(self.weights)
        at = self.known.numbers([EDGE, *tokens, EDGE])
        rows = self.known.rows
        return (rows[at[1:-1], :3] + rows[at[:-2], 3:6] + rows[at[2:], 6:]
                + self.weights[text_features(text), :3].sum(0))

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi's path; a secret cannot continue where none began."""
        # The most that a token can add to a run of secrets, against outside all through.
        moves = self.moves - self.moves[OUTSIDE, OUTSIDE]
        most = (scores[:, 1:] + moves[:, 1:].max(0)).max(1) - scores[:, OUTSIDE]
        total = np.concatenate([[0.0], np.cumsum(most)])
        best_run = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total)[:-1]
        # Leaving the run may add something too; the rest covers rounding.
        open_at = np.flatnonzero(best_run >= -max(0.0, moves[1:, OUTSIDE].max()) - 1e-6)
        tags = np.zeros(len(scores), int)
        for part in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            if len(part):
                tags[part] = self._path(scores[part], part[-1] + 1 < len(scores))
        return tags

    def _path(self, scores: np.ndarray, outside_follows: bool) -> list[int]:
        best, back = self.moves[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            options = best[:, None] + self.moves
            back.append(options.argmax(0))
            best = options.max(0) + row
        tags = [int((best + self.moves[:, OUTSIDE] * outside_follows).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of every secret that the field sees, without quotes and brackets around it."""
        tokens = _TOKEN.findall(text)
        if not tokens:
            return []
        tags = self.best_tags(self.scores(text, tokens))
        if not tags.any():
            return []
        found: list[tuple[int, int]] = []
        for tag, token in zip(tags.tolist(), _TOKEN.finditer(text)):
            if tag == BEGIN:
                found.append(token.span())
            elif tag == INSIDE:
                found[-1] = found[-1][0], token.end()
        trimmed = []
        for a, b in found:
            a = b - len(text[a:b].lstrip(_OPENING))
            # A closing quote ends the value itself; otherwise the sentence's signs may hang on it.
            trimmed.append((a, b if text[b:b + 1] in ("'", '"', "`") else a + len(text[a:b].rstrip(_CLOSING))))
        return [(a, b) for a, b in trimmed if a < b]


def untrained() -> SecretTagger:
    """A tagger that finds nothing; begin must come before inside."""
    moves = np.zeros((3, 3))
    moves[:, BEGIN] = -4.0
    moves[OUTSIDE, INSIDE] = -1e3
    return SecretTagger(np.zeros((SLOTS, 9)), moves)


def _expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each tag (row, token, tag), and expected number of each move, by the forward-backward algorithm."""
    step, seen = np.exp(moves), np.exp(scores - scores.max(2, keepdims=True))
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    last = np.eye(3)[[OUTSIDE] * len(seen)]
    for i in range(seen.shape[1]):
        last = (last @ step) * seen[:, i]
        forward[:, i] = last = last / last.sum(1, keepdims=True)
    for i in range(seen.shape[1] - 1, 0, -1):
        back = (seen[:, i] * backward[:, i]) @ step.T
        backward[:, i - 1] = back / back.sum(1, keepdims=True)
    tags = forward * backward
    before = np.concatenate([np.eye(3)[[[OUTSIDE]] * len(seen)], forward[:, :-1]], 1)
    pairs = before[..., None] * step * (seen * backward)[:, :, None]
    return tags / tags.sum(2, keepdims=True), (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))


def fit_tagger(texts: list[str], passes: int = 12, step: float = 0.3, seed: int = 5, window: int = 32) -> SecretTagger:
    """Fit on every token of ``texts``, taking the pattern matches as the secrets.

    Adaptive gradient steps, 16 a pass, each over a random part of the stretches of ``window`` tokens.
    """
    numbers: dict[str, int] = {EDGE: 0}
    tokens, tags, files = [0], [OUTSIDE], [0]
    for n, text in enumerate(texts):
        known, at, open_span = pattern_spans(text), 0, None
        for token in _TOKEN.finditer(text):
            a, b = token.span()
            while at < len(known) and known[at][1] <= a:
                at += 1
            span = at if at < len(known) and known[at][0] < b else None
            tags.append(OUTSIDE if span is None else INSIDE if span == open_span else BEGIN)
            open_span = span
            tokens.append(numbers.setdefault(token[0], len(numbers)))
            files.append(n)
        tokens.append(0), tags.append(OUTSIDE), files.append(n)
    tagger, random = untrained(), np.random.default_rng(seed)
    if not any(tags):
        return tagger
    # Row n: features of token n; row n + len(numbers): the same without the telling names.
    lists = [token_features(t, hide) for hide in (False, True) for t in numbers]
    features = _padded(lists)
    about = np.array([text_features(t) for t in texts])
    rows = -(-len(tokens) // window)
    padded = np.zeros((3, rows * window + 2), int)
    padded[:, 1:len(tokens) + 1] = tokens, tags, files
    place = np.arange(rows * window).reshape(rows, window) + 1
    truth = padded[1][place]
    truth[truth[:, 0] == INSIDE, 0] = BEGIN
    weights, seen = np.zeros((SLOTS + 1, 9)), np.full((SLOTS + 1, 9), 1e-2)
    seen_moves = np.full((3, 3), 1e-2)
    for _ in range(passes):
        for part in np.array_split(random.permutation(rows), min(16, rows)):
            hidden = len(numbers) * (random.random((len(part), 1)) < 0.5)
            around = [padded[0][place[part] + shift] + hidden for shift in (0, -1, 1)]
            used, at = np.unique(np.stack(around), return_inverse=True)
            at = at.reshape(3, -1)
            own = weights[features[used]].sum(1)
            file = padded[2][place[part]].ravel()
            scores = sum(own[at[k], 3 * k:3 * k + 3] for k in range(3)) + weights[about[file], :3].sum(1)
            chances, moved = _expected(scores.reshape(len(part), window, 3), tagger.moves)
            right = truth[part]
            wrong = (chances - np.eye(3)[right]).reshape(-1, 3)
            np.subtract.at(moved, (np.c_[np.zeros(len(part), int), right[:, :-1]], right), 1)
            by_token = np.stack([np.bincount(at[k], wrong[:, t], len(used)) for k in range(3) for t in range(3)], 1)
            slope = np.zeros_like(weights)
            np.add.at(slope, features[used], by_token[:, None])
            by_file = np.stack([np.bincount(file, wrong[:, t], len(texts)) for t in range(3)], 1)
            np.add.at(slope[:, :3], about, by_file[:, None])
            slope += 0.02 * weights
            slope[SLOTS] = 0
            seen += slope ** 2
            weights -= step * slope / np.sqrt(seen)
            moved[OUTSIDE, INSIDE] = 0
            seen_moves += moved ** 2
            tagger.moves -= step * moved / np.sqrt(seen_moves)
    tagger.weights = weights[:SLOTS]
    return tagger


def vary_secrets(texts: list[str], share: float = 0.5, seed: int = 7) -> list[str]:
    """``texts`` with about ``share`` of the assigned values swapped for made-up ones.

    The secrets of one corpus tend to look alike, say all hexadecimal.  Joined
    words, words with digits and Base64 keep the tagger from learning that look alone.
    """
    random = np.random.default_rng(seed)

    def word() -> str:
        return "".join(random.choice(list("abcdefghijklmnoprstuvwyz"), random.integers(4, 9))).title()

    def other(found: re.Match) -> str:
        if len(found[2]) < 6 or random.random() >= share:
            return found[0]
        value = (word() + word() + word(), word() + str(random.integers(10, 9999)),
                 base64.b64encode(random.bytes(18)).decode())[random.integers(3)]
        return found[0][:found.start(2) - found.start()] + value
    return [ASSIGN.sub(other, text) for text in texts]


def train_secret_tagger(docs: DataFrame, per_kind: int = 300) -> SecretTagger:
    """Learn from about ``per_kind`` texts with a pattern's secret and as many others.

    All texts are searched for secrets, so that rare ones are learned from too;
    see :func:`vary_secrets` for their values.
    """
    text = F.col("text")
    secret = (text.rlike(ASSIGN.pattern.replace("]+)", "]{6,})")) | text.rlike(ACCESS.pattern)
              | text.rlike(HEX.pattern)).cast("int")
    keyed = docs.where("text is not null").withColumn("key", F.xxhash64("doc_id", "text"))
    rows = stored(keyed.select("key", secret.alias("secret")), "secret-examples")
    # About 2 * per_kind keys, so they go to the texts and no text moves to be chosen.
    chosen = F.broadcast(sample_per_label(rows, "secret", per_kind, key="key", seed=6).select("key").distinct())
    picked = keyed.select("key", "text").join(chosen, on="key").groupBy("key").agg(F.first("text").alias("text"))
    return fit_tagger(vary_secrets(sorted(r.text for r in picked.toLocalIterator())))


def _covered(start: int, end: int, spans: list[tuple[int, int, str]]) -> bool:
    """Whether ``spans``, ordered by start, leave nothing of start..end open."""
    for a, b, _ in spans:
        if a <= start:
            start = max(start, b)
    return start >= end


def find_secrets(text: str, tagger: SecretTagger) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in code points: the patterns', and the tagger's that reach beyond them.

    A pattern may stop at a sign inside a password, so the two can overlap.
    """
    known = pattern_spans(text)
    spans = known + [(a, b, "model") for a, b in tagger.spans(text) if not _covered(a, b, known)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redacted(text: str, spans: list[tuple[int, int, str]], replacement: str) -> str:
    """``text`` with every stretch that a span covers replaced once."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """doc_id and secrets (array of kind, start, end) of every row of ``docs``.

    Offsets count code points, the end is exclusive, and the whole text is
    searched.  Null texts have no secrets; repeated rows and rows without a
    doc_id keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end}
                      for start, end, kind in find_secrets(text.as_py() or "", shared.value)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, tagger: SecretTagger, replacement: str = "[SECRET]") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced; other columns and null texts stay as they are."""
    shared, at = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        spans = find_secrets(text, shared.value) if text else []
        return redacted(text, spans, replacement) if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)
    return docs.mapInArrow(run, docs.schema)
