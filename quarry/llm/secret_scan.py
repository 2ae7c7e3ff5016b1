"""Secrets in text: fixed patterns, and a character network over every other candidate.

Patterns find assignments, access keys and long hex strings. Every other token that is no
shorter than the shortest value they accept is a candidate. A small convolutional network
judges it by its characters and those around it, a long one in overlapping windows.

The network learns from what the patterns find and from the tokens around it. So that it
learns what a secret looks like, not the name before it, each finding is also shown where
another token stood, and so are random values of the kinds that the patterns accept. Scores
are calibrated on examples kept from training; the threshold is the highest that still
recalls the wanted share of them. What the network finds is added to the patterns' spans and
never replaces them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import materialise
from quarry.llm.words import slices

_log = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex", "model")
_NAMES = "password|passwd|secret|token|api_?key"
_assign = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A).finditer
_access = re.compile(r"AKIA[A-Z0-9]+").finditer
# Fewest characters of an assigned value, an access key and a hex string.
LEAST = (6, 20, 24)
_hex = re.compile(rf"[0-9a-f]{{{LEAST[2]},}}").finditer
_TOKEN = "A-Za-z0-9+/_.=-"
_token = re.compile(rf"[{_TOKEN}]{{{min(LEAST)},}}".encode()).finditer
_IN_TOKEN = np.array([re.match(rf"[{_TOKEN}]", chr(c)) is not None for c in range(256)])

# Bytes of a window: before a token, of the token itself, and after it.
BEFORE, INSIDE, AFTER = 24, 40, 16
FOUND = "array<struct<start:int,end:int,kind:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end (excluded) and place in ``KINDS`` of what the fixed patterns find, in order."""
    spans = [(*m.span(), 0) for m in _assign(text) if m.end(1) - m.start(1) >= LEAST[0]]
    spans += [(*m.span(), 1) for m in _access(text) if m.end() - m.start() >= LEAST[1]]
    return sorted(spans + [(*m.span(), 2) for m in _hex(text)], key=lambda s: (s[0], s[2]))


def pieces(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens cut to at most ``INSIDE`` bytes, half of them shared: starts, ends, which token."""
    more = np.maximum(0, -(-(ends - starts - INSIDE) // (INSIDE // 2)))
    which = np.repeat(np.arange(len(starts)), more + 1)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    last = np.maximum(starts, ends - INSIDE)
    first = np.minimum(starts[which] + turn * (INSIDE // 2), last[which])
    return first, np.minimum(first + INSIDE, ends[which]), which


def window(data: bytes, start: int, end: int) -> tuple[bytes, bytes, bytes]:
    """What stands before, in and after a piece of a text."""
    return data[max(0, start - BEFORE):start], data[start:end], data[end:end + AFTER]


class CharacterNet:
    """Embedded characters; one convolution over a token, one over what surrounds it; the
    largest response of each filter; a logit."""

    WIDTH, SIZE, TOKEN, AROUND = 4, 8, 16, 8
    ZONES = (slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE), slice(BEFORE + INSIDE, None))

    def __init__(self, seed: int = 3):
        rng, wide = np.random.default_rng(seed), self.WIDTH * self.SIZE
        shapes = [(128, self.SIZE), (wide, self.TOKEN), (self.TOKEN,), (wide, self.AROUND), (self.AROUND,),
                  (self.TOKEN + 2 * self.AROUND + 1,), (1,)]
        self.weights = [rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
        self.scale, self.shift, self.threshold, self.precision = 1.0, 0.0, 2.0, 0.0

    @staticmethod
    def encode(windows: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        """Windows as rows of character codes, padded with zeros on the outside of each part."""
        rows = b"".join(a.rjust(BEFORE, b"\0") + b.ljust(INSIDE, b"\0") + c.ljust(AFTER, b"\0") for a, b, c in windows)
        return np.minimum(np.frombuffer(rows, np.uint8), 127).reshape(len(windows), -1)

    def forward(self, codes: np.ndarray) -> tuple:
        embed, token, token_bias, around, around_bias, out, base = self.weights
        sizes = (codes[:, self.ZONES[1]] > 0).sum(axis=1)
        tops, traces = [], []
        for k, zone in enumerate(self.ZONES):
            conv, bias = (token, token_bias) if k == 1 else (around, around_bias)
            steps = np.lib.stride_tricks.sliding_window_view(codes[:, zone], self.WIDTH, axis=1)
            patches = embed[steps].reshape(*steps.shape[:2], -1)
            responses = patches @ conv + bias
            if k == 1:  # only places that lie within the token
                responses[np.arange(steps.shape[1]) > (sizes - self.WIDTH)[:, None]] = -np.inf
            best = responses.argmax(axis=1)
            tops.append(np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0], 0))
            traces.append((steps, patches, best))
        top = np.concatenate([*tops, sizes[:, None] / np.float32(INSIDE)], axis=1)
        return top @ out + base[0], top, traces

    def train(self, codes: np.ndarray, labels: np.ndarray, passes: int = 6, rate: float = 0.01, seed: int = 5) -> None:
        """Adam on the logistic loss."""
        rng, moments, t = np.random.default_rng(seed), [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights], 0
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 128)):
                logit, top, traces = self.forward(codes[rows])
                slope = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) / len(rows)).astype(np.float32)
                slopes = [np.zeros_like(w) for w in self.weights]
                slopes[5], slopes[6] = top.T @ slope, slope.sum(keepdims=True)
                item, at = np.arange(len(rows))[:, None], 0
                for k, (steps, patches, best) in enumerate(traces):
                    conv = 1 if k == 1 else 3
                    part = slice(at, at := at + best.shape[1])
                    back = slope[:, None] * self.weights[5][part] * (top[:, part] > 0)
                    slopes[conv] += np.einsum("nfp,nf->pf", patches[item, best], back)
                    slopes[conv + 1] += back.sum(0)
                    pushed = np.einsum("nf,pf->nfp", back, self.weights[conv]).reshape(-1, self.SIZE)
                    np.add.at(slopes[0], steps[item, best].ravel(), pushed)
                t += 1
                for w, (m, v), g in zip(self.weights, moments, slopes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit scores to probabilities and set the highest threshold that keeps ``recall``.

        ``precision`` is then the share of secrets among the examples at the threshold or above.
        """
        logit = self.forward(codes)[0].astype(np.float64)
        spread = max(logit.std(), 1e-6)
        x, a, b = logit / spread, 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30))) - labels
            a, b = a - 0.5 * (error @ x / len(x) + 1e-3 * a), b - 0.5 * error.mean()
        self.scale, self.shift = a / spread, b
        scores = self._chance(logit)
        self.threshold = float(np.quantile(scores[labels == 1], 1 - recall, method="lower"))
        self.precision = float(labels[scores >= self.threshold].mean())

    def _chance(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logit + self.shift, -30, 30)))

    def scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, together: int = 1 << 14) -> np.ndarray:
        """Chances of the pieces of a text's bytes, in order; each byte is convolved once.

        Zeros must stand around the text, as many as a window has bytes before and after.
        """
        embed, token, token_bias, around, around_bias, out, base = self.weights
        both, bias = np.concatenate([token, around], axis=1), np.concatenate([token_bias, around_bias])
        # What each character adds to each filter, by its place in the filter.
        adds = [np.ascontiguousarray(embed @ part) for part in both.reshape(self.WIDTH, self.SIZE, -1)]
        adds[0] = adds[0] + bias
        codes, logit = np.minimum(data, 127), np.empty(len(starts))
        turns = np.flatnonzero(np.diff(starts // together, prepend=-1, append=1 << 60))
        for i, j in zip(turns[:-1], turns[1:], strict=True):
            low, high = starts[i] - BEFORE, ends[i:j].max() + AFTER
            count = high - low - self.WIDTH + 1
            responses = np.take(adds[0], codes[low:low + count], axis=0)
            for k in range(1, self.WIDTH):
                responses += np.take(adds[k], codes[low + k:low + k + count], axis=0)
            a, b = starts[i:j] - low, ends[i:j] - low
            tops = [
                self._largest(responses[:, self.TOKEN:], a - BEFORE, BEFORE),
                self._within(responses[:, :self.TOKEN], a, b - self.WIDTH + 1),
                self._largest(responses[:, self.TOKEN:], b, AFTER),
            ]
            top = np.concatenate([*tops, ((b - a) / INSIDE)[:, None]], axis=1)
            logit[i:j] = np.maximum(top, 0) @ out + base[0]
        return self._chance(logit)

    def _largest(self, responses: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
        """Largest responses in the ``size`` bytes from each place, by doubling what a maximum spans."""
        span, wanted = 1, size - self.WIDTH + 1
        while 2 * span <= wanted:
            responses = np.maximum(responses[:-span], responses[span:])
            span *= 2
        return np.maximum(responses[first], responses[first + wanted - span])

    @staticmethod
    def _within(responses: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Largest responses from each place up to another, the end excluded, by the same doubling."""
        size, found, span = end - first, np.empty((len(first), responses.shape[1]), np.float32), 1
        while True:
            fits = np.flatnonzero((size >= span) & (size < 2 * span))
            found[fits] = np.maximum(responses[first[fits]], responses[end[fits] - span])
            if 2 * span > size.max():
                return found
            responses = np.maximum(responses[:-span], responses[span:])
            span *= 2


def made_up(count: int, seed: int = 11) -> tuple[list[bytes], list[bytes]]:
    """Random secrets of the kinds that the patterns accept, and as many random ordinary tokens.

    Secrets draw from one alphabet each, some after a short prefix. Ordinary tokens are
    pronounceable words, alone, joined or before a short number, and plain numbers.
    """
    rng, digits, lower = np.random.default_rng(seed), "0123456789", "abcdefghijklmnopqrstuvwxyz"
    alphabets = [digits + "abcdef", digits + lower, digits + lower.upper(), digits + lower + lower.upper(),
                 digits + lower + lower.upper() + "+/_.=-"]
    draw = lambda letters, n: "".join(rng.choice([*letters], n))
    consonants = "bcdfghjklmnpqrstvwxyz"
    word = lambda: "".join(draw(consonants, rng.integers(1, 3)) + draw("aeiou", 1) + draw(consonants, rng.integers(2))
                           for _ in range(rng.integers(2, 6)))
    secrets, ordinary = [], []
    while len(secrets) < count:
        value = draw(alphabets[rng.integers(len(alphabets))], rng.integers(10, INSIDE + 1))
        if len({c.isdigit() for c in value}) == 2:
            prefix = f"{word()[:rng.integers(2, 5)]}{'_-.'[rng.integers(3)]}" if rng.random() < 0.2 else ""
            secrets.append((prefix + value)[:INSIDE].encode())
    while len(ordinary) < count:
        parts = [draw(digits, rng.integers(1, 9)) if rng.random() < 0.2 else word() + draw(digits, rng.choice([0, 0, 0, 1, 2]))
                 for _ in range(rng.choice([1, 1, 1, 2, 3]))]
        text = "-/._="[rng.integers(5)].join(parts)
        text = (text, text.title(), text.upper())[rng.choice([0, 0, 1, 2])] + ("." if rng.random() < 0.1 else "")
        if len(text) >= min(LEAST):
            ordinary.append(text[:INSIDE].encode())
    return secrets, ordinary


def fit(docs: DataFrame, documents: int = 20_000, examples: int = 4_096, recall: float = 0.95) -> CharacterNet:
    """Train on about ``documents`` texts, chosen by a hash; a quarter of the examples calibrates.

    From these texts come at most ``examples`` findings of the patterns and as many other
    tokens, each text of a token once. Made-up ones join both, so few findings or none do.
    Tokens that look like secrets after a first round of training may well be some that no
    pattern finds; they are left out of the second.
    """
    share = min(1.0, documents / max(1, docs.count()))

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of each label whose tokens' hashes are the smallest of this task."""
        kept: tuple[dict, dict] = {}, {}
        bounds = [1 << 64, 1 << 64]

        def keep(secret: bool, data: bytes, start: int, end: int) -> None:
            place = xxhash.xxh64_intdigest(data[start:end]) >> 1
            if place < bounds[secret] and place not in kept[secret]:
                kept[secret][place] = window(data, start, end)
                if len(kept[secret]) > 2 * examples:
                    first = nsmallest(examples, kept[secret])
                    bounds[secret] = first[-1]
                    for gone in kept[secret].keys() - set(first):
                        del kept[secret][gone]

        for batch in batches:
            for text in batch.column(0).to_pylist():
                data, spans = (text or "").encode(), pattern_spans(text or "")
                marks = bytearray(len(data) if spans else 0)
                for a, b, kind in spans:
                    a, b = (len(text[:at].encode()) for at in (a, b))
                    marks[a:b] = b"x" * (b - a)
                    values = [*_token(data, a, b)]
                    if values:  # an assigned value comes last, after its name
                        keep(True, data, values[-1].start(), min(values[-1].end(), values[-1].start() + INSIDE))
                for m in _token(data):
                    if marks.find(b"x", *m.span()) < 0:
                        keep(False, data, m.start(), min(m.end(), m.start() + INSIDE))
        for secret, windows in enumerate(kept):
            first = nsmallest(examples, windows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int64()), *(pa.array([windows[k][part] for k in first], pa.binary()) for part in range(3)),
                 pa.array([bool(secret)] * len(first), pa.bool_())],
                ["place", "before", "token", "after", "secret"],
            )

    some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    found = materialise(some.mapInArrow(least, "place long, before binary, token binary, after binary, secret boolean"), "examples")
    secrets, others = (
        [(bytes(r.before), bytes(r.token), bytes(r.after)) for r in
         found.where(F.col("secret") == secret).dropDuplicates(["place"]).orderBy("place").limit(examples).collect()]
        for secret in (True, False)
    )
    rng = np.random.default_rng(13)
    strange, plain = made_up(examples // 2)
    places = others or [(b" ", b"", b" ")]
    elsewhere = lambda token: (lambda at: (at[0], token, at[2]))(places[rng.integers(len(places))])
    windows = [*secrets, *(elsewhere(token) for _, token, _ in secrets), *map(elsewhere, strange), *others, *map(elsewhere, plain)]
    labels = (np.arange(len(windows)) < 2 * len(secrets) + len(strange)).astype(np.float32)
    codes, kept = CharacterNet.encode(windows), rng.random(len(windows)) < 0.25
    net = CharacterNet()
    net.train(codes[~kept], labels[~kept], passes=3)
    clear = (labels == 1) | (net.forward(codes)[0] < 0)
    codes, labels, kept = codes[clear], labels[clear], kept[clear]
    net.train(codes[~kept], labels[~kept], passes=3)
    net.calibrate(codes[kept], labels[kept], recall)
    _log.info("Secret network: threshold %.3f, precision %.3f on examples kept from training", net.threshold, net.precision)
    return net


def find(texts: pa.Array, net: CharacterNet) -> list[list[tuple[int, int, int]]]:
    """Start, end and kind of each text's secrets, in order of start, then kind."""
    texts = texts.fill_null("")
    padded = pc.binary_join_element_wise("\0" * BEFORE, texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:][:len(padded) + 1]
    data = np.concatenate([np.frombuffer(padded.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], np.zeros(BEFORE, np.uint8)])
    bounds = bounds - bounds[0]
    edges = np.flatnonzero(np.diff(_IN_TOKEN[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= min(LEAST)
    starts, ends = starts[long], ends[long]
    row = np.searchsorted(bounds, starts, "right") - 1
    spans: list[list] = [[] for _ in range(len(texts))]
    # Access keys and hex strings lie within one token.
    named = pc.match_substring_regex(texts, f"(?i){_NAMES}").to_numpy(zero_copy_only=False)
    named[row[ends - starts >= min(LEAST[1:])]] = True
    covered = np.zeros(len(data), bool)
    for k in np.flatnonzero(named):
        text = texts[int(k)].as_py()
        spans[k] = pattern_spans(text)
        for a, b, _ in spans[k]:
            first = bounds[k] + BEFORE + len(text[:a].encode())
            covered[first:first + len(text[a:b].encode())] = True
    first, end, which = pieces(starts, ends)
    taken = np.concatenate([[0], np.cumsum(covered)])
    free = taken[end] == taken[first]
    first, end, which = first[free], end[free], which[free]
    hits = np.unique(which[net.scores(data, first, end) >= net.threshold]) if len(first) else []
    if len(hits):
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        for hit in hits:
            k = row[hit]
            base = characters[bounds[k] + BEFORE]
            spans[k].append((int(characters[starts[hit]] - base), int(characters[ends[hit]] - base), 3))
        for k in np.unique(row[hits]):
            spans[k].sort(key=lambda s: (s[0], s[2]))
    return spans


def scan(docs: DataFrame, documents: int = 20_000, examples: int = 4_096, recall: float = 0.95) -> DataFrame:
    """Every document's secret spans: doc_id, copy, spans (array of start, end, kind).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Spans count code
    points, in order of start, then kind. A null text has none. ``copy`` is a hash of the
    text that tells rows of one doc_id apart; repeated rows give repeated rows.
    """
    net = fit(docs, documents, examples, recall)

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=2):
            rows = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in row] for row in find(batch.column(2), net)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, span_type)], ["doc_id", "copy", "spans"])

    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        findings, f"doc_id {dict(docs.dtypes)['doc_id']}, copy long, spans {FOUND}"
    )


def redact(docs: DataFrame, mark: str = "[secret]", documents: int = 20_000, examples: int = 4_096,
           recall: float = 0.95) -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; all rows and columns stay.

    Overlapping spans become one mark. A column ``n_chars`` follows the new length.
    """
    net, place = fit(docs, documents, examples, recall), docs.columns.index("text")
    size = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for a, b, _ in spans:
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=place):
            texts = batch.column(place)
            spans = find(texts, net)
            rows = [k for k, found in enumerate(spans) if found]
            if rows:
                mask = np.zeros(len(texts), bool)
                mask[rows] = True
                new = pa.array([clean(texts[k].as_py(), spans[k]) for k in rows], texts.type)
                batch = batch.set_column(place, batch.schema.field(place), pc.replace_with_mask(texts, mask, new))
                if size is not None:
                    lengths = pc.utf8_length(new).cast(batch.column(size).type)
                    batch = batch.set_column(size, batch.schema.field(size), pc.replace_with_mask(batch.column(size), mask, lengths))
            yield batch

    return docs.mapInArrow(changed, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents: counts, a digest of the patterns' spans, and all spans as text."""
    found = scan(spark.read.parquet(f"{base_dir}/documents.parquet"))
    names = "array({})".format(", ".join(f"'{k}'" for k in KINDS))
    listed = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',')")
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = {kind})) as bigint)")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed("filter(spans, s -> s.kind < 3)"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
