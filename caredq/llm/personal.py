"""Find personal data in documents: e-mail and IP addresses, card and phone numbers.

Patterns give the base spans.  A character-level bidirectional LSTM with conditional-random-field
transitions, written in numpy, learns from the base spans of a bounded sample of the whole table, with
some of their marks changed, and adds spans that the patterns miss.  All four kinds hold a digit or
an @, so it reads the text around those: overlapping windows, whose scores are averaged before one
path is decoded through all of them.  An added span never touches a base span.

A null text counts as empty.  Positions are in code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
#: Documents that the network learns from, about.
SAMPLE = 3000
WINDOW = 64
HIDDEN = 16
STEPS = 300

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
#: What most documents with base spans match, and few others.
_LIKELY = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9](\.[0-9]+){3}|\+[0-9][ ().0-9-]{8}|[0-9]([ -]?[0-9]){13}"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def patterns(text: str) -> list[Span]:
    """The base spans: start, kind's number and end, in order."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            last = found.end()
            out.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def _codes(text: str) -> np.ndarray:
    """ASCII as it is, but digits alike, capitals as small letters; 0 for outside, 1 for the rest."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    code = np.where(code > 127, ord("a"), code)
    code = np.where((code >= 48) & (code <= 57), 48, code)
    return np.where((code >= 65) & (code <= 90), code + 32, np.maximum(code, 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _forward(x: np.ndarray, net: dict, side: str) -> tuple[np.ndarray, list]:
    """Hidden states of one direction for codes ``x`` (time by window)."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = [], []
    for step in x:
        gates = net["in" + side][step] + h @ net["rec" + side]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN: (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, c = c, f * c + i * g
        kept.append((step, h, before, i, f, o, g, np.tanh(c)))
        h = o * kept[-1][-1]
        out.append(h)
    return np.stack(out), kept


def _backward(grad: np.ndarray, kept: list, net: dict, side: str, slopes: dict) -> None:
    dh = dc = np.zeros_like(grad[0])
    for t in range(len(kept) - 1, -1, -1):
        step, before, c, i, f, o, g, squashed = kept[t]
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1)
        np.add.at(slopes["in" + side], step, gates)
        slopes["rec" + side] += before.T @ gates
        dh, dc = gates @ net["rec" + side].T, dc * f


def _scores(x: np.ndarray, net: dict) -> tuple[np.ndarray, np.ndarray, tuple]:
    ahead, one = _forward(x, net, "1")
    back, two = _forward(x[::-1], net, "2")
    states = np.concatenate((ahead, back[::-1]), axis=2)
    return states @ net["out"] + net["bias"], states, (one, two)


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _field(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slopes of the random field's loss, for the scores and the transitions."""
    ahead, back = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, len(scores)):
        ahead.append(scores[t] + _sum(ahead[-1][:, :, None] + moves, 1))
    for t in range(len(scores) - 1, 0, -1):
        back.append(_sum(moves + (scores[t] + back[-1])[:, None, :], 2))
    ahead, back = np.stack(ahead), np.stack(back[::-1])
    total = _sum(ahead[-1], 1)
    known = np.eye(scores.shape[2], dtype=np.float32)[tags]
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    return np.exp(ahead + back - total[:, None]) - known, pairs - np.einsum("tbi,tbj->ij", known[:-1], known[1:])


def train(texts: list[str], steps: int = STEPS) -> dict | None:
    """The network's weights, learned from windows around the digits and @ of ``texts``."""
    random = np.random.default_rng(5)
    codes, tags = [], []
    for text in texts:
        spans = patterns(text)
        places = [s for s, _, _ in spans] or [m.start() for m in _HINT.finditer(text)][:1]
        code, tag = np.pad(_codes(text), WINDOW), np.zeros(len(text) + 2 * WINDOW, np.int64)
        for start, kind, end in spans:
            tag[start + WINDOW: end + WINDOW] = kind + 1
        for place in places:
            at = place + WINDOW - random.integers(4, WINDOW // 2)
            x, y = code[at: at + WINDOW].copy(), tag[at: at + WINDOW]
            if random.random() < 0.3:  # Marks differ from writer to writer.
                x[(x == ord("+")) & (y == 4)] = ord(" ")
                x[(x == ord(" ")) & (y > 2)] = random.choice([ord("."), ord("/"), ord("-")])
            codes.append(x)
            tags.append(y)
    if not tags or not np.any(tags):
        return None
    codes, tags = np.stack(codes), np.stack(tags)
    small = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
    n = len(KINDS) + 1
    net = {"in1": small(128, 4 * HIDDEN), "in2": small(128, 4 * HIDDEN), "rec1": small(HIDDEN, 4 * HIDDEN),
           "rec2": small(HIDDEN, 4 * HIDDEN), "out": small(2 * HIDDEN, n), "bias": small(n), "moves": small(n, n)}
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = random.integers(0, len(codes), 64)
        x, y = codes[pick].T, tags[pick].T
        scores, states, kept = _scores(x, net)
        wrong, moves = _field(scores, y, net["moves"])
        slopes = {k: np.zeros_like(v) for k, v in net.items()}
        slopes["moves"] += moves
        slopes["out"] += np.einsum("tbh,tbk->hk", states, wrong)
        slopes["bias"] += wrong.sum(axis=(0, 1))
        grad = wrong @ net["out"].T
        _backward(grad[:, :, :HIDDEN], kept[0], net, "1", slopes)
        _backward(grad[::-1, :, HIDDEN:], kept[1], net, "2", slopes)
        for k, slope in slopes.items():
            slope = slope / len(pick)
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            net[k] = net[k] - 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return {k: v.astype(np.float32) for k, v in net.items()}


def _path(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best sequence of tags."""
    best, came = scores[0], []
    for row in scores[1:]:
        all_moves = best[:, None] + moves
        came.append(all_moves.argmax(axis=0))
        best = all_moves.max(axis=0) + row
    out = [int(best.argmax())]
    for back in reversed(came):
        out.append(int(back[out[-1]]))
    return np.array(out[::-1])


def _plausible(kind: int, text: str) -> bool:
    """Whether a span that the network marks has what its kind can't be without."""
    n = len(_digits(text))
    return ("@" in text.strip("@"), len(re.findall("[0-9]+", text)) == 4 and n <= 12, 14 <= n <= 19 and _luhn(_digits(text)), 10 <= n <= 15)[kind]


def _regions(text: str, base: list[Span]) -> Iterator[tuple[int, int]]:
    """The stretches around digits and @ that no base span covers, half a window wider on both sides."""
    spans, k, start, end = sorted((s, e) for s, _, e in base), 0, None, 0
    for m in _HINT.finditer(text):
        while k < len(spans) and spans[k][1] <= m.start():
            k += 1
        if k < len(spans) and spans[k][0] <= m.start():
            continue
        if start is not None and m.start() - WINDOW > end:
            yield max(0, start - WINDOW // 2), min(len(text), end + WINDOW // 2)
            start = None
        start, end = m.start() if start is None else start, m.end()
    if start is not None:
        yield max(0, start - WINDOW // 2), min(len(text), end + WINDOW // 2)


def added(texts: list[str], base: list[list[Span]], net: dict) -> list[list[Span]]:
    """The spans that the network finds beside the base spans of each text."""
    out: list[list[Span]] = [[] for _ in texts]
    regions = [(row, a, b) for row, text in enumerate(texts) for a, b in _regions(text, base[row])]
    # An IP address, a phone or a card number has seven digits at least where an address has no @.
    regions = [(row, a, b) for row, a, b in regions if "@" in texts[row][a:b] or len(_digits(texts[row][a:b])) > 3]
    half = WINDOW // 2
    for at in range(0, len(regions), 2048):
        part = regions[at: at + 2048]
        padded = [np.pad(_codes(texts[row][a:b]), (half, WINDOW + half)) for row, a, b in part]
        counts = [(b - a) // half + 2 for _, a, b in part]
        windows = np.stack([x[k * half: k * half + WINDOW] for x, n in zip(padded, counts) for k in range(n)])
        scores = np.concatenate([_scores(windows[k: k + 1024].T, net)[0].transpose(1, 0, 2) for k in range(0, len(windows), 1024)])
        first = 0
        for (row, a, b), n in zip(part, counts):
            own = scores[first: first + n]
            first += n
            total = np.zeros(((n + 1) * half, own.shape[2]), np.float32)
            total[: n * half] += own[:, :half].reshape(n * half, -1)
            total[half:] += own[:, half:].reshape(n * half, -1)
            tags = _path(total[half: half + b - a] / 2, net["moves"])
            edges = np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if not (kind := int(tags[start])):
                    continue
                text = texts[row][a + start: a + end]
                start += a + len(text) - len(text.lstrip(" .,;:()-"))
                end = start + len(text.strip(" .,;:()-"))
                free = all(end <= s or e <= start for s, _, e in base[row])
                if free and start < end and _plausible(kind - 1, texts[row][start:end]):
                    out[row].append((start, kind - 1, end))
    return out


def examples(docs: DataFrame, doc_id: str, text: str, sample: int) -> list[str]:
    """About ``sample`` different texts with a digit or an @, drawn from the whole table by a hash; three in four look
    as if they had base spans, if there are enough."""
    hinted = docs.select(F.xxhash64(doc_id, text).alias("hash"), F.col(text).alias("text"))
    hinted = hinted.where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9]{3}|[0-9]\.[0-9]") & (F.length("text") < 20_000))
    hinted = hinted.withColumn("likely", F.col("text").rlike(_LIKELY))
    held = {r.likely: r["count"] for r in hinted.groupBy("likely").count().collect()}
    likely, others = held.get(True, 0), held.get(False, 0)
    first = min(likely, max(sample * 3 // 4, sample - others))
    chance = F.when(F.col("likely"), first / max(likely, 1)).otherwise((sample - first) / max(others, 1))
    drawn = hinted.where(F.pmod("hash", F.lit(1 << 30)) < chance * (1 << 30))
    # In order, so that the network is the same each time.
    return sorted(r.text for r in drawn.select("text").distinct().collect())


def find_personal(docs: DataFrame, text: str = "text", into: str = "personal", sample: int = SAMPLE,
                  doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``into`` (replaced if it exists): spans in order, each with ``kind``, ``start``,
    ``end`` and whether it is a ``base`` one."""
    docs = docs.drop(into)
    net = train(examples(docs, doc_id, text, sample))
    shared = docs.sparkSession.sparkContext.broadcast(net)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()), T.StructField("base", T.BooleanType())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False).to_numpy(zero_copy_only=False))
            texts = column.take(pa.array(rows)).to_pylist()
            base = [patterns(x) for x in texts]
            more = added(texts, base, shared.value) if shared.value else [[] for _ in texts]
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, own, new in zip(rows.tolist(), base, more):
                found[row] = [{"kind": KINDS[k], "start": s, "end": e, "base": b}
                              for s, k, e, b in sorted([(*x, True) for x in own] + [(*x, False) for x in new])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], schema.names)

    return docs.mapInArrow(scan, schema)


def listed(spans) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
