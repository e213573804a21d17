"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads a text's UTF-8 bytes (A-Z in lower case) forwards and one backwards; both states together label every position
with a language, and a document's probabilities are the means over its letters. Long texts are read in
windows that overlap by ``CONTEXT`` bytes, so each position has that many bytes before and behind it in view,
windows of all texts run side by side, and the cost grows with the bytes alone.

The network is trained by backpropagation through time, in numpy, on a bounded sample of labelled texts
(``TEXTS_PER_LANGUAGE`` pieces of ``PIECE`` characters for each language). Null texts and texts without a
letter get ``und`` with score 0; so does every text when no labelled one exists. Equal texts get equal labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, scan_texts

UNKNOWN = "und"
TEXTS_PER_LANGUAGE, PIECE = 800, 400
HIDDEN = 8
#: Positions labelled in a window, and bytes read on either side of them to reach a settled state.
CORE, CONTEXT = 240, 16
#: Windows that run side by side.
WIDTH = 2048
#: Steps, windows and bytes of each window in training.
ROUNDS, BATCH, CROP = 350, 192, 64


@dataclass
class Direction:
    """Weights of one reading direction: gates are stacked as update, reset, candidate."""

    inputs: np.ndarray  # (3 * hidden, 256): what each byte adds to the gates
    state: np.ndarray   # (3 * hidden, hidden)
    label: np.ndarray   # (languages, hidden)


@dataclass
class Network:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.float32))


#: Whether a byte belongs to a letter; only these positions count in a text's means.
LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(way: Direction, data: np.ndarray, keep: int = 0) -> np.ndarray:
    """States (steps, hidden, windows) after each byte of ``data`` (steps, windows), from step ``keep`` on."""
    size, n = way.state.shape[1], data.shape[1]
    half = np.repeat(np.float32([0.5, 0.5, 1]), size)[:, None]  # a sigmoid is a tanh of half the value
    inputs, weights = np.ascontiguousarray(way.inputs * half), way.state * half
    out = np.empty((len(data) - keep, size, n), np.float32)
    h, (gates, inner) = np.zeros((size, n), np.float32), np.empty((2, 3 * size, n), np.float32)
    both, new = gates[:2 * size], gates[2 * size:]
    for t, column in enumerate(data):
        np.take(inputs, column, axis=1, out=gates, mode="clip")
        np.matmul(weights, h, out=inner)
        both += inner[:2 * size]
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        inner[2 * size:] *= both[size:]
        new += inner[2 * size:]
        np.tanh(new, out=new)
        after = out[t - keep] if t >= keep else h
        np.subtract(h, new, out=after)
        after *= both[:size]
        after += new
        h = after
    return out


def position_probabilities(net: Network, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """(positions, languages, windows): softmax over both directions' states; ``behind`` is read backwards."""
    scores = net.forward.label @ read(net.forward, ahead, CONTEXT)
    scores += net.backward.label @ read(net.backward, behind[::-1], CONTEXT)[::-1]
    scores += net.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """(texts, languages): means over the letters of each text; texts must not be empty."""
    sizes = np.array([len(t) for t in texts])
    windows = -(-sizes // CORE)
    owner = np.repeat(np.arange(len(texts)), windows)
    begin = np.concatenate(([0], np.cumsum(windows * CORE + 2 * CONTEXT)))
    data = np.zeros(begin[-1], np.uint8)
    for text, at in zip(texts, begin):
        data[at + CONTEXT:at + CONTEXT + len(text)] = np.frombuffer(text.lower(), np.uint8)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts, left = begin[owner] + nth * CORE, sizes[owner] - nth * CORE
    total = np.zeros((len(texts), len(net.languages)))
    letters, steps = np.zeros(len(texts)), np.arange(CORE + CONTEXT)[:, None]
    for i in range(0, len(owner), WIDTH):
        at = starts[i:i + WIDTH]
        ahead, behind = data[at + steps], data[at + CONTEXT + steps]
        counts = LETTERS[ahead[CONTEXT:]] & (np.arange(CORE)[:, None] < left[i:i + WIDTH])
        found = position_probabilities(net, ahead, behind)
        np.add.at(total, owner[i:i + WIDTH], np.einsum("tls,ts->sl", found, counts.astype(np.float32)))
        np.add.at(letters, owner[i:i + WIDTH], counts.sum(axis=0))
    return total / np.maximum(1, letters)[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, rounds: int = ROUNDS, seed: int = 7) -> Network:
    """Fit a network to label every position of the texts, by backpropagation through time and Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)
    ways = [Direction(draw(3 * hidden, 256) * 4, draw(3 * hidden, hidden), draw(len(languages), hidden)) for _ in range(2)]
    net = Network(languages, *ways, np.zeros((len(languages), 1), np.float32))
    weights = [w for way in ways for w in (way.inputs, way.state, way.label)] + [net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    data = np.zeros((len(texts), max(CROP, *map(len, texts))), np.uint8)
    for row, text in zip(data, texts):
        row[:len(text)] = np.frombuffer(text.lower(), np.uint8)
    room = np.array([max(1, len(t) - CROP + 1) for t in texts])
    target = np.array([languages.index(x) for x in labels])
    by_language = [np.flatnonzero(target == i) for i in range(len(languages))]
    for step in range(1, rounds + 1):
        who = np.concatenate([rng.choice(x, BATCH // len(languages) + 1) for x in by_language])
        at = (rng.random(len(who)) * room[who]).astype(int)
        batch = data[who, at + np.arange(CROP)[:, None]]
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for i, grad in enumerate(gradients(net, batch, target[who])):
            means[i] += 0.1 * (grad - means[i])
            squares[i] += 0.01 * (grad * grad - squares[i])
            weights[i] -= rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return net


def gradients(net: Network, batch: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions that hold a byte, in the order of the weights."""
    ways = ((net.forward, batch), (net.backward, batch[::-1]))
    states = [read(way, data) for way, data in ways]
    scores = net.forward.label @ states[0] + net.backward.label @ states[1][::-1] + net.bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    error = scores / scores.sum(axis=1, keepdims=True)
    error[:, target, np.arange(len(target))] -= 1
    error *= (batch > 0)[:, None] / max(1, np.count_nonzero(batch))
    out = []
    for (way, data), h, wrong in zip(ways, states, (error, error[::-1])):
        out += back(way, data, h, wrong.astype(np.float32))
    return out + [error.sum(axis=(0, 2))[:, None]]


def back(way: Direction, data: np.ndarray, states: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time for one direction, given the error of each position's scores."""
    size = states.shape[1]
    earlier = np.concatenate((np.zeros_like(states[:1]), states[:-1]))
    inner = way.state @ earlier
    gates = way.inputs[:, data].transpose(1, 0, 2)
    update, reset = sigmoid(gates[:, :size] + inner[:, :size]), sigmoid(gates[:, size:2 * size] + inner[:, size:2 * size])
    new = np.tanh(gates[:, 2 * size:] + reset * inner[:, 2 * size:])
    from_label = way.label.T @ error
    to_gates, to_inner = np.empty_like(gates), np.empty_like(gates)
    d = np.zeros_like(states[0])
    for t in range(len(data) - 1, -1, -1):
        d = d + from_label[t]
        z, r, n = update[t], reset[t], new[t]
        dn = d * (1 - z) * (1 - n * n)
        to_gates[t, :size] = d * (earlier[t] - n) * z * (1 - z)
        to_gates[t, size:2 * size] = dn * inner[t, 2 * size:] * r * (1 - r)
        to_gates[t, 2 * size:] = dn
        to_inner[t] = to_gates[t]
        to_inner[t, 2 * size:] *= r
        d = d * z + way.state.T @ to_inner[t]
    flat = data.ravel()
    inputs = np.stack([np.bincount(flat, to_gates[:, g].ravel(), 256) for g in range(3 * size)])
    return [inputs.astype(np.float32), np.einsum("tgn,thn->gh", to_inner, earlier, optimize=True),
            np.einsum("tln,thn->lh", error, states, optimize=True)]


def train_on(labelled: DataFrame, text: str, label: str, key: str) -> Network | None:
    """Train on a bounded sample of ``labelled``, about equal for each label; None if there is nothing to learn.

    The hash of ``key`` picks rows and where their pieces start, so the sample is the same in every run.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[label]: r["count"] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, TEXTS_PER_LANGUAGE / n))))
    room = F.greatest(F.length(text) - PIECE, F.lit(1))
    rows = (usable.where(draw < share[F.col(label)] * 1_000_003)
            .select(key, label, F.substring(text, (draw % room + 1).cast("int"), F.lit(PIECE)).alias("piece"))
            .where("length(piece) > 0").collect())
    rows.sort(key=lambda r: (r[key] is None, r[key], r["piece"]))
    return train([r["piece"].encode() for r in rows], [r[label] for r in rows])


def identify(docs: DataFrame, net: Network | None, keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, ``lang_pred`` and ``score``, the probability of that language over the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def start():
        has_letter = regex.compile(r"\p{L}").search

        def scan(texts):
            label, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if t and shared.value and has_letter(t.decode("utf-8", "replace"))]
            if known:
                found = document_probabilities(shared.value, [texts[i] for i in known])
                for i, row in zip(known, found):
                    label[i], score[i] = shared.value.languages[row.argmax()], min(1.0, float(row.max()))
            return [label, score]
        return scan

    return scan_texts(docs, text, keep, "lang_pred string, score double", start)


def held_out(key: str) -> Column:
    """A third of the documents, by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language, learned from the labels of the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    net = train_on(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")
    return identify(docs.select("doc_id", "text"), net, ["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
