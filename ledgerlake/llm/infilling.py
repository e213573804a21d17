"""Fill-in-the-middle: move a middle part of each text to its end, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix at two places between its units (runs of ASCII letters, and single
other characters). Its form is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix
``<P>`` prefix ``<M>`` middle) or ``plain`` (unchanged). Cuts and forms are drawn from a digest of the row's id,
so they don't depend on partitioning or neighbours.

Bytes are moved by displacement: every part of a text has one shift from its place in the text to its place in
the output. The shifts of a whole batch are written as differences at the parts' first bytes, a running sum
gives each byte its own, and one scatter builds all outputs. Restoring finds the marks in the output, makes the
same shifts, and gathers.

A null text counts as empty. Empty texts, and texts that hold a mark, stay plain. Rows without an id are all cut
by the same draw, repeated rows alike. Empty tables give empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, scan_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK_BYTES = 3
SEED = 1
#: Of 100 texts, how many are rearranged, and of 100 rearranged ones, how many have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes of text that are moved at a time; a longer text is moved alone.
BLOCK_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


def draws(key: object, seed: int = SEED) -> list[int]:
    """Four numbers below 2^32 for a row's id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def blocks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of texts, as first and end, with about ``BLOCK_BYTES`` bytes."""
    first = held = 0
    for i, size in enumerate(sizes, 1):
        held += size
        if held >= BLOCK_BYTES or i == len(sizes):
            yield first, i
            first, held = i, 0


def shifts(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes, where it goes: ``moves[k]`` further for the bytes from ``starts[k]`` on.

    Parts of no bytes share their start with the next part; differences add up, so the last one holds.
    """
    difference = np.zeros(size + 1, np.int64)
    np.add.at(difference, starts, np.diff(moves, prepend=0))
    return np.arange(size) + np.cumsum(difference[:size])


def displaced(ends: np.ndarray, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> tuple:
    """Where the bytes of texts that lie one after the other go in the outputs.

    ``ends`` are the texts' ends, ``first`` and ``second`` their cuts, ``form`` 0 for plain, 1 for psm and 2 for
    spm. Returns each byte's place, the outputs' ends, and the places of the marks P, S and M, text by text.
    """
    starts = np.concatenate(([0], ends[:-1]))
    moved = form > 0
    out_ends = np.cumsum(ends - starts + 3 * MARK_BYTES * moved)
    out = np.concatenate(([0], out_ends[:-1]))
    prefix, middle, suffix = first - starts, second - first, ends - second
    psm = form == 1
    p_mark = np.where(psm, out, out + MARK_BYTES + suffix)
    s_mark = np.where(psm, out + MARK_BYTES + prefix, out)
    m_mark = out_ends - middle - MARK_BYTES
    to_prefix = np.where(moved, p_mark + MARK_BYTES, out)
    to_middle = np.where(moved, m_mark + MARK_BYTES, out + prefix)
    to_suffix = np.where(moved, s_mark + MARK_BYTES, out + prefix + middle)
    parts = np.stack((starts, first, second), 1).ravel()
    goals = np.stack((to_prefix, to_middle, to_suffix), 1).ravel()
    places = shifts(parts, goals - parts, int(ends[-1]))
    return places, out_ends, np.stack((p_mark, s_mark, m_mark), 1)[moved]


def rearrange(texts: list[bytes], keys: list, seed: int = SEED, rearranged: int = REARRANGED,
              suffix_first: int = SUFFIX_FIRST) -> tuple[list[bytes], list, list, list, list]:
    """Of each text: its output, form, number of units, and characters in prefix and middle (None if plain)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    character, letter = data & 0xC0 != 0x80, _LETTER[data]
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[starts[starts < ends]] = True
    units = np.concatenate((np.flatnonzero(unit), [len(data)]))
    before = np.searchsorted(units, np.concatenate((starts, ends[-1:])))
    n = np.diff(before)
    h = np.array([draws(key, seed) for key in keys], np.int64).reshape(-1, 4)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    # After the last unit comes the next text's first one, or the end.
    first, second = (units[before[:-1] + cuts[:, i]] for i in (0, 1))
    marked = np.array([PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts], bool)
    form = np.where((n == 0) | marked | (h[:, 2] % 100 >= rearranged), 0, np.where(h[:, 3] % 100 < suffix_first, 2, 1))
    places, out_ends, marks = displaced(ends, first, second, form)
    out = np.empty(int(out_ends[-1]), np.uint8)
    out[places] = data
    for mark, at in zip((PREFIX, SUFFIX, MIDDLE), marks.T):
        out[at[:, None] + np.arange(MARK_BYTES)] = np.frombuffer(mark, np.uint8)
    characters = np.concatenate(([0], np.cumsum(character)))
    counts = lambda a, b: [x if f else None for x, f in zip((characters[b] - characters[a]).tolist(), form)]
    return (split(out, out_ends), [("plain", "psm", "spm")[f] for f in form], n.tolist(), counts(starts, first),
            counts(first, second))


def restored(outputs: list[bytes], forms: list[str]) -> list[bytes]:
    """The texts that gave these outputs. A mark stands once in an output that isn't plain."""
    cuts = []
    for output, form in zip(outputs, forms):
        if form == "plain":
            cuts.append((len(output), len(output), len(output), 0))
            continue
        p, s, m = (output.index(mark) for mark in (PREFIX, SUFFIX, MIDDLE))
        size = len(output) - 3 * MARK_BYTES
        prefix = (s if form == "psm" else m) - p - MARK_BYTES
        cuts.append((size, prefix, prefix + len(output) - m - MARK_BYTES, 1 if form == "psm" else 2))
    size, first, second, form = np.array(cuts, np.int64).reshape(-1, 4).T
    ends = np.cumsum(size)
    places, _, _ = displaced(ends, ends - size + first, ends - size + second, form)
    return split(np.frombuffer(b"".join(outputs), np.uint8)[places], ends)


def split(data: np.ndarray, ends: np.ndarray) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def fill_in_middle(docs: DataFrame, key: str, keep: list[str], text: str = "text", seed: int = SEED,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``keep`` and the output of each text: ``output``, ``form``, ``n`` units, ``prefix_chars``, ``middle_chars``.

    These take the place of kept columns of the same names.
    """
    def start():
        def scan(texts, keys):
            texts, found = [t or b"" for t in texts], []
            for a, b in blocks([len(t) for t in texts]):
                found.append(rearrange(texts[a:b], keys[a:b], seed, rearranged, suffix_first))
            return [[x for part in column for x in part] for column in zip(*found)]
        return scan

    added = ["form", "n", "prefix_chars", "middle_chars"]
    keep = [c for c in keep if c not in ("output", *added)]
    rows = docs.select(*keep, F.col(key).alias("_key"), F.col(text).alias("_whole"))
    found = scan_texts(rows, "_whole", [*keep, "_key"],
                       "output binary, form string, n long, prefix_chars long, middle_chars long", start, beside="_key")
    return found.select(*keep, F.col("output").cast("string").alias("output"), *added)


def restore(outputs: DataFrame, keep: list[str], output: str = "output", form: str = "form") -> DataFrame:
    """``keep`` and ``restored``, the text from which each output was made."""
    def start():
        def scan(texts, forms):
            found = []
            for a, b in blocks([len(t) for t in texts]):
                found += restored(texts[a:b], forms[a:b])
            return [found]
        return scan

    rows = outputs.select(*keep, F.col(form).alias("_form"), F.col(output).alias("_whole"))
    found = scan_texts(rows, "_whole", [*keep, "_form"], "restored binary", start, beside="_form")
    return found.select(*keep, F.col("restored").cast("string").alias("restored"))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how its text is cut and arranged, and digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"), "doc_id", ["doc_id"])
    made = made.withColumn("output_sha256", F.sha2("output", 256))
    back = restore(made, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"])
    return back.withColumn("restored_sha256", F.sha2("restored", 256)).drop("restored")
