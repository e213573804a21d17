"""Find benchmark items in documents, exactly or with a few edits.

Documents and items are reduced to lower-case words with single spaces. An item may differ by one edit for
``CHARACTERS_PER_EDIT`` characters. It is cut into one piece more than its error budget, so any occurrence
within the budget holds at least one piece unchanged. One automaton finds the exact hits of all pieces in a
whole text; around each, Myers' bit-parallel algorithm gives the item's smallest edit distance.

Items that are too short for an edit after this reduction count only as whole words.
Items without a word (null ones too) take no part; repeated items are each reported. A null or empty document holds no item. Lengths
and edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import WORD_BYTES, read_table, row_blocks, scan_texts

CHARACTERS_PER_EDIT = 20
#: Bytes of items that one automaton holds; more items are looked for in further passes.
BLOCK_BYTES = 4 << 20


def plain(text: bytes | None) -> str:
    """Words in lower case with single spaces, one character for each byte."""
    return b" ".join((text or b"").translate(WORD_BYTES).split()).decode("latin-1")


class Item:
    def __init__(self, item_id, text: str):
        self.item_id, self.text = item_id, text
        self.edits = len(text) // CHARACTERS_PER_EDIT
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        n = self.edits + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def distance(self, text: str) -> tuple[int, int]:
        """The smallest edit distance of the item to any part of ``text``, and where the first such part ends.

        Bit i of ``up`` and ``down`` says that the table's column rises or falls from row i to row i + 1.
        """
        top, mask = 1 << len(self.text) - 1, (1 << len(self.text)) - 1
        up, down, now = mask, 0, len(self.text)
        best, end = now, 0
        for at, c in enumerate(text, 1):
            same = self.places.get(c, 0)
            level = ((same & up) + up ^ up) | same | down
            rises, falls = down | ~(level | up) & mask, up & level
            now += bool(rises & top) - bool(falls & top)
            rises, falls = rises << 1, falls << 1
            up, down = (falls | ~(same | down | rises)) & mask, rises & (same | down) & mask
            if now < best:
                best, end = now, at
        return best, end


class Finder:
    """Looks for a block of items in texts."""

    def __init__(self, items: list[tuple]):
        self.items = [Item(key, text) for key, text in items]
        found: dict[str, list] = {}
        for n, item in enumerate(self.items):
            for offset, piece in item.pieces():
                found.setdefault(piece, []).append((n, offset, len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The best place of each item that is in the text within its budget."""
        windows: dict[int, set[int]] = {}
        for end, owners in self.automaton.iter(text):
            for n, offset, size in owners:
                windows.setdefault(n, set()).add(end + 1 - size - offset)
        found = []
        for n, starts in sorted(windows.items()):
            item, best = self.items[n], None
            size, spare = len(item.text), item.edits
            past = -size - 1  # an item that lacks its beginning starts before the text
            if not spare:  # a short item: its first place between spaces or the text's ends
                starts = sorted(s for s in starts if text[max(0, s - 1):s] in " " and text[s + size:s + size + 1] in " ")[:1]
            for start in sorted(starts):
                if start <= past:
                    continue
                # Pieces of one occurrence point to starts a few edits apart; one window holds them all.
                past = start + spare
                first = max(0, start - spare)
                distance, end = item.distance(text[first:start + size + 2 * spare])
                if distance <= item.edits and (best is None or distance < best["edits"]):
                    best = {"item_id": item.item_id, "edits": distance, "end": first + end}
            if best:
                found.append(best)
        return found


def find_items(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``keep`` and ``leaks``: the items that each document holds, with edits and where they end in its words."""
    usable = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("binary").alias("text"))
    kind = "array<struct<item_id:long,edits:int,end:long>>"
    found = docs.select(*keep, *({text} - set(keep)), F.lit(None).cast(kind).alias("_before"))
    held = [c for c in found.columns if c != "_before"]
    for block in row_blocks(usable, BLOCK_BYTES, lambda r: len(r.text or b"")):
        texts = [(r.id, t) for r in block if (t := plain(r.text))]
        if not texts:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(texts)

        def start(shared=shared):
            finder = Finder(shared.value)
            return lambda texts: [[finder.find(plain(t)) for t in texts]]

        found = scan_texts(found, text, [*held, "_before"], f"_leaks {kind}", start)
        found = found.select(*held, F.concat(F.coalesce("_before", F.array().cast(kind)), "_leaks").alias("_before"))
    return found.select(*keep, F.coalesce("_before", F.array().cast(kind)).alias("leaks"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item in each document that holds it, with its edits and where it ends in the words."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_items(docs, items, ["doc_id"]).select("doc_id", F.inline("leaks"))
