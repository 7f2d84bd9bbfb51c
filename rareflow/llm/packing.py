"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only the number of pieces of each length matters for packing, so the plan is made from a
histogram with at most `capacity` rows. A Martello-Toth reduction first fixes sets that
dominate every alternative: a piece no other fits beside, two pieces that fill a sequence,
a piece with the largest that fits when three never do, or when no two smaller ones together
are larger. What is left is packed best-fit decreasing, many equal sequences at a time. Each
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.llm.batches import map_slices
from rareflow.llm.token_ids import word_tokenizer
from rareflow.operators.windows import positions
from rareflow.sources.lake import checkpoint_root


#: Documents tokenized at once, which then share the work on their new words.
ROWS = 2048


class Plan:
    """Places for `counts[length]` pieces: runs of (length, pieces, first sequence, pieces
    per sequence, offset in the sequence)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.reduce()
        self.fixed = self.sequences
        self.best_fit()

    def fix(self, lengths: list[int], times: int) -> None:
        """Open `times` sequences that hold `lengths`."""
        offset = 0
        for n in lengths:
            self.runs.append((n, times, self.sequences, 1, offset))
            self.left[n] -= times
            offset += n
        self.sequences += times

    def reduce(self) -> None:
        again = True
        while again:
            again = False
            for n in sorted(self.left, reverse=True):
                while self.left[n]:
                    mate = self.dominating(n)
                    if mate is None:
                        break
                    pair = [n, *mate]
                    self.fix(pair, self.left[n] // 2 if mate == [n] else min(self.left[m] for m in pair))
                    again = True
            self.left = {n: c for n, c in self.left.items() if c}

    def dominating(self, n: int) -> list[int] | None:
        """What dominates all that can share a sequence with a piece of length n, or None."""
        self.left[n] -= 1
        others = sorted(m for m, c in self.left.items() if c and m <= self.capacity - n)
        try:
            if not others:
                return []
            room, best, least = self.capacity - n, others[-1], others[0]
            second = least if self.left[least] > 1 else others[1] if len(others) > 1 else room + 1
            if best == room or least + second > room:
                return [best]
            third = (least if self.left[least] > 2 else second if self.left[second] > 1 + (second == least)
                     else next((m for m in others if m > second), room + 1))
            if least + second + third > room:
                pair = max(m + others[k - 1] for m in others
                           if (k := bisect_right(others, room - m)) and (others[k - 1] != m or self.left[m] > 1 or k > 1))
                return [best] if best >= pair else None
            return None
        finally:
            self.left[n] += 1

    def best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence it fits in."""
        open_at: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, sequences)
        for n in sorted(self.left, reverse=True):
            count = self.left[n]
            rooms = sorted(r for r in open_at if r >= n)
            while count:
                room = rooms[0] if rooms else self.capacity
                each = room // n
                if rooms:
                    first, many = open_at[room].pop()
                    if not open_at[room]:
                        del open_at[room]
                        rooms.pop(0)
                else:
                    first, many = self.sequences, -(-count // each)
                    self.sequences += many
                full, rest = min(many, count // each), 0
                if full < many:
                    rest = count - full * each
                offset = self.capacity - room
                for start, size, k in ((first, full, each), (first + full, int(rest > 0), rest),
                                       (first + full + (rest > 0), many - full - (rest > 0), 0)):
                    if size and k:
                        self.runs.append((n, size * k, start, k, offset))
                    if size and room - k * n:
                        open_at.setdefault(room - k * n, []).append((start, size))
                count -= full * each + rest


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids, cut into pieces of at most `capacity`: id, piece, start, length,
    ids_crc32 and, if asked for, the ids (little-endian unsigned 32-bit)."""

    def make():
        tokenizer = word_tokenizer(tokenizer_path)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for at, ids in enumerate(tokenizer.encode(batch.column(1), end_id)):
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part), part))
            at, piece, start, length, crc, part = zip(*rows) if rows else [()] * 6
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(part, pa.binary())], [*names, "ids"]
            return pa.RecordBatch.from_arrays(columns, names=names)

        return step

    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start bigint, length bigint, "
              "ids_crc32 bigint" + ", ids binary" * with_ids)
    return map_slices(docs.select(id_col, F.col(text_col).cast("string")), make, schema, rows=ROWS)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as it can.

    One row per piece: id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32, [ids,] sequence_id and offset (its place there; sequences have no gaps). Only
    documents longer than `capacity` are cut. A null text counts as empty and holds just the
    end id. Repeated rows are packed one by one; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids).checkpoint()
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(Plan(counts, capacity).runs)
    if not runs:
        return pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    length, many, first, each, offset = np.array(runs, dtype=np.int64).T  # by length, as the pieces below
    begins = np.cumsum(many) - many

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            at = batch.column("_rank").to_numpy() - 1
            run = np.searchsorted(begins, at, side="right") - 1
            place = at - begins[run]
            found = [first[run] + place // each[run], offset[run] + place % each[run] * length[run]]
            kept = [n for n in batch.schema.names if n != "_rank"]
            return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *map(pa.array, found)],
                                              names=[*kept, "sequence_id", "offset"])

        return step

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = positions(pieces, ["length", id_col, "piece"], name="_rank")
    return map_slices(ranked, make, f"{kinds}, sequence_id bigint, offset bigint", rows=10_000)
