"""Words and their token ids in a minimal acyclic transducer, a file that tasks map into memory.

Words that end alike share their last states. Every edge carries the number of words that
sort before those beyond it, so the sum along a word's path is its place in sorted order,
and the ids lie there. All words of a batch take their next step at once. The file has a
fixed size whatever the corpus, and all Python processes of an executor share its pages.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Longest word kept, in UTF-8 bytes. An edge's key is its state and its symbol: 0 ends a word,
#: and byte b is b + 1.
LONGEST, SYMBOL_BITS = 32, 9


def automaton(words: list[bytes]) -> list[np.ndarray]:
    """Edges of the smallest automaton of sorted, distinct words: keys in order, target states
    and outputs. State 0 is where words end; the last state is the start."""
    states: dict[tuple, int] = {(): 0}
    sizes = [1]  # words from each state on

    def settle(edges: list) -> int:
        """The state with these edges, shared by all that have the same ones."""
        found = tuple(edges)
        if found not in states:
            states[found] = len(sizes)
            sizes.append(sum(sizes[target] for _, target in found))
        return states[found]

    path: list[list] = [[]]  # edges of the states along the last word, whose ends are still open
    last = b""
    for word in words:
        same, most = 0, min(len(last), len(word))
        while same < most and last[same] == word[same]:
            same += 1
        for depth in range(len(last), same, -1):
            path[depth - 1].append((last[depth - 1] + 1, settle(path.pop())))
        path.extend([] for _ in range(len(word) - same))
        path[-1].append((0, 0))
        last = word
    for depth in range(len(last), 0, -1):
        path[depth - 1].append((last[depth - 1] + 1, settle(path.pop())))
    settle(path[0])
    keys, targets, outputs = [], [], []
    for edges, state in states.items():
        before = 0
        for symbol, target in edges:
            keys.append(state << SYMBOL_BITS | symbol)
            targets.append(target)
            outputs.append(before)
            before += sizes[target]
    return [np.array(x, dtype=np.int32) for x in (keys, targets, outputs)]


def save(spark: SparkSession, ids: dict[bytes, bytes], folder: str) -> str:
    """Compile words with their packed 32-bit ids and give the file to all executors, later ones
    included. It stays in the shared `folder`; returns the name that `Lexicon` opens it by."""
    words = sorted(w for w in ids if 0 < len(w) <= LONGEST)
    edges = automaton(words)
    ends = np.cumsum([0, *(len(ids[w]) // 4 for w in words)], dtype=np.int32)
    flat = np.frombuffer(b"".join(map(ids.__getitem__, words)), dtype="<i4")
    data = np.concatenate([np.array([len(edges[0]), len(words)], dtype=np.int32), *edges, ends, flat])
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data.astype("<i4").tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def raw(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of a large string or binary array begin and end, and the bytes of all."""
    _, ends, packed = values.buffers()
    if not len(values):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    return np.frombuffer(ends, np.int64)[values.offset:values.offset + len(values) + 1], np.frombuffer(packed or b"", np.uint8)


def pack(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Groups of ids, each packed as little-endian 32-bit integers. `ends` begins with 0."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(4 * ends.astype(np.int64)), pa.py_buffer(ids.astype("<i4", copy=False).tobytes())])


class Lexicon:
    """A compiled lexicon, opened in a task."""

    def __init__(self, name: str):
        data = np.memmap(SparkFiles.get(name), dtype="<i4", mode="r")
        n, words = data[:2].tolist()
        self.keys, self.targets, self.outputs, rest = np.split(data[2:], [n, 2 * n, 3 * n])
        self.ends, self.ids = rest[:words + 1], rest[words + 1:]
        self.start = int(self.keys[-1]) >> SYMBOL_BITS if n else 0
        self.packed = pack(self.ids, self.ends)  # of all words in sorted order

    def places(self, words: list[bytes] | pa.Array) -> np.ndarray:
        """Each word's place in sorted order, or -1 if the lexicon lacks it."""
        place = np.full(len(words), -1, dtype=np.int64)
        if not len(self.keys) or not len(words):
            return place
        ends, symbols = raw(words if isinstance(words, pa.Array) else pa.array(words, pa.large_binary()))
        begins, sizes = ends[:-1], np.diff(ends)
        rows = np.flatnonzero((sizes > 0) & (sizes <= LONGEST))
        state, total = np.full(len(rows), self.start), np.zeros(len(rows), dtype=np.int64)
        for step in range(LONGEST + 1):
            ended = sizes[rows] == step
            symbol = np.zeros(len(rows), dtype=np.int64)
            symbol[~ended] = symbols[begins[rows[~ended]] + step].astype(np.int64) + 1
            key = (state << SYMBOL_BITS | symbol).astype(np.int32)
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            total = total + self.outputs[edge]
            place[rows[known & ended]] = total[known & ended]
            on = known & ~ended
            rows, state, total = rows[on], self.targets[edge[on]].astype(np.int64), total[on]
            if not len(rows):
                break
        return place

    def lookup(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers, or None."""
        place = self.places(words)
        return self.packed.take(pa.array(place, mask=place < 0)).to_pylist()
