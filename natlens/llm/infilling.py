"""Fill-in-the-middle samples: a text is cut into prefix, middle and suffix, and the middle moves to the end.

Cuts fall between lines, so their places follow from line counts. A rolling hash
over the last 32 bytes ends a chunk wherever its upper bits are zero; passages
that many texts share therefore fall into the same chunks wherever they stand.
What a chunk contributes, its code points and the places of its line ends, is
worked out once and kept in a cache under the chunk's own bytes, so a hit always
is the same content. Adding up the line counts of a text's chunks shows which
chunk holds a cut, and that chunk's line ends give its place.
"""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from natlens.llm.words import steps

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Zero bits that end a chunk: one byte in 1,024 does, on average.
BOUNDARY_BITS = 10
#: Bytes of chunks that a task remembers, in either of two generations.
CACHE_BYTES = 8 << 20

#: A fixed pseudo-random number for every byte value.
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


class Chunk(NamedTuple):
    """Places after each line end, in bytes and in code points; the last pair is the chunk's own end."""

    lines: int
    bytes_to: np.ndarray
    points_to: np.ndarray


def summary(chunk: bytes) -> Chunk:
    data = np.frombuffer(chunk, np.uint8)
    ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
    points = np.cumsum((data & 0xC0) != 0x80)
    return Chunk(len(ends) - 1, ends, points[ends - 1])


class ChunkCache:
    """Summaries by content. The older generation is dropped when the newer one is full; results never depend on it."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self.max_bytes, self.size, self.new, self.old = max_bytes, 0, {}, {}

    def get(self, chunk: bytes) -> Chunk:
        found = self.new.get(chunk)
        if found is None:
            found = self.old.get(chunk) or summary(chunk)
            if self.size > self.max_bytes:
                self.old, self.new, self.size = self.new, {}, 0
            self.new[chunk] = found
            self.size += len(chunk) + 16 * len(found.bytes_to)
        return found


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the content ends a chunk: places after a byte at which the hash of the last 32 bytes begins with zeros."""
    marks = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        marks[reach:] += marks[:-reach] << np.uint32(reach)
    return np.flatnonzero(marks >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1


def _place(chunks: list[Chunk], line_sums: list[int], byte_sums: list[int], point_sums: list[int], line: int) -> tuple[int, int]:
    """Bytes and code points before the end of the `line`-th line; a last line without an end stops with the text."""
    if line == 0:
        return 0, 0
    if line > line_sums[-1]:
        return byte_sums[-1], point_sums[-1]
    at = int(np.searchsorted(line_sums, line)) - 1
    inside = line - line_sums[at] - 1
    return byte_sums[at] + int(chunks[at].bytes_to[inside]), point_sums[at] + int(chunks[at].points_to[inside])


def rearranged(text: bytes, ends: np.ndarray, draws: list[int], cache: ChunkCache, rate: int, spm_rate: int) -> dict:
    """One text's sample. `ends` are its chunk ends, `draws` four numbers: two for the cuts, two for the form."""
    bounds = [0, *ends.tolist()]
    if bounds[-1] != len(text):
        bounds.append(len(text))
    chunks = [cache.get(text[a:b]) for a, b in zip(bounds, bounds[1:])]
    line_sums = list(accumulate((c.lines for c in chunks), initial=0))
    lines = line_sums[-1] + (len(text) > 0 and text[-1] != 10)
    plain = not text or draws[2] % 100 >= rate or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if plain:
        return {"n": lines, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    point_sums = list(accumulate((int(c.points_to[-1]) for c in chunks), initial=0))
    first, last = sorted(draw % (lines + 1) for draw in draws[:2])
    (a, a_points), (b, b_points) = (_place(chunks, line_sums, bounds, point_sums, line) for line in (first, last))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < spm_rate:
        form, parts = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)
    else:
        form, parts = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)
    return {"n": lines, "form": form, "prefix_chars": a_points, "middle_chars": b_points - a_points, "output": b"".join(parts)}


KIND = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                  ("output", pa.string())])


def infilling_of(text: Column, draws: Column, rate: int = 100, spm_rate: int = 50) -> Column:
    """Struct n (lines), form (plain, psm or spm), prefix_chars, middle_chars and output.

    `draws` is a string of at least 32 hexadecimal digits, whose first four
    groups of eight fix the two cuts and the form, so a text's sample can be made
    again. `rate` percent of the texts are rearranged, `spm_rate` percent of them
    with the suffix first. Empty and null texts, and texts that already hold one
    of the marks, stay plain: their output is the text itself (empty for null),
    and the character counts are null.
    """
    cache: list[ChunkCache] = []

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def sample(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        if not cache:
            cache.append(ChunkCache())
        done, parts = 0, []
        for part in steps(texts):
            encoded = [value.encode() for value in part.to_pylist()]
            # The hash runs over all texts of the step at once; a text's first 31 bytes see the text before it, which
            # moves a boundary there at most.
            ends = chunk_ends(np.frombuffer(b"".join(encoded), np.uint8))
            starts = np.cumsum([0, *map(len, encoded)])
            cuts = np.searchsorted(ends, starts, side="right")
            rows = []
            for i, (value, digits) in enumerate(zip(encoded, drawn.slice(done, len(part)).to_pylist())):
                numbers = [int(digits[k:k + 8], 16) for k in (0, 8, 16, 24)]
                rows.append(rearranged(value, ends[cuts[i]:cuts[i + 1]] - starts[i], numbers, cache[0], rate, spm_rate))
            columns = [pa.array([row[name] for row in rows], pa.binary() if name == "output" else KIND.field(name).type)
                       for name in KIND.names]
            parts.append(pa.StructArray.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], fields=list(KIND)))
            done += len(part)
        return pa.concat_arrays(parts) if parts else pa.array([], KIND)

    return sample(text, draws)


def restored(output: Column, form: Column) -> Column:
    """The original text of a sample, from its output and form alone."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
