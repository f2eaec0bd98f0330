"""SentencePiece encoding and decoding by vectorised merge rounds.

A batch of texts is cut into units at the marks that stand for spaces, since no
piece holds such a mark after another character, and only distinct units are
encoded. Their symbols lie in one flat array. In each round every unit finds its
best-ranked neighbouring pair, all its occurrences are merged from the left at
once, and the array is compacted; units without a pair left drop out. Characters
without a piece become byte pieces.

One case needs care: a fresh piece can take part in a pair that ranks before the
one just merged. Where the vocabulary allows that, a round merges only the
leftmost occurrence, so the result is the same as merging one pair at a time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from natlens.llm.words import expand, steps

SPACE = "▁"
UNICODE = 0x110000
#: What the id of the unknown piece reads as.
UNKNOWN = " ⁇ "


class Codec(NamedTuple):
    """Symbols are piece ids; a character without a piece is the number of pieces plus its code point."""

    size: int
    symbol_of: np.ndarray  # by code point
    pairs: np.ndarray  # left symbol * (size + UNICODE) + right symbol, ascending
    merged: np.ndarray
    rank: np.ndarray
    alone: np.ndarray  # True where only the leftmost occurrence may merge in a round
    byte_ids: np.ndarray
    texts: pa.Array  # bytes that each piece stands for
    is_byte: np.ndarray


def load_codec(model_file: str) -> Codec:
    """Read a BPE model with byte fallback and without text normalisation.

    Other kinds of model raise ValueError, as this codec would not match them.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    ids = range(size)
    pieces = [model.id_to_piece(i) for i in ids]
    is_byte = np.array([model.is_byte(i) for i in ids], bool)
    plain = {piece: i for i, piece in enumerate(pieces)
             if not (is_byte[i] or model.is_control(i) or model.is_unknown(i))}
    probe = "  ﬁ Ａ\t½ "
    if (is_byte.sum() != 256 or any(SPACE in piece.lstrip(SPACE) for piece in plain)
            or any(model.is_unused(i) for i in ids) or model.decode(model.encode(probe)) != probe):
        raise ValueError(f"{model_file} is not a byte-fallback BPE model without normalisation")
    symbol_of = np.arange(size, size + UNICODE, dtype=np.int64)
    for piece, i in plain.items():
        if len(piece) == 1:
            symbol_of[ord(piece)] = i
    symbols = {chr(code): int(symbol_of[code]) for piece in plain for code in map(ord, piece)} | plain
    scores = np.array([model.get_score(i) for i in ids])
    ranks = np.unique(-scores, return_inverse=True)[1]
    found, first_use = {}, np.full(size, len(ids) + 1)
    for piece, i in plain.items():
        for cut in range(1, len(piece)):
            left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if left is not None and right is not None:
                found[left * (size + UNICODE) + right] = i
                for part in (left, right):
                    if part < size:
                        first_use[part] = min(first_use[part], ranks[i])
    pairs = np.array(sorted(found), np.int64)
    merged = np.array([found[pair] for pair in pairs.tolist()], np.int64)
    values = [bytes([int(piece[1:-1], 16)]) if is_byte[i] else
              b"" if model.is_control(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
    values[model.unk_id()] = UNKNOWN.encode()
    return Codec(size, symbol_of, pairs, merged, ranks[merged], (first_use <= ranks)[merged],
                 np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), pa.array(values, pa.binary()), is_byte)


def _merge(codec: Codec, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each unit until no pair is left; `unit` is ascending. Returns symbols and their units."""
    done_symbols, done_units = [], []
    none = len(codec.texts)
    place, rank = np.zeros(len(symbols), np.int32), np.full(len(symbols), none, np.int32)
    changed = np.arange(len(symbols))
    while len(symbols):
        # Only pairs with a fresh piece need a new look into the table.
        changed = changed[changed < len(symbols) - 1]
        pair = symbols[changed] * (codec.size + UNICODE) + symbols[changed + 1]
        place[changed] = found = np.minimum(np.searchsorted(codec.pairs, pair), len(codec.pairs) - 1)
        rank[changed] = np.where((codec.pairs[found] == pair) & (unit[changed] == unit[changed + 1]), codec.rank[found], none)
        rank[-1] = none
        begin = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(unit))))
        active = best < none
        done_symbols.append(symbols[~active])
        done_units.append(unit[~active])
        take = np.flatnonzero(active & (rank == best))
        # Of pairs that overlap in a chain, every second one merges, from the left.
        first = np.append(True, unit[take[1:]] != unit[take[:-1]])[:len(take)]
        fresh = first | np.append(True, np.diff(take) > 1)[:len(take)]
        chain = np.maximum.accumulate(np.where(fresh, np.arange(len(take)), 0))
        careful = np.zeros(int(unit[-1]) + 1, bool)
        careful[unit[take[codec.alone[place[take]]]]] = True
        take = take[((np.arange(len(take)) - chain) % 2 == 0) & (first | ~careful[unit[take]])]
        symbols[take] = codec.merged[place[take]]
        active[take + 1] = False
        touched = np.zeros(len(symbols), bool)
        touched[take] = touched[np.maximum(take - 1, 0)] = True
        symbols, unit, place, rank, touched = (x[active] for x in (symbols, unit, place, rank, touched))
        changed = np.flatnonzero(touched)
    order = np.argsort(np.concatenate(done_units), kind="stable") if done_units else []
    return (np.concatenate(done_symbols)[order], np.concatenate(done_units)[order]) if done_units else (symbols, unit)


def _spell_bytes(codec: Codec, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    rare = symbols >= codec.size
    if not rare.any():
        return symbols, unit
    spelled = [chr(code).encode() for code in (symbols[rare] - codec.size).tolist()]
    length = np.ones(len(symbols), int)
    length[rare] = [len(x) for x in spelled]
    out, is_rare = np.repeat(symbols, length), np.repeat(rare, length)
    out[is_rare] = codec.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return out, np.repeat(unit, length)


def encode(codec: Codec, texts: pa.Array) -> pa.Array:
    """Lists of piece ids, without begin and end ids."""
    marked = pc.replace_substring(pc.binary_join_element_wise("", texts, " "), " ", SPACE)
    marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked)
    # A unit begins at every mark that does not follow another one.
    cut = pc.replace_substring(pc.replace_substring(marked, SPACE, " " + SPACE), SPACE + " ", SPACE)
    lists = pc.split_pattern(cut, " ")
    bounds, flat = lists.offsets.to_numpy(), lists.flatten()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    starts = np.concatenate([[0], np.cumsum(filled)])[bounds - bounds[0]]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    units, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    code_points = np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)
    unit = np.repeat(np.arange(len(distinct)), pc.utf8_length(distinct).to_numpy(zero_copy_only=False))
    symbols, unit = _spell_bytes(codec, *_merge(codec, codec.symbol_of[code_points], unit))
    size = np.bincount(unit, minlength=len(distinct))
    ids = symbols[expand((np.cumsum(size) - size)[units], size[units])]
    ends = np.concatenate([[0], np.cumsum(size[units])])
    return pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(ids, pa.int32()))


def _readable(codec: Codec, ids: list[int]) -> str:
    """Bytes that are no UTF-8 each become the replacement character."""
    data, out = b"", []
    for i in [*ids, None]:
        if i is not None and codec.is_byte[i]:
            data += codec.texts[i].as_py()
            continue
        while data:
            size = next((n for n in range(1, 5) if len(data) >= n and _is_character(data[:n])), 0)
            out.append(data[:size].decode() if size else "�")
            data = data[max(size, 1):]
        if i is not None:
            out.append(codec.texts[i].as_py().decode())
    return "".join(out)


def _is_character(data: bytes) -> bool:
    try:
        return len(data.decode()) == 1
    except UnicodeDecodeError:
        return False


def decode(codec: Codec, lists: pa.Array) -> pa.Array:
    """Texts of lists of piece ids; the space before the first word is dropped."""
    ids = lists.flatten()
    bounds = lists.offsets.to_numpy()
    pieces = pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), codec.texts.take(ids))
    joined = pc.binary_join(pieces, b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([_readable(codec, x) for x in lists.to_pylist()], pa.string())
    # A space that a byte piece or the unknown piece begins with belongs to the text.
    first = np.append(ids.to_numpy(zero_copy_only=False), 0)[bounds[:-1] - bounds[0]]
    kept = pc.or_(pc.starts_with(texts, UNKNOWN), pa.array(codec.is_byte[first]))
    return pc.if_else(kept, texts, pc.replace_substring_regex(texts, r"\A ", ""))


def encoded(text: Column, codec: Codec) -> Column:
    """Piece ids of a text as array<int>; a null text gives an empty list."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        parts = [encode(codec, part) for part in steps(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return run(text)


def decoded(ids: Column, codec: Codec) -> Column:
    """Text of an array of piece ids; a null array gives an empty text, a null id within it is skipped."""
    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        return decode(codec, lists)

    return run(F.coalesce(F.array_compact(ids), F.array().cast("array<int>")))


def round_trip(text: Column, codec: Codec) -> Column:
    """Struct of a text's piece ids and the text decoded from them, in one pass; a null text counts as empty."""
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def run(texts: pa.Array) -> pa.Array:
        parts = [encode(codec, part) for part in steps(texts)]
        parts = [pa.StructArray.from_arrays([ids, decode(codec, ids)], fields=list(kind)) for ids in parts]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run(text)
