"""Byte-level BPE encoding and decoding of text columns.

The merge ranks are compiled into a finite-state transducer over bytes, built
state by state as texts need it.  A prefix of a piece has one encoding, and a
token may follow another exactly when merging the two strings together gives
the two tokens back.  A state therefore holds the start positions from which a
vocabulary entry may still grow, each with the tokens that lead there; tokens
that all of them share are emitted at once.  The lookahead is at most the
longest vocabulary entry, whatever the piece's length.

Decoding runs the bytes of the ids through an incremental UTF-8 decoder, which
keeps a character cut between two blocks until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The vocabulary's published split pattern: merges never cross the border of a match.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 600_000  # of a Python worker; about 1 kB each with the states that encode them
PIECE_CHARS = 64
DECODE_BLOCK = 1 << 16
BATCH_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a local file with one ``base64-token rank`` line per token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Turns the bytes of one piece into token ids, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = CACHED_PIECES // 3):
        self.ranks, self.max_states = ranks, max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        numbers: dict[bytes, int] = {b"": 0}
        self.grown: dict[int, tuple[int, int | None]] = {}  # (prefix, byte) -> longer prefix, its token
        for token in ranks:
            for end in range(1, len(token) + 1):
                prefix = token[:end]
                if prefix not in numbers:
                    numbers[prefix] = len(numbers)
                    self.grown[numbers[prefix[:-1]] << 8 | prefix[-1]] = numbers[prefix], ranks.get(prefix)
        self.edges: dict[int, tuple[list, list]] = {}
        self.follows: dict[int, bool] = {}  # last token and next one, packed
        self._clear()

    def _clear(self) -> None:
        self.states = [((0, None, ()),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _edges(self, token: int) -> tuple[list, list]:
        """How a token's first and last parts grow as it is merged: (rank of the merge, part)."""
        if token not in self.edges:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            first, last = [(-1, parts[0])], [(-1, parts[-1])]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append((rank, parts[0]))
                if at == len(parts) - 1:
                    last.append((rank, parts[-1]))
            self.edges[token] = first, last
        return self.edges[token]

    def _may_follow(self, last: int | None, token: int) -> bool:
        if last is None:
            return True
        pair = last << 32 | token
        found = self.follows.get(pair)
        if found is None:
            if len(self.follows) >= 2 * self.max_states:
                self.follows.clear()
            found = self.follows[pair] = self._border_holds(last, token)
        return found

    def _border_holds(self, last: int, token: int) -> bool:
        """No merge across the border comes before the merges that complete both tokens."""
        lefts, rights = self._edges(last)[1], self._edges(token)[0]
        i = j = 0
        never = len(self.ranks)
        while True:
            next_left = lefts[i + 1][0] if i + 1 < len(lefts) else never
            next_right = rights[j + 1][0] if j + 1 < len(rights) else never
            across = self.ranks.get(lefts[i][1] + rights[j][1], never)
            # Of merges with equal rank the leftmost comes first.
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _move(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        state, arrived, emitted = [], None, ()
        for prefix, last, pending in self.states[number]:
            grown = self.grown.get(prefix << 8 | byte)
            if grown:
                longer, token = grown
                state.append((longer, last, pending))
                if token is not None and arrived is None and self._may_follow(last, token):
                    arrived = (0, token, (*pending, token))
        state.append(arrived)
        if all([pending for _, _, pending in state]):
            # Tokens shared by the smallest and the largest sequence are shared by all.
            sequences = [pending for _, _, pending in state]
            low, high = min(sequences), max(sequences)
            shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), len(low))
            if shared:
                emitted = low[:shared]
                state = [(prefix, last, pending[shared:]) for prefix, last, pending in state]
        move = self._number(tuple(state)), emitted
        self.moves[number << 8 | byte] = move
        return move

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        number, out = 0, []
        for byte in piece:
            if len(self.states) > self.max_states:
                state = self.states[number]
                self._clear()
                number = self._number(state)
            number, emitted = self.moves.get(number << 8 | byte) or self._move(number, byte)
            if emitted:
                out += emitted
        return [*out, *self.states[number][-1][2]]


class PieceIds(dict):
    """Packed ids by piece; common pieces are encoded once, and the table is bounded."""

    def __init__(self, ranks: dict[bytes, int], cached: int = CACHED_PIECES):
        super().__init__()
        self.cached, self.transducer = cached, Transducer(ranks, cached // 3)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode()), dtype="<u4").tobytes()
        if len(piece) <= PIECE_CHARS:
            if len(self) >= self.cached:
                self.clear()
            self[piece] = ids
        return ids


_compiled: list[tuple[dict[bytes, int], PieceIds]] = []


def _piece_ids(ranks: dict[bytes, int], cached: int) -> PieceIds:
    """The table for these ranks, kept for the next task of the same Python worker."""
    if not _compiled or _compiled[0][0] is not ranks or _compiled[0][1].cached != cached:
        _compiled[:] = [(ranks, PieceIds(ranks, cached))]
    return _compiled[0][1]


class TokenBytes:
    """The bytes of all tokens in one array, to look up many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.data[shift + np.arange(len(shift))].tobytes()


def decode_stream(ids: np.ndarray, tokens: TokenBytes) -> Iterator[str]:
    """Text of a sequence of ids, block by block; malformed bytes become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for at in range(0, len(ids), DECODE_BLOCK):
        yield decoder.decode(tokens.join(ids[at:at + DECODE_BLOCK]))
    yield decoder.decode(b"", final=True)


def _with_columns(df: DataFrame, source: str, targets: dict[str, T.DataType], make) -> DataFrame:
    """``df`` with columns computed from another by a function from an Arrow array to a list of them."""
    kept = [c for c in df.columns if c not in targets]
    frame = df.select(*(f"`{c}`" for c in kept))

    def add(batches):
        convert = make()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(at, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*rows.columns, *convert(rows.column(kept.index(source)))],
                                                 [*kept, *targets])

    return frame.mapInArrow(add, T.StructType([*frame.schema, *(T.StructField(*t) for t in targets.items())]))


def _encoder(ranks: dict[bytes, int], cached: int = CACHED_PIECES):
    import regex
    split, packed = regex.compile(PIECE_PATTERN).findall, _piece_ids(ranks, cached)
    return lambda texts: pa.array([b"".join(map(packed.__getitem__, split(t.as_py() or ""))) for t in texts], pa.binary())


def _decoder(ranks: dict[bytes, int]):
    """Decodes a column of ids: all rows in one pass if each is valid UTF-8, else row by row."""
    tokens = TokenBytes(ranks)

    def decode(column: pa.Array) -> pa.Array:
        packed = [row.as_buffer() or b"" for row in column]
        ids = np.frombuffer(b"".join(packed), dtype="<u4")
        ends = np.concatenate([[0], np.cumsum(tokens.lengths[ids])])[np.cumsum([0, *(len(row) // 4 for row in packed)])]
        data = tokens.join(ids)
        first = np.frombuffer(data, np.uint8)[ends[:-1][ends[:-1] < ends[1:]]]
        if ends[-1] < 1 << 31 and not ((first & 0xC0) == 0x80).any() and _valid(data):
            return pa.StringArray.from_buffers(len(column), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
        return pa.array(["".join(decode_stream(np.frombuffer(row, dtype="<u4"), tokens)) for row in packed], pa.string())
    return decode


def _valid(data: bytes) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for at in range(0, len(data), DECODE_BLOCK):
            decoder.decode(data[at:at + DECODE_BLOCK])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of a text column as packed little-endian 32-bit integers.

    Every text is encoded whole and without special tokens; a null or empty
    text has no ids.  All rows and other columns are kept; a column already
    named ``ids_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode = _encoder(shared.value)
        return lambda texts: [encode(texts)]

    return _with_columns(df, text_col, {ids_col: T.BinaryType()}, make)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of a column of packed ids; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        decode = _decoder(shared.value)
        return lambda column: [decode(column)]

    return _with_columns(df, ids_col, {text_col: T.StringType()}, make)


def encode_and_decode(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids",
                      decoded_col: str = "decoded", cached: int = CACHED_PIECES) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass, to check ids while they are at hand.

    A smaller ``cached`` saves memory in every Python worker and takes more time.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode, decode = _encoder(shared.value, cached), _decoder(shared.value)

        def both(texts):
            ids = encode(texts)
            return [ids, decode(ids)]
        return both

    return _with_columns(df, text_col, {ids_col: T.BinaryType(), decoded_col: T.StringType()}, make)
