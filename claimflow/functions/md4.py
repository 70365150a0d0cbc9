"""MD4 message digest (RFC 1320) as a vectorised pandas UDF.

Spark has no MD4 function, and the claim digests must equal MD4 of each id's UTF-8 bytes. The
digest runs on the executors over Arrow batches: rows are grouped by their padded block count and
each group is hashed with NumPy ``uint32`` arrays, one vector operation per MD4 step for the whole
group. MD4 is cryptographically broken; it serves only as a compatible identifier here.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Initial chaining values A, B, C, D (RFC 1320, section 3.3).
_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
# Additive constants of rounds 2 and 3 (RFC 1320, section 3.4).
_ROUND2_K = 0x5A827999
_ROUND3_K = 0x6ED9EBA1
# Shift amounts of rounds 1, 2 and 3.
_ROUND1_S = (3, 7, 11, 19)
_ROUND2_S = (3, 5, 9, 13)
_ROUND3_S = (3, 9, 11, 15)
# Word order within a block for rounds 2 and 3 (round 1 takes the words in order).
_ROUND2_ORDER = (0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15)
_ROUND3_ORDER = (0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15)

_U32 = np.uint32


def _rotl(x: np.ndarray, s: int) -> np.ndarray:
    return (x << _U32(s)) | (x >> _U32(32 - s))


def _pad(messages: list[bytes]) -> np.ndarray:
    """Pad messages of one padded length into a ``(rows, words)`` little-endian uint32 matrix."""
    lengths = np.fromiter((len(m) for m in messages), dtype=np.int64, count=len(messages))
    width = int(((lengths.max() + 8) // 64 + 1) * 64)
    out = np.zeros((len(messages), width), dtype=np.uint8)
    buf = np.frombuffer(b"".join(messages), dtype=np.uint8)
    offsets = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    cols = np.arange(width)
    inside = cols[None, :] < lengths[:, None]
    if buf.size:
        out[inside] = buf[(offsets[:, None] + cols[None, :])[inside]]
    rows = np.arange(len(messages))
    out[rows, lengths] = 0x80
    bit_lengths = (lengths * 8).astype("<u8").view(np.uint8).reshape(-1, 8)
    out[:, width - 8 :] = bit_lengths
    return out.view("<u4").astype(_U32)


def _digest_words(words: np.ndarray) -> np.ndarray:
    """MD4 of each row of a padded word matrix; returns ``(rows, 4)`` chaining values."""
    n = words.shape[0]
    state = [np.full(n, v, dtype=_U32) for v in _INIT]
    with np.errstate(over="ignore"):
        for block in range(words.shape[1] // 16):
            x = words[:, block * 16 : (block + 1) * 16]
            a, b, c, d = state
            for i in range(16):
                f = (b & c) | (~b & d)
                a, b, c, d = d, _rotl(a + f + x[:, i], _ROUND1_S[i % 4]), b, c
            for i in range(16):
                g = (b & c) | (b & d) | (c & d)
                k = _ROUND2_ORDER[i]
                a, b, c, d = d, _rotl(a + g + x[:, k] + _U32(_ROUND2_K), _ROUND2_S[i % 4]), b, c
            for i in range(16):
                h = b ^ c ^ d
                k = _ROUND3_ORDER[i]
                a, b, c, d = d, _rotl(a + h + x[:, k] + _U32(_ROUND3_K), _ROUND3_S[i % 4]), b, c
            state = [state[0] + a, state[1] + b, state[2] + c, state[3] + d]
    return np.stack(state, axis=1)


def md4_hex_values(values: pd.Series) -> pd.Series:
    """Lower-case hex MD4 of each string's UTF-8 bytes; nulls stay null."""
    result = pd.Series([None] * len(values), index=values.index, dtype=object)
    present = values.notna().to_numpy()
    if not present.any():
        return result
    encoded = [s.encode("utf-8") for s in values[present]]
    positions = np.flatnonzero(present)
    blocks = np.fromiter(((len(m) + 8) // 64 + 1 for m in encoded), dtype=np.int64)
    hexes = np.empty(len(encoded), dtype=object)
    for nb in np.unique(blocks):
        members = np.flatnonzero(blocks == nb)
        state = _digest_words(_pad([encoded[i] for i in members]))
        raw = state.astype("<u4").view(np.uint8).reshape(len(members), 16)
        hexes[members] = [bytes(r).hex() for r in raw]
    result.iloc[positions] = hexes
    return result


@F.pandas_udf(StringType())
def _md4_udf(values: pd.Series) -> pd.Series:
    return md4_hex_values(values)


# Spark repeats a deterministic function in every filter on its result; this one it runs once.
_md4_once_udf = F.pandas_udf(md4_hex_values, StringType()).asNondeterministic()


def md4_hex(c: str | Column, filtered: bool = False) -> Column:
    """Column of the MD4 digest (32 lower-case hex characters) of a string column's UTF-8 bytes.

    With ``filtered``, filters on the column use its values instead of digesting again.
    """
    return (_md4_once_udf if filtered else _md4_udf)(F.col(c) if isinstance(c, str) else c)
