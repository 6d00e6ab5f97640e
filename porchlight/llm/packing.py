"""Serialize numeric arrays into one compact binary value, so shuffling a number costs a few bytes instead of a row."""

import struct

import numpy as np
import zstandard

_HEADER = struct.Struct("<3sq")


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays. Bytes of equal significance are grouped into planes, so small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(_HEADER.size + array.nbytes for array in arrays)
    )
    chunks = []
    for array in arrays:
        chunks.append(
            compressor.compress(_HEADER.pack(array.dtype.str.encode(), len(array)))
        )
        for plane in (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(len(array), array.itemsize)
            .T
        ):
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by ``pack``."""
    content = zstandard.decompress(packed)
    arrays, offset = [], 0
    while offset < len(content):
        dtype_code, length = _HEADER.unpack_from(content, offset)
        dtype = np.dtype(dtype_code.decode())
        planes = np.frombuffer(
            content, np.uint8, length * dtype.itemsize, offset + _HEADER.size
        )
        arrays.append(
            np.stack(planes.reshape(dtype.itemsize, length), axis=1).ravel().view(dtype)
        )
        offset += _HEADER.size + planes.size
    return arrays


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Return the deltas between adjacent keys, which compress better than sorted keys. Decode with ``np.cumsum``."""
    return np.diff(keys, prepend=np.uint64(0))
