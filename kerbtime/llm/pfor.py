"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

See Zukowski, Héman, Nes and Boncz, "Super-scalar RAM-CPU cache compression", ICDE 2006. Each
block of 256 values is stored as its minimum and the deltas from that minimum. Deltas are bit-packed
at the width required by a chosen percentile, and the high bits of outliers are stored in an
exception list. The block layout is little-endian:

    uint32 minimum, uint8 width, uint8 number of exceptions, uint8 bytes per exception
    width x 32 bytes: one bit plane per bit of the deltas, least significant first
    exception positions within the block, one byte each
    exception high bits
"""

import numpy as np

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("count", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 95) -> tuple[bytes, np.ndarray]:
    """Encode the values and return the concatenated blocks and each block's size in bytes.

    A partial final block is padded with its last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must lie above 0 and be at most 100.")
    if not len(values):
        return b"", np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["base"] = blocks.min(axis=1)
    deltas = blocks - header["base"][:, None]
    rank = int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1
    header["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])

    high_bits = deltas >> header["width"][:, None]
    block_idx, positions = np.nonzero(high_bits)
    header["count"] = np.bincount(block_idx, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    planes = np.empty((len(blocks), header["width"].max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, axis=1, bitorder="little"
        )
    sections = [
        header.view(np.uint8),
        planes[_prefix_mask(header["width"], planes.shape[1])].ravel(),
        positions,
        high_bits[block_idx, positions][:, None].view(np.uint8)[
            _prefix_mask(header["high_bytes"][block_idx], 4)
        ],
    ]
    sizes = _section_sizes(header)
    section_ids = _byte_section_ids(sizes)
    data = np.empty(len(section_ids), np.uint8)
    for section_id, section in enumerate(sections):
        data[section_ids == section_id] = section
    return data.tobytes(), sizes.sum(axis=1)


def decode(encoded: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode the complete blocks at offsets ``block_starts``, which must span all of ``encoded``."""
    data = np.frombuffer(encoded, np.uint8)
    header = (
        data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    section_ids = _byte_section_ids(_section_sizes(header))
    if len(section_ids) != len(data):
        raise ValueError("The blocks do not have the sizes that their headers state.")
    planes = np.zeros(
        (len(header), header["width"].max(initial=0), _PLANE_BYTES), np.uint8
    )
    planes[_prefix_mask(header["width"], planes.shape[1])] = data[
        section_ids == 1
    ].reshape(-1, _PLANE_BYTES)
    deltas = np.zeros((len(header), BLOCK_SIZE), "<u4")
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")

    block_idx = np.repeat(np.arange(len(header)), header["count"])
    high_bits = np.zeros((len(block_idx), 4), np.uint8)
    high_bits[_prefix_mask(header["high_bytes"][block_idx], 4)] = data[section_ids == 3]
    deltas[block_idx, data[section_ids == 2]] |= (
        high_bits.view("<u4").ravel() << header["width"][block_idx]
    )
    return (deltas + header["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _prefix_mask(counts: np.ndarray, n_cols: int) -> np.ndarray:
    """Return a mask that selects the first ``counts[i]`` of ``n_cols`` columns in row ``i``."""
    return np.arange(n_cols) < counts[:, None]


def _section_sizes(header: np.ndarray) -> np.ndarray:
    width = header["width"].astype(np.int64)
    count = header["count"].astype(np.int64)
    header_sizes = np.full(len(header), _HEADER_DTYPE.itemsize)
    return np.column_stack(
        [header_sizes, width * _PLANE_BYTES, count, count * header["high_bytes"]]
    )


def _byte_section_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the section id (0-3) of each encoded byte within its block."""
    return np.repeat(np.tile(np.arange(4, dtype=np.uint8), len(sizes)), sizes.ravel())
