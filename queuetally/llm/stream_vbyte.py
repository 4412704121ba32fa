"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores unsigned integers in one to four bytes each.

The *data* stream holds each value's significant bytes in little-endian order. The *control* stream holds each
byte width minus one, packed as four two-bit fields per byte, lowest first. Each sequence starts a new control byte.
"""

import numpy as np

from queuetally.llm.arrays import lengths_to_offsets, ranges
from queuetally.llm.texts import Texts

_FIELD_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables: the four byte widths encoded by each control byte, and the bitmask for each width.
_WIDTHS_BY_CONTROL_BYTE = (
    np.arange(256, dtype=np.uint8)[:, None] >> _FIELD_SHIFTS & 3
) + 1
_MASKS_BY_WIDTH = np.array([(1 << 8 * width) - 1 for width in range(5)], np.uint32)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[Texts, Texts]:
    """Encode the sequences of ``values`` delimited by ``offsets``, returning the control and data bytes of each."""
    values = values.astype("<u4", copy=False)
    codes = (
        (values > _MASKS_BY_WIDTH[1]).astype(np.uint8)
        + (values > _MASKS_BY_WIDTH[2])
        + (values > _MASKS_BY_WIDTH[3])
    )
    data = values.view(np.uint8)[_MASKS_BY_WIDTH[1:].take(codes).view(np.uint8) > 0]
    counts = np.diff(offsets)
    fields = np.insert(codes, np.repeat(offsets[1:], -counts % 4), 0).reshape(-1, 4)
    control = sum(
        fields[:, field] << shift for field, shift in enumerate(_FIELD_SHIFTS)
    )
    return Texts(control, lengths_to_offsets(-(-counts // 4))), Texts(
        data, lengths_to_offsets(codes + 1)[offsets]
    )


def decode(control: Texts, data: Texts, counts: np.ndarray) -> np.ndarray:
    """Decode sequences of ``counts`` values into one flat array. Raises ``ValueError`` on inconsistent inputs."""
    if not np.array_equal(control.lengths, -(-counts // 4)):
        raise ValueError("the control bytes do not match the counts")
    padding_fields = ranges(4 * control.offsets[:-1] + counts, -counts % 4)
    widths = np.delete(
        _WIDTHS_BY_CONTROL_BYTE.take(control.data, axis=0).ravel(), padding_fields
    )
    starts = lengths_to_offsets(widths)
    if not np.array_equal(starts[lengths_to_offsets(counts)], data.offsets):
        raise ValueError("the data bytes do not match the control bytes")
    padded = np.concatenate([data.data, np.zeros(4, np.uint8)])
    uint32_at_offset = np.ndarray(len(data.data), "<u4", padded, strides=(1,))
    return uint32_at_offset[starts[:-1]] & _MASKS_BY_WIDTH.take(widths)
