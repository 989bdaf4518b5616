"""Use minimizers to select a small set of corpus suffixes that finds every long repeated substring.

A *window* is a substring of exactly the minimum repeat length. Its *anchor* (minimizer) is the
shorter substring within it that has the lowest hash, so identical windows have identical anchors
at the same offset. Adjacent windows usually share an anchor, and each such run is a *segment*.
"""

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import byte_view, run_starts

SEGMENTS_TYPE = (
    "array<struct<anchor: long, start: int, n_windows: int, lead: int, copies: int>>"
)

_WINDOWS_PER_BATCH = 2**15
_POSITION_BITS = 24
# An odd multiplier that mixes the low bits into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_segments(texts: pa.Array, window: int, anchor_bytes: int) -> pa.ListArray:
    """Split each text into segments that cover each of its windows exactly once.

    A segment covers `n_windows` windows beginning at `start`, with its anchor at byte offset `lead`
    within the segment. Consecutive identical segments in periodic text are run-length encoded,
    with the total count in `copies`.
    """
    data, offsets = byte_view(texts)
    change_points, anchor_positions, hashes = _find_anchor_changes(
        data, window, anchor_bytes
    )
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([change_points, offsets, window_ends]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_indices]
    starts = boundaries[:-1][in_bounds]
    n_windows = np.diff(boundaries)[in_bounds]
    text_indices = text_indices[in_bounds]
    change_indices = np.searchsorted(change_points, starts, side="right") - 1
    anchors = hashes[change_indices]
    anchor_offsets = anchor_positions[change_indices] - starts

    is_run_start = run_starts(text_indices, anchors, n_windows, anchor_offsets)
    candidates = np.flatnonzero(~is_run_start)
    raw_bytes = data.tobytes()
    for i, start, n in zip(
        candidates, starts[candidates].tolist(), n_windows[candidates].tolist()
    ):
        is_run_start[i] = (
            raw_bytes[start - n : start + window - 1]
            != raw_bytes[start : start + n + window - 1]
        )
    run_indices = np.flatnonzero(is_run_start)

    columns = {
        "start": (starts - offsets[text_indices])[run_indices],
        "n_windows": n_windows[run_indices],
        "lead": anchor_offsets[run_indices],
        "copies": np.diff(run_indices, append=len(is_run_start)),
    }
    segments = pa.StructArray.from_arrays(
        [
            anchors[run_indices],
            *(column.astype(np.int32) for column in columns.values()),
        ],
        ["anchor", *columns],
    )
    list_offsets = np.searchsorted(text_indices[run_indices], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), segments)


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window start, anchor position and hash of each anchor change as a (3, n) array."""
    batches = [np.zeros((3, 0), np.int64)]
    positions = np.arange(_WINDOWS_PER_BATCH + window, dtype=np.int64)
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1],
            anchor_bytes,
        )
        packed_keys = (hashes & -(1 << _POSITION_BITS)) | positions[: len(hashes)]
        for step in _doubling_steps(window - anchor_bytes + 1):
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        change_points = np.flatnonzero(run_starts(packed_keys))
        anchor_positions = packed_keys[change_points] & ((1 << _POSITION_BITS) - 1)
        batches.append(
            np.array(
                [
                    batch_start + change_points,
                    batch_start + anchor_positions,
                    hashes[anchor_positions],
                ]
            )
        )
    changes = np.hstack(batches)
    return changes[:, run_starts(changes[1])]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length)):
        combined = hashes[:-step] * np.uint64(
            _HASH_MULTIPLIER * (2 * level + 1) ** 13 % 2**64
        )
        hashes = np.add(combined, hashes[step:], out=combined)
    return np.multiply(hashes, np.uint64(_HASH_MULTIPLIER), out=hashes).view(np.int64)


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that build a sliding aggregate over `length` items by repeated doubling."""
    return [
        min(2**level, length - 2**level) for level in range((length - 1).bit_length())
    ]
