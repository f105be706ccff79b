"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to 64-bit values. The mix is bijective, so it adds no collisions."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


class RollingHash:
    """Rabin-Karp rolling hash that hashes any window of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(symbols), base, np.uint64))

        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols.astype(np.uint64, copy=False) * compute_powers(_BASE),
            out=self._sums[1:],
        )
        self._shifts = compute_powers(_INVERSE_BASE)

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return mix_hashes(
            (self._sums[starts + widths] - self._sums[starts]) * self._shifts[starts]
        )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def packets(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group by key and collect each column into a list, which greatly reduces shuffle cost."""
    order = np.argsort(keys, kind="stable")
    starts, lengths = find_runs(keys[order])
    list_columns = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.table({key_name: keys[order][starts].astype(np.int64), **list_columns})
