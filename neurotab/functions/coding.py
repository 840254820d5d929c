"""Dictionary encoding that keeps a cached matrix about as small as its source Parquet data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class CodedMatrix:
    """A losslessly dictionary-encoded matrix of doubles: `levels` holds the distinct values and `cells` the indices.

    If encoding would not save space, `levels` is empty and `cells` holds the raw values.
    """

    levels: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "CodedMatrix":
        """Dictionary-encode `matrix`, falling back to raw values if encoding would not save space."""
        encoded = pa.array(matrix.ravel().view(np.uint64)).dictionary_encode()
        levels = encoded.dictionary.to_numpy().view(np.float64)
        codes = (
            encoded.indices.to_numpy()
            .astype(_get_code_dtype(levels))
            .reshape(matrix.shape)
        )
        return (
            cls(levels, codes)
            if levels.nbytes + codes.nbytes < matrix.nbytes
            else cls(levels[:0], matrix)
        )

    @classmethod
    def from_buffers(
        cls,
        levels_buffer: pa.Buffer | bytes,
        cells_buffer: pa.Buffer | bytes,
        width: int,
    ) -> "CodedMatrix":
        """Deserialize a matrix from the raw bytes of its `levels` and `cells` arrays."""
        levels = np.frombuffer(levels_buffer)
        return cls(
            levels,
            np.require(
                np.frombuffer(cells_buffer, _get_code_dtype(levels)), None, "A"
            ).reshape(-1, width),
        )

    def __len__(self) -> int:
        return len(self.cells)

    def values(self, row_indices: np.ndarray | None = None) -> np.ndarray:
        """Decode all rows, or only those at `row_indices`."""
        cells = (
            self.cells if row_indices is None else self.cells.take(row_indices, axis=0)
        )
        return self.levels.take(cells) if len(self.levels) else cells


def _get_code_dtype(levels: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(levels) - 1) if len(levels) else levels.dtype
