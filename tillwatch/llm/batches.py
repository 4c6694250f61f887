"""Handing texts to NumPy inside tasks, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.documents import text_or_empty

_SLICE_BYTES = 2**19


def map_text_batches(
    compute: Callable[[list[str]], Sequence | pa.Array], kind: pa.DataType
) -> Column:
    """A column of type ``kind``, which ``compute`` fills for a list of whole texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(compute(part.to_pylist()), kind) for part in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, from_arrow_type(kind))(text_or_empty())


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole ``texts`` that hold about ``size`` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        yield texts[start:stop]


class JoinedTexts:
    """Several texts as one array of code ``points``, with a line feed after each text."""

    def __init__(self, texts: Sequence[str]):
        self.text = "\n".join([*texts, ""])
        self.points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def translated(
        self, convert: Callable[[str], str], dtype: type = np.uint32
    ) -> np.ndarray:
        """The code points after ``convert``, which is called once per distinct character."""
        table = np.zeros(self.points.max(initial=127) + 1, dtype)
        present = [
            *range(128),
            *np.flatnonzero(np.bincount(self.points[self.points > 127])),
        ]
        table[present] = [ord(convert(chr(point))) for point in present]
        return table[self.points]

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of ``places``."""
        return np.searchsorted(self.starts, places, side="right") - 1


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true ``flags`` starts and ends."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the given ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The UTF-8 bytes ``data`` as the strings between consecutive ``offsets``, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
