"""Split texts into fragments by minimizer, so identical windows always fall in fragments with the same anchor.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash, the leftmost on a tie, as in Roberts
et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). It depends only on the window's
bytes. A fragment is a run of consecutive windows that share the same anchor at the same position in the text.
"""

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsift.llm.batches import sizes_to_offsets

_POSITION_SCHEMA = (
    "doc_id long, text_hash long, start long, stop long, anchor long, copies long"
)
_CONTENT_SCHEMA = "offset long, bytes binary, digest binary"

_BLOCK_BYTES = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the boundaries of runs of window starts that share an anchor, and each anchor's position and hash."""
    capacity = _BLOCK_BYTES + 2 * window
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_HASH_BASE, capacity)[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    hashes[1:] *= _powers(pow(_HASH_BASE, -1, 2**64), capacity)[: len(hashes) - 1]

    # Pack each position into the low bits of its hash so the sliding minimum also gives the argmin.
    position_mask = np.uint64(2 ** capacity.bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window - anchor_length + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    positions = (minima[bounds[:-1]] & position_mask).astype(np.int64)
    return bounds, positions, hashes[positions].view(np.int64)


def _cut(
    batch: pa.RecordBatch, window: int, anchor_length: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Scan the batch's concatenated texts in blocks, yielding the fragments anchored in each block."""
    data = b"".join(text.as_buffer() for text in batch["bytes"])
    offsets = sizes_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())
    for block_start in range(0, len(data) if len(data) >= window else 0, _BLOCK_BYTES):
        read_start = max(block_start - window, 0)
        block = np.frombuffer(data, np.uint8)[
            read_start : block_start + _BLOCK_BYTES + window
        ]
        bounds, positions, anchors = _find_anchor_runs(block, window, anchor_length)
        bounds, positions = bounds + read_start, positions + read_start
        row_idx = np.searchsorted(offsets, positions, side="right") - 1
        starts, stops = np.maximum(bounds[:-1], offsets[row_idx]), np.minimum(
            bounds[1:], offsets[row_idx + 1] - window + 1
        )
        is_valid = (
            (starts < stops)
            & (positions >= block_start)
            & (positions < block_start + _BLOCK_BYTES)
        )
        if not is_valid.any():
            continue
        row_idx, starts, stops, positions, anchors = (
            arr[is_valid] for arr in (row_idx, starts, stops, positions, anchors)
        )

        # Periodic text repeats the same fragment, so run-length encode consecutive repeats into one row.
        is_repeat = (row_idx[1:] == row_idx[:-1]) & (anchors[1:] == anchors[:-1])
        if with_bytes:
            ends = stops + window - 1
            content = pa.array(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
            )
            is_repeat &= pc.equal(content[1:], content[:-1]).to_numpy(
                zero_copy_only=False
            )
        run_bounds = np.flatnonzero(np.concatenate([[True], ~is_repeat, [True]]))
        first_idx, last_idx = run_bounds[:-1], run_bounds[1:] - 1
        shift = (
            batch["start"].to_numpy()[row_idx[first_idx]] - offsets[row_idx[first_idx]]
        )
        columns = {
            name: batch[name].take(row_idx[first_idx])
            for name in ("doc_id", "text_hash")
        }
        columns |= {"start": starts[first_idx] + shift, "stop": stops[last_idx] + shift}
        columns |= {"anchor": anchors[first_idx], "copies": np.diff(run_bounds)}
        if with_bytes:
            content = content.take(first_idx)
            digests = [
                blake2b(fragment, digest_size=16).digest()
                for fragment in content.to_pylist()
            ]
            columns |= {
                "offset": (positions - starts)[first_idx],
                "bytes": content,
                "digest": digests,
            }
        yield pa.record_batch(columns)


def split_into_fragments(
    texts: DataFrame, window: int, anchor_length: int, with_bytes: bool
) -> DataFrame:
    """Split `texts` into fragments, covering every window with exactly one output row.

    Each input row holds the `bytes` at offset `start` of the document identified by `doc_id` and `text_hash`.

    Each output row covers the windows starting in [`start`, `stop`) and represents `copies` consecutive fragments
    with the anchor hash `anchor`. If `with_bytes` is set, those fragments are identical, and the row also includes
    their `bytes`, their `digest` and the anchor's `offset` within them.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut(batch, window, anchor_length, with_bytes)

    schema = (
        f"{_POSITION_SCHEMA}, {_CONTENT_SCHEMA}" if with_bytes else _POSITION_SCHEMA
    )
    return texts.select("doc_id", "text_hash", "start", "bytes").mapInArrow(
        split_batches, schema
    )


def fragments_to_texts(fragments: DataFrame) -> DataFrame:
    """Reconstruct each row's text from its `bytes` and `copies` so it can be split again."""
    period = "string(substring(bytes, 1, int((stop - start) div copies)))"
    return fragments.selectExpr(
        "doc_id",
        "text_hash",
        "start",
        f"concat(binary(repeat({period}, int(copies - 1))), bytes) AS bytes",
    )
