"""Find maximal repeats in a small set of strings using the LCP interval tree of an enhanced suffix array.

The traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length in bytes of the longest common prefix (LCP)."""
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def left_diverse_intervals(
    lcp_array: Sequence[int], preceding_bytes: Sequence[int | None], min_length: int
) -> Iterator[tuple[int, range]]:
    """Yield the length and suffix ranks of every maximal repeat of at least `min_length`, inner intervals first.

    `lcp_array` holds the LCP length of each sorted suffix with the next, and `preceding_bytes` the byte before each
    suffix. An interval contains all suffixes that share a prefix, so that prefix is right-maximal. It is also
    left-maximal if the suffixes are not all preceded by the same byte. None marks differing or missing preceding bytes.
    """
    stack: list[tuple[int, int, int | None]] = []
    for rank, lcp in enumerate([*lcp_array, 0]):
        left_bound = rank
        preceding_byte = preceding_bytes[rank]
        while stack and stack[-1][0] >= lcp:
            length, left_bound, interval_preceding_byte = stack.pop()
            preceding_byte = (
                preceding_byte if preceding_byte == interval_preceding_byte else None
            )
            if length > lcp and preceding_byte is None:
                yield length, range(left_bound, rank + 1)
        if lcp >= min_length:
            stack.append((lcp, left_bound, preceding_byte))


def maximal_repeats(
    strings: Sequence[bytes], offsets: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Find the maximal repeats among `strings` aligned at their `offsets`, from left to right.

    Yields how many bytes before the offset each repeat starts, its length, and the indices of all strings that
    contain it. A repeat can only start where two strings, read backwards from the offset, first differ, so no other
    suffixes are sorted.
    """
    reversed_prefixes = sorted(
        string[:offset][::-1] for string, offset in zip(strings, offsets)
    )
    for left_length in sorted(
        set(starmap(common_prefix, pairwise(reversed_prefixes))), reverse=True
    ):
        entries = sorted(
            (
                string[offset - left_length :],
                index,
                string[offset - left_length - 1] if offset > left_length else None,
            )
            for index, (string, offset) in enumerate(zip(strings, offsets))
            if 0 <= offset - left_length <= len(string) - min_length
        )
        if len(entries) > 1:
            suffixes, indices, preceding_bytes = zip(*entries)
            lcp_array = list(starmap(common_prefix, pairwise(suffixes)))
            for length, ranks in left_diverse_intervals(
                lcp_array, preceding_bytes, min_length
            ):
                yield left_length, length, list(indices[ranks.start : ranks.stop])
