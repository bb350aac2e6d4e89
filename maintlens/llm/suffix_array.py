"""Suffix array construction by two-stage sorting (Itoh and Tanaka 1999), for text blocks within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class SuffixArray:
    """Suffix array of ``data``, sorted by the first ``depth`` bytes of each suffix with zero padding at the end."""

    def __init__(self, data: bytes, depth: int):
        self._text = np.frombuffer(data, np.uint8)
        self._prefixes = sliding_window_view(
            np.frombuffer(data + bytes(depth), np.uint8), depth
        )
        self.depth = depth
        self.order = np.empty(len(data), np.int64)
        if data:
            is_s_type = self._smaller_than_successor()
            bucket_sizes = np.bincount(self._text, minlength=256)
            self._sort_directly(np.flatnonzero(is_s_type), bucket_sizes)
            self._induce(~is_s_type, bucket_sizes)

    def common_prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each adjacent pair in ``suffixes``, capped at ``depth``."""
        prefixes = self._prefixes[suffixes]
        mismatches = prefixes[1:] != prefixes[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            self.depth,
        )
        return np.minimum(
            lcp, len(self._text) - np.maximum(suffixes[1:], suffixes[:-1])
        )

    def _smaller_than_successor(self) -> np.ndarray:
        """Return a mask of S-type suffixes, which sort before the suffix starting one byte later.

        Within a run of identical bytes, the first byte after the run determines the type.
        """
        run_ends = np.flatnonzero(self._text[:-1] != self._text[1:])
        is_s_type = np.append(self._text[run_ends] < self._text[run_ends + 1], False)
        return np.repeat(
            is_s_type, np.diff(run_ends, prepend=-1, append=len(self._text) - 1)
        )

    def _sort_directly(self, suffixes: np.ndarray, bucket_sizes: np.ndarray) -> None:
        """Stage one: sort the S-type suffixes as strings and place them at the ends of their first-byte buckets."""
        sort_keys = self._prefixes[suffixes].view(f"V{self.depth}").ravel()
        suffixes = suffixes[np.argsort(sort_keys, kind="stable")]
        first_bytes = self._text[suffixes]
        cumulative_l_counts = np.cumsum(
            bucket_sizes - np.bincount(first_bytes, minlength=256)
        )
        self.order[np.arange(len(suffixes)) + cumulative_l_counts[first_bytes]] = (
            suffixes
        )

    def _induce(self, is_l_type: np.ndarray, bucket_sizes: np.ndarray) -> None:
        """Stage two: scan buckets in ascending order and induce the position of each suffix's L-type predecessor.

        L-type suffixes (larger than their successor) fill buckets from the front. Scanning a bucket can insert
        into that same bucket, so it may take several passes.
        """
        bucket_ends = np.cumsum(bucket_sizes)
        bucket_heads = bucket_ends - bucket_sizes

        def insert_suffixes(suffixes: np.ndarray) -> None:
            suffixes = suffixes[np.argsort(self._text[suffixes], kind="stable")]
            first_bytes = self._text[suffixes]
            counts = np.bincount(first_bytes, minlength=256)
            bucket_heads[:] += counts
            self.order[
                np.arange(len(suffixes))
                + (bucket_heads - np.cumsum(counts))[first_bytes]
            ] = suffixes

        insert_suffixes(np.array([len(self._text) - 1]))
        for byte in np.flatnonzero(bucket_sizes):
            scan_start = bucket_ends[byte] - bucket_sizes[byte]
            while scan_start < bucket_ends[byte]:
                scan_end = (
                    bucket_heads[byte]
                    if scan_start < bucket_heads[byte]
                    else bucket_ends[byte]
                )
                predecessors = self.order[scan_start:scan_end] - 1
                predecessors = predecessors[
                    (predecessors >= 0) & is_l_type[predecessors]
                ]
                if len(predecessors):
                    insert_suffixes(predecessors)
                scan_start = scan_end
