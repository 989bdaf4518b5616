"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders suffixes by their first few bytes, which resolves all but long repeats.
Each group of ties is then sorted with a blind trie, which needs only one full comparison per
suffix, regardless of the length of the common prefixes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


class SuffixArray(NamedTuple):
    """Sorted suffix indexes (`order`) and their longest common prefix (LCP) array (`shared`).

    Each LCP entry is the number of leading bytes a suffix shares with the previous one.
    """

    order: np.ndarray
    shared: np.ndarray


class _TrieNode(NamedTuple):
    """A trie node whose suffixes share their first `depth` bytes and branch on the next byte."""

    depth: int
    children: dict


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> SuffixArray:
    """Return the stable sort order and LCP array of the given byte strings."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_sort(suffixes, group)
        else:
            smaller, equal, larger = _partition(suffixes, group, depth)
            stack += [(larger, depth), (equal, depth + _KEY_BYTES), (smaller, depth)]
    lcp = np.zeros(len(order), np.int32)
    lcp[1:] = [
        common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
    ]
    return SuffixArray(np.array(order, np.intp), lcp)


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if a == b:
        return len(a)
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _partition(
    suffixes: Sequence[bytes], group: list[int], depth: int
) -> tuple[list, list, list]:
    key_slice = slice(depth, depth + _KEY_BYTES)
    pivot = suffixes[group[len(group) // 2]][key_slice]
    smaller, equal, larger = [], [], []
    for index in group:
        key = suffixes[index][key_slice]
        (smaller if key < pivot else larger if key > pivot else equal).append(index)
    return smaller, equal, larger


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> Iterator[int]:
    """Sort `group` with a blind trie. Each leaf lists the indexes of identical suffixes."""
    trie = {b"": group[:1]}
    for index in group[1:]:
        suffix, node = suffixes[index], trie[b""]
        while type(node) is _TrieNode:
            child = node.children.get(suffix[node.depth : node.depth + 1])
            node = child or next(iter(node.children.values()))
        closest = suffixes[node[0]]
        if suffix == closest:
            node.append(index)
            continue
        depth = common_prefix_length(suffix, closest)
        siblings, key = trie, b""
        while type(node := siblings[key]) is _TrieNode and node.depth < depth:
            siblings, key = node.children, suffix[node.depth : node.depth + 1]
        if type(node) is not _TrieNode or node.depth > depth:
            node = siblings[key] = _TrieNode(depth, {closest[depth : depth + 1]: node})
        node.children[suffix[depth : depth + 1]] = [index]

    stack = [trie[b""]]
    while stack:
        if type(node := stack.pop()) is _TrieNode:
            stack += [node.children[key] for key in sorted(node.children, reverse=True)]
        else:
            yield from node
