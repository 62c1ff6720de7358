"""Merging Burrows-Wheeler transforms of string collections.

Each shard of strings has its own transform. Their common order is found by
refining an interleave of the shards: reading the transforms in the order of
the first h signs and sorting stably by the sign read gives the order of the
first h + 1. Suffixes that no sign has yet told apart form a block, so after h
steps each block is a string of length h with all places where it occurs. No
suffix is compared or sorted again, and blocks that can lead to no shared
string leave the interleave early.
"""

from __future__ import annotations

import numpy as np

#: Signs in one sort key of 64 bits, and which bits to keep where a string has fewer left.
PACKED = 8
_KEPT = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * k) - 1) for k in range(PACKED + 1)], np.uint64)


class Shard:
    """The sorted suffixes of a collection of strings, and its transform.

    Signs are bytes of UTF-8 text plus one, which fit a byte; 0 ends a string. Equal suffixes are in the order of their strings.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths + 1) - 1
        signs = np.zeros(int(lengths.sum()) + len(lengths), np.uint8)
        inside = np.ones(len(signs), bool)
        inside[ends] = False
        signs[inside] = data + np.uint8(1)
        left = np.repeat(ends, lengths + 1) - np.arange(len(signs))  # signs up to the end of the string
        key = np.ndarray(len(signs), ">u8", np.pad(signs, (0, PACKED)), strides=(1,)).astype(np.uint64) & _KEPT[np.minimum(left, PACKED)]
        self.order, known = np.argsort(key, kind="stable"), PACKED
        new = np.diff(key[self.order], prepend=~key[self.order[:1]]) != 0
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))  # only these are still to be told apart
        ranks = np.empty(len(key), np.int64)
        ranks[self.order] = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))  # the place of the first equal suffix
        while (left[self.order[tied]] >= known).any():
            at = self.order[tied]
            later = np.where(left[at] >= known, ranks[np.minimum(at + known, len(left) - 1)] + 1, 0)
            key = (ranks[at] << 32) | later
            by_key = np.argsort(key, kind="stable")
            at, key = at[by_key], key[by_key]
            self.order[tied] = at
            new = np.append(True, key[1:] != key[:-1])
            ranks[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
            tied, known = tied[~new | ~np.append(new[1:], True)], 2 * known
        self.transform = np.append(np.uint8(0), signs[:-1])[self.order]
        self.before = (np.arange(len(signs)) - np.repeat(ends - lengths, lengths + 1))[self.order]  # signs since the start of the string


def repeated_strings(shards: list[Shard], depth: int, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``depth`` signs start that more than one owner has, string by string, and the number of each one's block.

    Places count through the shards put one after another; ``owner`` names the owner of each. A block that
    one owner has alone can only lead to such blocks, so it takes no part in later steps.
    """
    firsts = np.cumsum([0, *(len(s.order) for s in shards[:-1])])
    read = np.concatenate([s.transform for s in shards])
    places = np.concatenate([s.order + first for s, first in zip(shards, firsts, strict=True)])
    # Where the suffix one sign longer stands in its shard: the nth suffix after some sign is the nth that begins with it.
    longer = np.empty(len(read), np.int32)
    for shard, first in zip(shards, firsts, strict=True):
        longer[np.argsort(shard.transform, kind="stable") + first] = np.arange(first, first + len(shard.order), dtype=np.int32)
    owners = owner[places]
    at = np.flatnonzero(np.concatenate([s.before for s in shards]) >= depth).astype(np.int32)  # each ends one string of that length
    block = np.zeros(len(at), np.int32)
    for _ in range(depth):
        signs = read[at]
        order = np.argsort(signs, kind="stable")
        signs, block, at = signs[order], block[order], longer[at[order]]
        own, new = owners[at], np.ones(len(at), bool)
        new[1:] = (signs[1:] != signs[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(new, dtype=np.int32) - 1
        shared = np.zeros(int(new.sum()), bool)
        shared[block[1:][~new[1:] & (own[1:] != own[:-1])]] = True
        kept = shared[block]
        at, block = at[kept], block[kept]
    return places[at], block
