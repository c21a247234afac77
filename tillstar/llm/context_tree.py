"""Context-tree weighting over bytes: a language model that scores texts by code length.

Each byte is split into eight binary decisions.  A decision is predicted from
the bits of the byte seen so far and the preceding bytes, by
Krichevsky-Trofimov estimates at every context length from 0 to ``depth``;
context-tree weights, computed from the training counts, mix them.

The model needs one table: how often each run of ``depth + 1`` bytes (a gram)
occurs in the training texts.  The functions here evaluate it for one part of
that table: all grams that share their last ``SPLIT`` context bytes, so their
sub-trees are whole.  The few tree levels above are finished from sums over
all parts, at most 256 x 255 rows.

A gram is an integer: the context bytes, nearest first, then the coded byte.
"""

from __future__ import annotations

import numpy as np

SPLIT = 2  # context bytes that name a part of the tree
TOP_CELLS = 256 * 256  # (last byte, bits so far) pairs

_LN2 = np.log(2.0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series above 8."""
    shift = np.ones_like(x)
    for i in range(8):
        shift *= x + i
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(shift)


def _log_block(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of n0 zeros and n1 ones."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - np.log(np.pi) - _log_gamma(n0 + n1 + 1)


def text_grams(data: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """The gram ending at each byte; before a text's first byte stand zero bytes."""
    padded = np.zeros(len(data) + depth, dtype=np.uint64)
    padded[depth:] = data
    since = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = np.zeros(len(data), dtype=np.uint64)
    for back in range(1, depth + 1):
        byte = padded[depth - back : len(padded) - back]
        grams |= np.where(since >= back, byte, np.uint64(0)) << np.uint64(8 * (depth + 1 - back))
    return grams | data


class _Level:
    """Tree nodes of one context length, for one bit position."""

    def __init__(self, keys: np.ndarray, n0: np.ndarray, n1: np.ndarray, below: np.ndarray | None):
        self.keys, self.member = np.unique(keys, return_inverse=True)
        size = len(self.keys)
        self.n0 = np.bincount(self.member, n0, size)
        self.n1 = np.bincount(self.member, n1, size)
        self.weighted = own = _log_block(self.n0, self.n1)
        self.share = np.ones(size)
        if below is not None:
            self.weighted = np.logaddexp(own, np.bincount(self.member, below, size)) - _LN2
            self.share = np.exp(own - _LN2 - self.weighted)

    def one(self, above: np.ndarray | None = None) -> np.ndarray:
        """Estimated probability of a one; a node without training data repeats the node above it."""
        seen = (self.n1 + 0.5) / (self.n0 + self.n1 + 1)
        return seen if above is None else np.where(self.n0 + self.n1 > 0, seen, above)


def _levels(grams: np.ndarray, counts: np.ndarray, bit: int, depth: int, top: int) -> list[_Level]:
    """Levels from ``depth`` context bytes down to ``top``; keys are context bytes, then the bits so far."""
    byte = grams & np.uint64(255)
    ones = (byte >> np.uint64(7 - bit)) & np.uint64(1)
    node = np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
    level = _Level((grams & ~np.uint64(255)) | node, counts * (ones == 0), counts * (ones == 1), None)
    found = [level]
    for _ in range(depth - top):
        parent = (level.keys >> np.uint64(16) << np.uint64(8)) | (level.keys & np.uint64(255))
        level = _Level(parent, level.n0, level.n1, level.weighted)
        found.append(level)
    return found


def part_summary(grams: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """For the levels above the parts: (last byte and bits so far, n0, n1, ln weighted probability)."""
    out = []
    for bit in range(8):
        level = _levels(grams, counts, bit, depth, SPLIT)[-1]
        cell = (level.keys >> np.uint64(16) << np.uint64(8)) | (level.keys & np.uint64(255))
        out.append((cell.astype(np.int64), level.n0, level.n1, level.weighted))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_of_tree(cells: np.ndarray, n0: np.ndarray, n1: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Rows (probability gathered, weight left, estimate) by cell, for context lengths 0 and 1."""
    one = _Level(cells.astype(np.uint64), n0, n1, below)
    root = _Level(one.keys & np.uint64(255), one.n0, one.n1, one.weighted)
    at = root.member
    gathered = (root.share * root.one())[at]
    left = (1 - root.share)[at]
    estimate = one.one(root.one()[at])
    table = np.zeros((3, TOP_CELLS))
    table[:, one.keys.astype(np.int64)] = gathered + left * one.share * estimate, left * (1 - one.share), estimate
    return table


def gram_log_probabilities(grams: np.ndarray, counts: np.ndarray, depth: int, top: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after its context; a gram may have count 0."""
    total = np.zeros(len(grams))
    for bit in range(8):
        levels = _levels(grams, counts, bit, depth, SPLIT)
        first = levels[-1]
        cell = ((first.keys >> np.uint64(16) << np.uint64(8)) | (first.keys & np.uint64(255))).astype(np.int64)
        gathered, left, estimate = top[:, cell]
        for i, level in enumerate(reversed(levels)):
            if i:
                at = levels[-i].member
                gathered, left, estimate = gathered[at], left[at], estimate[at]
            estimate = level.one(estimate)
            gathered = gathered + left * level.share * estimate
            left = left * (1 - level.share)
        one = np.clip(gathered[levels[0].member], 1e-12, 1 - 1e-12)
        is_one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
        total += np.log10(np.where(is_one, one, 1 - one))
    return total
