"""Longest common subsequence (LCS) lengths via the bit-vector method of Crochemore et al. (2001)."""

from collections.abc import Sequence

import numpy as np


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length of two sequences of any length."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for symbol in text:
        if matches := unmatched & symbol_masks.get(symbol, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(pattern) - unmatched.bit_count()


def batch_lcs_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return row-wise LCS lengths. Each pattern must have 16 symbols; 0 never matches."""
    patterns = np.where(patterns == 0, -1, patterns).astype(np.int32)
    unmatched = np.full(len(patterns), 0xFFFF, "<u2")
    for symbols in texts.astype(np.int32).T:
        symbol_masks = np.packbits(
            patterns == symbols[:, None], bitorder="little"
        ).view("<u2")
        matches = unmatched & symbol_masks
        unmatched = unmatched + matches | unmatched - matches
    return 16 - np.bitwise_count(unmatched)
