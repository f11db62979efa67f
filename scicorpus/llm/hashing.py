"""Hashes of sequences from hashes of their parts, for whole arrays at once."""

from __future__ import annotations

import numpy as np


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit names of pairs of names; the order of a pair counts."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
