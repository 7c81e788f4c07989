"""Short fingerprints whose agreement estimates the similarity of two texts.

One-permutation MinHash: every word n-gram is hashed once, and the hash assigns
it to a bin, which keeps its smallest value.  Each empty bin copies a full one,
chosen by a random order that belongs to the bin (optimal densification), so two
texts fill their empty bins alike.  Of each bin only the lowest four bits are
stored, as one hexadecimal digit; the estimate allows for the digits that agree
by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcraft.llm.shingles import WIDTH, mixed, shingle_sets

BINS = 512
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
_NONE = np.uint64(2**64 - 1)
# For each bin, the rank of every bin as a source to copy from.
_COPY_RANK = np.random.default_rng(11).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
_BIN_SALT = np.random.default_rng(13).integers(1, 2**64, BINS, dtype=np.uint64)
# Texts shingled at once.
BATCH = 200


def fingerprint_texts(texts: list[str], width: int = WIDTH) -> list[str]:
    """Fingerprint of each text; a text without words has an empty one."""
    out = []
    for at in range(0, len(texts), BATCH):
        for grams in shingle_sets(texts[at : at + BATCH], width):
            if not len(grams):
                out.append("")
                continue
            hashes = mixed(grams)
            bins = np.full(BINS, _NONE)
            np.minimum.at(bins, (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
            full, empty = np.flatnonzero(bins != _NONE), np.flatnonzero(bins == _NONE)
            if len(empty):
                bins[empty] = bins[full[_COPY_RANK[np.ix_(empty, full)].argmin(axis=1)]]
            # Bins that hold the same value still get digits that agree by chance independently.
            out.append(_DIGITS[(mixed(bins ^ _BIN_SALT) & np.uint64(15)).astype(np.int64)].tobytes().decode())
    return out


def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprint_texts(texts.tolist()), dtype=object)


def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    chance = 1 / 16
    scores = []
    for a, b in zip(left, right):
        if not a or not b:
            scores.append(float(a == b))
        else:
            same = np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)
            scores.append(max(0.0, (same.mean() - chance) / (1 - chance)))
    return pd.Series(scores, dtype=float)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column; NULL counts as an empty text.

    Equal texts have equal fingerprints, also in other rows and tables.
    """
    return F.pandas_udf(_fingerprint, "string")(F.coalesce(text, F.lit("")))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints, 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    return F.pandas_udf(_likeness, "double")(left, right)
