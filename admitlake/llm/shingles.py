"""Sets of word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from admitlake.llm import repeats
from admitlake.llm.words import SEQUENCE_BASES, U64, scramble, sequence_hashes, words_of


def shingle_sets(chunk: pa.Table, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is a run of ``size`` words, A-Z lower-cased; a shorter text is one as a whole.
    """
    sets = []
    for piece in repeats.slices(chunk):
        words = words_of(piece["text"], lower=True)
        hashes = words.hashes()
        at, shingles = sequence_hashes(words, hashes, size, SEQUENCE_BASES[0])
        bounds = np.searchsorted(at, words.first)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a == b and words.first[i] < words.first[i + 1]:
                whole = hashes[words.first[i]:words.first[i + 1]]     # fewer words than a shingle has
                sets.append(scramble(np.array([sum(int(h) * (3 + 2 * k) for k, h in enumerate(whole)) % (1 << 64)],
                                              dtype=U64) + U64(len(whole))))
                continue
            own = np.sort(shingles[a:b])
            sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
    return sets
