"""Name similarity: 2M / T where M is the number of characters in matching blocks.

Blocks are found by taking the longest common contiguous block (ties: earliest in the second
argument's string, then earliest in the first's), then recursing left and right of it. This is
the classic sequence-matching ratio of the Python standard library (no junk heuristics), used
here as a small per-row helper inside Arrow batches.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd


def ratio(a: str, c: str) -> float:
    """Similarity of input ``a`` to canonical ``c`` (blocks tie-break earliest in ``c``)."""
    if not a and not c:
        return 1.0
    return SequenceMatcher(None, c, a, autojunk=False).ratio()


def best_match(a: str, canon: list[str], canon_len: np.ndarray) -> tuple[str | None, float]:
    """Canonical name with the highest similarity (ties: larger name) and that similarity.

    Candidates are visited in order of a length-based upper bound and skipped once the bound
    falls below the best score found, so the result is exact without scoring every name.
    """
    la = len(a)
    total = la + canon_len
    bound = np.where(total > 0, 2.0 * np.minimum(la, canon_len) / np.maximum(total, 1), 1.0)
    best_score, best_name = -1.0, None
    for i in np.argsort(-bound, kind="stable"):
        if bound[i] < best_score:
            break
        c = canon[i]
        sm = SequenceMatcher(None, c, a, autojunk=False)
        if la + len(c) and sm.quick_ratio() < best_score:
            continue
        s = 1.0 if not a and not c else sm.ratio()
        if s > best_score or (s == best_score and best_name is not None and c > best_name):
            best_score, best_name = s, c
    return best_name, max(best_score, 0.0)


def best_match_frame(names: pd.Series, canon: list[str], threshold: float) -> pd.DataFrame:
    canon_len = np.array([len(c) for c in canon], dtype=np.int64)
    out_c, out_s = [], []
    for a in names:
        name, score = best_match(a, canon, canon_len) if canon else (None, 0.0)
        out_c.append(name if name is not None and score >= threshold else a)
        out_s.append(score)
    return pd.DataFrame({"canonical": out_c, "score": out_s})


def pair_ratios(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="float64")
