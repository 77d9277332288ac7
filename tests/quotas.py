"""Expected class quotas of a stratified split, from plain counts."""

from __future__ import annotations


def share_quota(total: int, counts: dict) -> dict:
    """Split ``total`` among classes in proportion to ``counts``: floors, then largest remainders."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: total * c // n for k, c in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(total * counts[k] % n), k is None, k))
    for k in order[:left]:
        base[k] += 1
    return base
