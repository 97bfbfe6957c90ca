"""Spelling forms worked out word by word, for comparison."""

from __future__ import annotations

from collections import Counter, defaultdict


def plain_forms(words: list[str]) -> dict:
    """``{word: (form, root, n, n_near, form_n)}`` of words of 5 letters and 3 occurrences or more."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    replaced, near = defaultdict(set), defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            replaced[w[:i], w[i + 1 :]].add(w)
            if (shorter := w[:i] + w[i + 1 :]) in counts:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in replaced.values():
        for w in group:
            near[w] |= group - {w}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
    found = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, n, len(near[w]), counts.get(forms[w]))
    return found
