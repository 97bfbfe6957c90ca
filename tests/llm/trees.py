"""The tree of shared beginnings, built in plain Python for comparison."""

from __future__ import annotations

from collections import defaultdict


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """``{(conv_id, depth): (parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ids that end there)}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (convs[0], len(node)): (members[node[:-1]][0] if node else None, len(convs), len(children[node]), leaves[node], saved[node], [c for c in convs if len(conversations[c]) == len(node)])
        for node, convs in members.items()
    }
