"""Extract page structure as trees and align them with simple tree matching (Yang, 1991)."""

import json
from itertools import accumulate
from typing import NamedTuple

from tillhouse.llm.dom import Node

_LONG_LIST_THRESHOLD = 100


class Shape(NamedTuple):
    """A labeled tree with ``size`` nodes, called *slots*, which are numbered in document order."""

    label: str
    size: int
    children: tuple["Shape", ...]

    def child_slots(self, parent_slot: int = 0) -> list[int]:
        """Return the slot index of each child."""
        return list(
            accumulate((child.size for child in self.children), initial=parent_slot + 1)
        )[:-1]


def shape_to_json(shape: Shape) -> str:
    """Serialize a shape to canonical JSON, so that equal shapes produce equal strings."""
    return json.dumps(shape, separators=(",", ":"))


def shape_from_json(text: str) -> Shape:
    """Deserialize a shape produced by :func:`shape_to_json`."""

    def build_shape(label: str, size: int, children: list) -> Shape:
        return Shape(label, size, tuple(build_shape(*child) for child in children))

    return build_shape(*json.loads(text))


def outline(node: Node) -> tuple[Shape, list[list[Node]]]:
    """Return the shape of a DOM tree and the text blocks in each of its slots.

    Adjacent siblings with the same shape, such as consecutive paragraphs, share their slots, so the length of an
    article or list does not affect the page's shape. In long lists, such as alternating headings and paragraphs,
    non-adjacent siblings with the same shape are merged too, which keeps matching cheap for very long pages.
    """
    children = []
    slots = [[node] if node.text else []]
    first_slot_by_shape = {}
    for shape, subtree_slots in map(outline, node.children):
        if shape in first_slot_by_shape and (
            children[-1] == shape or len(children) >= _LONG_LIST_THRESHOLD
        ):
            for slot, blocks in enumerate(subtree_slots, first_slot_by_shape[shape]):
                slots[slot].extend(blocks)
        else:
            first_slot_by_shape[shape] = len(slots)
            children.append(shape)
            slots.extend(subtree_slots)
    return Shape(node.label, len(slots), tuple(children)), slots


def match_trees(a: Shape, b: Shape) -> list[tuple[int, int]]:
    """Return a maximum matching of same-label slots in ``a`` and ``b`` that preserves parents and sibling order."""
    if a.label != b.label:
        return []
    if a == b:
        return [(slot, slot) for slot in range(a.size)]

    # Long pages repeat a few shapes, so deduplicate the children and match each distinct pair only once.
    shape_ids_a, shape_ids_b = (
        {child: shape_id for shape_id, child in enumerate(dict.fromkeys(tree.children))}
        for tree in (a, b)
    )
    matches = [[match_trees(x, y) for y in shape_ids_b] for x in shape_ids_a]
    rows = [shape_ids_a[child] for child in a.children]
    columns = [shape_ids_b[child] for child in b.children]
    dp = [[0] * (len(columns) + 1)]
    for row in rows:
        prev_scores, scores = dp[-1], [0]
        for j, column in enumerate(columns):
            scores.append(
                max(
                    scores[j],
                    prev_scores[j + 1],
                    prev_scores[j] + len(matches[row][column]),
                )
            )
        dp.append(scores)

    pairs = [(0, 0)]
    slots_a = a.child_slots()
    slots_b = b.child_slots()
    i, j = len(rows), len(columns)
    while dp[i][j]:
        if dp[i][j] == dp[i - 1][j]:
            i -= 1
        elif dp[i][j] == dp[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += [
                (slots_a[i] + x, slots_b[j] + y)
                for x, y in matches[rows[i]][columns[j]]
            ]
    return pairs
