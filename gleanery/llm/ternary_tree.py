"""A ternary search tree of sequences (Bentley and Sedgewick, SODA 1997), for one task's shard.

Each node stores one symbol and represents the prefix ending in it. Its ``lower`` and ``higher``
links point to prefixes that differ only in that symbol, and ``onward`` points to longer prefixes.
Memory per continuation is therefore constant, however many continuations a prefix has.
"""

from collections.abc import Iterator, Sequence

ROOT = 0
# No link points to the root, so its id is reused as the null sentinel.
_NULL_NODE = ROOT


class TernaryTree:
    """A tree built from sorted ``sequences``. ``ends`` holds the terminal node of each sequence.

    Nodes are integer ids, and ``ROOT`` is the empty prefix. All operations are iterative, so
    sequence length is not bounded by the recursion limit.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbols: list[int | None] = [None]
        self.lower = [_NULL_NODE]
        self.onward = [_NULL_NODE]
        self.higher = [_NULL_NODE]
        self.ends = [ROOT] * len(sequences)
        for index in median_first_order(len(sequences)):
            self.ends[index] = self._insert(sequences[index])

    def __len__(self) -> int:
        return len(self.symbols)

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` for every non-root node, visiting parents before children.

        The parent is the node of the prefix that is one symbol shorter.
        """
        stack = [(self.onward[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            while node != _NULL_NODE:
                yield node, parent
                if self.lower[node] != _NULL_NODE:
                    stack.append((self.lower[node], parent))
                if self.higher[node] != _NULL_NODE:
                    stack.append((self.higher[node], parent))
                node, parent = self.onward[node], node

    def _insert(self, sequence: Sequence[int]) -> int:
        symbols, node = self.symbols, ROOT
        for symbol in sequence:
            links = self.onward
            while (child := links[node]) != _NULL_NODE and symbols[child] != symbol:
                node = child
                links = self.lower if symbol < symbols[child] else self.higher
            if child == _NULL_NODE:
                child = links[node] = len(symbols)
                symbols.append(symbol)
                self.lower.append(_NULL_NODE)
                self.onward.append(_NULL_NODE)
                self.higher.append(_NULL_NODE)
            node = child
        return node


def median_first_order(n: int) -> Iterator[int]:
    """Yield the indices of a sorted list: the median first, then each half in the same way.

    Inserting in this order balances the tree, so a lookup follows at most log2(n) ``lower`` or
    ``higher`` links.
    """
    spans = [(0, n)]
    while spans:
        start, stop = spans.pop()
        if start < stop:
            yield (middle := (start + stop) // 2)
            spans += (middle + 1, stop), (start, middle)
