"""Links within one block of rows, reduced to the few that keep its groups connected."""

from __future__ import annotations

import numpy as np


class Forest:
    """Groups of the nodes 0 to n - 1 and the links that joined them.

    A block in which everything is linked has a number of links that grows with its square. The
    links kept here number less than its nodes and connect the same groups.
    """

    def __init__(self, n: int):
        self.group = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def link(self, node: int, others: np.ndarray) -> None:
        """Link ``node`` with each of ``others``."""
        own = self.group[node]
        groups = self.group[others]
        if (groups == own).all():
            return
        new, first = np.unique(groups, return_index=True)
        self.links += [(node, int(others[i])) for g, i in zip(new, first) if g != own]
        self.group[np.isin(self.group, new)] = own
