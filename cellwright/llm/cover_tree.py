"""Cover trees over unit vectors, and the traversal of two of them for all close pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

RADII = (1.0, 0.5, 0.25)
SLACK = 1e-9


class Level(NamedTuple):
    """Centres in the order of the points below them.

    ``first`` is where each centre's points begin, ``reach`` how far the farthest lies.
    """

    first: np.ndarray
    centres: np.ndarray
    reach: np.ndarray


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """The order in which the points lie in the tree, and its levels from coarse to fine.

    Centres are picked farthest first, so those of a level are among those of the next,
    which has half the radius. An eighth of the points are centres at most; with widely
    scattered points, a level then reaches farther than its radius. The last level
    holds every point.
    """
    centres, gaps, nearest = [0], [np.inf], 2 - 2 * points @ points[0]
    while len(centres) < len(points) / 8 and nearest.max() > RADII[-1] ** 2:
        far = int(nearest.argmax())
        centres.append(far)
        gaps.append(np.sqrt(nearest[far]))
        np.minimum(nearest, 2 - 2 * points @ points[far], out=nearest)
    middles, above, below = points[centres], [], points
    for size in [int((np.array(gaps) > radius).sum()) for radius in reversed(RADII)]:
        parent = (below @ middles[:size].T).argmax(1)
        above.append(parent[above[-1]] if above else parent)
        below = middles[:size]
    order = np.lexsort(above)
    points, levels = points[order], []
    for centre in (ancestor[order] for ancestor in reversed(above)):
        first = np.flatnonzero(np.r_[True, centre[1:] != centre[:-1]])
        apart = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", points, middles[centre])))
        levels.append(Level(first, middles[centre[first]], np.maximum.reduceat(apart, first)))
    return order, [*levels, Level(np.arange(len(points)), points, np.zeros(len(points)))]


def close_pairs(a: list[Level], b: list[Level], threshold: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Places (in tree order) of all pairs with a cosine of ``threshold`` or more, and the products taken.

    Both trees are descended together. A pair of centres is dropped with all below it
    when even their farthest points cannot come close enough.
    """
    limit, alive, products = np.sqrt(2 - 2 * threshold) + SLACK, np.ones((1, 1), bool), 0
    rows, columns = np.array([0, len(a[0].first)]), np.array([0, len(b[0].first)])
    for at, (one, two) in enumerate(zip(a, b)):
        last = at == len(a) - 1

        def near(i, j):
            least = threshold if last else 1 - (limit + one.reach[i][:, None] + two.reach[j]) ** 2 / 2
            return one.centres[i] @ two.centres[j].T >= least

        if alive.mean() > 0.5:  # one large product is faster than many small ones
            below = near(slice(None), slice(None))
            products += below.size
            if not alive.all():
                below &= np.repeat(np.repeat(alive, np.diff(rows), 0), np.diff(columns), 1)
        else:
            below = np.zeros((len(one.first), len(two.first)), bool)
            for i in np.flatnonzero(alive.any(1)):
                own, others = slice(rows[i], rows[i + 1]), np.flatnonzero(np.repeat(alive[i], np.diff(columns)))
                below[own, others] = near(own, others)
                products += (own.stop - own.start) * len(others)
        alive = below
        if not last:
            rows = np.append(np.searchsorted(a[at + 1].first, one.first), len(a[at + 1].first))
            columns = np.append(np.searchsorted(b[at + 1].first, two.first), len(b[at + 1].first))
    return *np.nonzero(alive), products
