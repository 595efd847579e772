"""Task-local pair counting for a single tile. See `cooccurrence` for the definition of a tile.

Uses the prefix filter from set-similarity joins (Chaudhuri et al., 2006): two items that share two
baskets must share one that is not the largest basket of either. Each item is therefore excluded
from its largest basket during candidate generation, and that basket is only checked for candidates
found elsewhere. A single huge basket yields no candidates, and two yield only their overlap.
"""

import numpy as np
import pandas as pd

_PAIRS_IN_MEMORY = 2_000_000


def count_tile(
    tile: tuple[int, int], lines: pd.DataFrame, listed: pd.DataFrame
) -> pd.DataFrame:
    """Return (`one`, `other`, `together`) for the tile's pairs that share two or more baskets.

    `lines` holds the distinct large-basket (`basket`, `item`, `strip`) rows in the tile's strips.
    `listed` holds the tile's small-basket counts and has the same schema as the result.
    """
    items = np.unique(np.concatenate([lines["item"], listed["one"], listed["other"]]))
    num_items = len(items)
    item_index = items.searchsorted(lines["item"])
    basket_index = _index_baskets_by_size(lines["basket"])
    line_keys = pd.Index(basket_index * num_items + item_index)
    largest_basket = np.full(num_items, -1)
    np.maximum.at(largest_basket, item_index, basket_index)

    prefix_lines = lines.assign(basket=basket_index, item=item_index)[
        basket_index < largest_basket[item_index]
    ]
    left, right = (
        prefix_lines.loc[prefix_lines["strip"] == strip, ["basket", "item"]]
        for strip in tile
    )
    small_basket_counts = listed["together"].set_axis(
        items.searchsorted(listed["one"]) * num_items
        + items.searchsorted(listed["other"])
    )
    num_candidates = left["basket"].map(right["basket"].value_counts()).sum()
    num_chunks = int(num_candidates) // _PAIRS_IN_MEMORY + 1

    def count_chunk(chunk: int) -> pd.DataFrame:
        candidates = left[left["item"] % num_chunks == chunk].merge(right, on="basket")
        if tile[0] == tile[1]:
            candidates = candidates[candidates["item_x"] <= candidates["item_y"]]
        occurrences = pd.Series(
            1, index=candidates["item_x"] * num_items + candidates["item_y"]
        )
        counts = pd.concat(
            [
                occurrences,
                small_basket_counts[
                    small_basket_counts.index // num_items % num_chunks == chunk
                ],
            ]
        )
        counts = counts.groupby(level=0, sort=False).sum()
        left_item, right_item = np.divmod(counts.index.to_numpy(), num_items)
        # Only the smaller of the two items' largest baskets can be shared but not yet counted.
        uncounted_basket = np.minimum(
            largest_basket[left_item], largest_basket[right_item]
        )
        probe_item = np.where(
            largest_basket[left_item] == uncounted_basket, right_item, left_item
        )
        totals = counts.to_numpy() + (
            line_keys.get_indexer(uncounted_basket * num_items + probe_item) >= 0
        )
        is_frequent = totals > 1
        return pd.DataFrame(
            {
                "one": items[left_item[is_frequent]],
                "other": items[right_item[is_frequent]],
                "together": totals[is_frequent],
            }
        )

    return pd.concat(map(count_chunk, range(num_chunks)))


def _index_baskets_by_size(baskets: pd.Series) -> np.ndarray:
    """Assign zero-based basket indices in ascending order of line count."""
    _, inverse, sizes = np.unique(baskets, return_inverse=True, return_counts=True)
    return sizes.argsort().argsort()[inverse]
