"""Path lengths in isolation trees."""

import numpy as np
import pandas as pd

from fleetlake.operators.models import _grow_tree, _path_lengths, average_path_length, prepared_tree


def test_path_lengths_are_those_of_a_walk_down_the_tree():
    rng = np.random.default_rng(3)
    nodes = _grow_tree(rng.normal(size=(200, 4)), rng, 8, "range")
    rows = rng.normal(size=(300, 4))

    def walk(row: np.ndarray) -> float:
        at, steps = 0, 0
        while nodes[at][1] >= 0:
            _, feature, split, left, right, _ = nodes[at]
            at, steps = (left if row[feature] < split else right), steps + 1
        return steps + average_path_length(nodes[at][5])

    tree = prepared_tree(pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"]))
    assert _path_lengths(rows, tree).tolist() == [walk(row) for row in rows]
