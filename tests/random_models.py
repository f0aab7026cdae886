"""Decision trees with random splits, for testing model inference."""

from troycast.models.trees import LEAF, allocate_trees

PREDICTOR_NAMES = ("a", "b", "c", "d", "e")


def random_trees(rng, count, depth):
    trees = allocate_trees(count, depth)
    for tree in trees:
        node_queue = [0]
        for node in node_queue:
            if 2 * node + 2 < len(tree) and rng.random() < 0.8:
                tree[node] = (
                    rng.integers(len(PREDICTOR_NAMES)),
                    rng.integers(4),
                    0.0,
                    1.0,
                )
                node_queue += [2 * node + 1, 2 * node + 2]
            else:
                tree[node] = LEAF, 0.0, rng.normal(), 0.0
    return trees
