import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns, create_df, reference_components
from tests.support import bag
from tillsift.llm.embedding_dedup import find_near_duplicate_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_components(ids, ids[np.argwhere(adjacency)])
    return bag(
        (node, row.sum(), components[node], components[node] == node)
        for node, row in zip(ids, adjacency)
    )


@pytest.mark.parametrize(
    ("session", "dimensions", "min_cosine"),
    [("spark", 3, 0.98), ("strained_spark", 6, 0.85)],
)
def test_finds_each_similar_pair_once_with_small_cells_and_blocks(
    request, session, dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(400, dimensions))
    cluster = random_vectors[0] + rng.normal(size=(150, dimensions)) / 8
    vectors = np.concatenate(
        [
            random_vectors,
            cluster,
            random_vectors[:20] * 3,
            np.tile(random_vectors[2], (60, 1)),
        ]
    )
    rows = [
        (int(vec_id), vectors[i].tolist(), i % 2)
        for i, vec_id in enumerate(rng.permutation(630))
    ]
    vectors_df = create_df(request.getfixturevalue(session), VECTORS_SCHEMA, rows)
    assert bag(
        find_near_duplicate_vectors(vectors_df, min_cosine, cell_rows=15, block_rows=25)
    ) == brute_force(rows, min_cosine)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        *[(32, [2.0, 2.1], 1)] * 2,
        (32, None, 1),
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    )
    assert bag(result_df) == bag(
        [*singletons, (30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, [])).isEmpty()
