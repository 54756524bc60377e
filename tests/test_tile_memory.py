"""Per-task memory usage of the nearest-neighbor search."""

import tracemalloc

import numpy as np
import pyarrow as pa

from lapsewatch.operators import nearest


def test_tile_index_is_built_without_an_extra_copy_of_coordinates():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40_000, 32))
    ids = rng.permutation(40_000)
    batches = pa.table(
        {"id": ids, "label": ids % 2 == 0, "_space": ids % 5}
    ).to_batches(1000)
    tracemalloc.start()
    try:
        tile = nearest._build_tile_index(
            batches, 3, lambda batch: points[batch["id"].to_numpy()], 6
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(tile.ids, np.sort(ids[ids % 5 != 3]))
    assert np.array_equal(tile.points, points[tile.ids])
    assert peak_bytes < 1.5 * tile.points.nbytes
