"""Tall matrices in many blocks made orthonormal, against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from crowdlens.operators import randomized
from crowdlens.session import cut_lineage


def _long(period: str, y: np.ndarray) -> pd.DataFrame:
    r, j = np.nonzero(y)
    return pd.DataFrame({"period": period, "r": r.astype("int32"), "j": j.astype("int32"), "y": y[r, j]})


def test_blocks_become_orthonormal_through_two_levels_of_factors(spark):
    rng = np.random.default_rng(4)
    tall = rng.poisson(0.3, (randomized.BLOCK_ROWS * (randomized.FAN_IN + 1) + 5, 4)) * [1.0, 1e4, 1e-3, 1.0]
    tall[2000:4200] = 0  # two blocks hold empty rows only
    tall[:, 3] = tall[:, 0] + 2  # nothing new once centred
    matrices = {"tall": tall, "one row": np.ones((1, 1)), "zero": np.zeros((3, 2))}
    y = spark.createDataFrame(pd.concat(_long(p, m) for p, m in matrices.items()))
    sizes = spark.createDataFrame([(p, *m.shape) for p, m in matrices.items()], "period string, n int, l int")
    once = cut_lineage(randomized.orthonormal_blocks(cut_lineage(randomized._blocks(y, sizes)), len(tall)))
    found = randomized.orthonormal_blocks(once, len(tall)).toPandas().sort_values("block")
    q = {p: np.concatenate(list(g["data"])).reshape(matrices[p].shape) for p, g in found.groupby("period")}
    np.testing.assert_allclose(q["tall"].T @ q["tall"], np.diag([1, 1, 1, 0]), atol=1e-12)
    np.testing.assert_allclose(q["tall"].sum(axis=0), 0, atol=1e-10)
    centred = tall - tall.mean(axis=0)
    np.testing.assert_allclose(q["tall"] @ (q["tall"].T @ centred), centred, atol=1e-9 * np.abs(centred).max())
    assert not q["one row"].any() and not q["zero"].any()
