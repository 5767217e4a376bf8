"""Language scores of texts that are longer than what is held in memory at once."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from crowdlens.llm import languages


@pytest.fixture(scope="module")
def model():
    codes = languages.codewords(4)
    weights = np.random.default_rng(1).normal(size=(languages.PLACES, codes.shape[1])).astype(np.float32)
    return languages.LanguageModel(["a", "b", "c", "d"], codes, weights)


@pytest.mark.parametrize("size", [1, 7, 64])
def test_slices_do_not_change_scores(model, monkeypatch, size):
    texts = ["Hello world", "", None, "Straße 漢字 " * 9, "12 34", "x"]
    whole = model.predict(texts)
    monkeypatch.setattr(languages, "SLICE", size)
    for sliced in (model.predict(texts), [model.predict([t])[0] for t in texts]):
        assert [x[0] for x in sliced] == [x[0] for x in whole]
        np.testing.assert_allclose([x[1] for x in sliced], [x[1] for x in whole], atol=1e-5)


def test_a_text_of_fifty_megabytes_needs_little_memory(model):
    text = "word salad " * 4_700_000
    tracemalloc.start()
    model.predict([text])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 500 << 20


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 30])
def test_codewords_split_the_languages_in_different_ways(count):
    codes = languages.codewords(count)
    assert len({tuple(c) for c in codes.T} | {tuple(-c) for c in codes.T}) == 2 * codes.shape[1]
    assert (np.abs(codes.sum(axis=0)) < count).all()
    assert len({tuple(row) for row in codes}) == count
