"""Character models in arrays and in tables, and labels with little text."""

import numpy as np

from streamlens.llm.charlm import CharModels, StoredModels, train
from streamlens.llm.language import score_texts

TEXTS = {"en": "the quick brown fox jumps over the lazy dog and the cat", "de": "der schnelle braune Fuchs springt über den Hund",
         "fr": "le vif renard brun saute par-dessus le chien paresseux", "zh": "敏捷的棕色狐狸跳过懒狗"}


def test_tables_score_like_arrays(spark):
    taught = spark.createDataFrame([(label, text) for label, text in TEXTS.items()] * 2, "label string, text string")
    asked = [*TEXTS.values(), "unknown wörds", "", None, "x", "\U0001F600 1 2", "the the the"]
    rows = spark.createDataFrame(list(enumerate(asked)), "id long, text string")
    for letters_only in (True, False):
        arrays, tables = train(taught, letters_only), train(taught, letters_only, max_grams=5)
        assert isinstance(arrays, CharModels) and isinstance(tables, StoredModels) and arrays.labels == tables.labels
        want, got = ({r.id: r for r in score_texts(rows, models).collect()} for models in (arrays, tables))
        assert set(want) == set(got) == set(range(len(asked)))
        for i in want:
            assert want[i].letters == got[i].letters
            assert np.allclose(want[i].entropies, got[i].entropies, atol=1e-5), asked[i]


def test_small_label_keeps_its_model_beside_large_ones(spark):
    rng = np.random.default_rng(0)
    invented = lambda seed: " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(3000))
    rows = [(f"l{i:02}", invented(i)) for i in range(12)] + [("small", TEXTS["en"])]
    models = train(spark.createDataFrame(rows, "label string, text string"), True, max_grams=20_000)
    assert isinstance(models, StoredModels)
    scored = score_texts(spark.createDataFrame([("the lazy dog jumps",)], "text string"), models).first()
    assert models.labels[int(np.argmin(scored.entropies))] == "small"
