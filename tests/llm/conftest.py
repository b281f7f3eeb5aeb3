"""A small helper to build tables of documents."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a table of documents from texts, with ids 0, 1, ... and a column that operators must ignore."""

    def make(texts, lang=None):
        rows = [(i, t, lang[i] if lang else None, 0.5) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")

    return make
