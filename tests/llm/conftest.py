"""Check that broadcast values do not reference ``vitalstream``: test workers can import it, but cluster executors cannot."""

import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_need_no_library(monkeypatch):
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        references_library = b"vitalstream." in pickle.dumps(value)
        assert not references_library
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
