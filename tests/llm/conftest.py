import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from texts (ids count up from 0) or (id, text) pairs."""

    def build(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")

    return build
