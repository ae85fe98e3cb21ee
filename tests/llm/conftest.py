import os

import pytest

# Workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, key string"


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a documents table, with two columns more than needed, from texts or (id, text) pairs."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "s", len(t or ""), 1, "k") for i, t in rows], DOCUMENTS).repartition(3)

    return build
