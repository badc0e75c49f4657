import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

# Texts with odd cases, made up for the tests: null, empty, blank, one word, one very long text, equal ones.
ODD_TEXTS = [None, "", " \n\t", "word", "é", "1 2 3", "x " * 30_000, "a b c d e f g", "a b c d e f g", "no\nspaces|here"]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, line string"


@pytest.fixture
def documents(spark):
    """Builds documents from texts, or from (text, lang, source); ids count from 0, other columns clash with names in use."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (r, "en", f"s{i % 3}") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, *r, len(r[0] or ""), "x", None) for i, r in enumerate(rows)], DOCUMENTS)

    return build


@pytest.fixture
def odd_documents(documents):
    """Odd texts, a row with nothing but nulls, and a row that is there twice."""
    rows = documents([*ODD_TEXTS, (None, None, None)])
    nothing = rows.limit(1).selectExpr(*[f"CAST(NULL AS {kind}) AS {name}" for name, kind in rows.dtypes])
    return rows.unionByName(nothing).unionByName(rows.where("doc_id = 7"))
