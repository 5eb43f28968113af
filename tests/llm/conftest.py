"""Small document tables made for the tests; every text in them is invented."""

from __future__ import annotations

import pytest

PROSE = ["the river runs past the old mill and the fields where children played each summer until dark",
         "le chat dort sur la chaise pendant que la pluie tombe doucement sur le toit de la maison",
         "der alte Mann ging langsam durch den Wald und dachte an die Tage seiner Jugend in der Stadt"]

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string, _text int, "
          "row string, base string, spans string, body string, score string, digest string")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, a repeated row, a row without an id, and columns named like those of the operators."""
    texts = [(1, PROSE[0], "en"), (2, PROSE[1], "fr"), (3, PROSE[2], "de"), (4, None, "en"), (5, "", None), (6, " \t\n", "en"),
             (7, PROSE[0], "en"), (7, PROSE[0], "en"), (None, PROSE[1], "fr"), (8, "123 ... 456", None), (9, "word " * 30_000, "en")]
    rows = [(i, t, lang, None, len(t or ""), *["x"] * 2, 1, *["x"] * 6) for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
