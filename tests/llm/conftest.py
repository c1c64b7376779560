import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, ...) rows."""
    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string" + extra)
    return build


#: Made-up texts that operators often stumble over.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a a a", "É é ́e İ ß ΑΣ", "日本語 ñ ²½", "x\x00y \x1c", "word " * 3000, "same text", "same text"]


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null and repeated ids, odd texts, and columns whose names operators use themselves."""
    rows = [(i, t, "en", float(i), "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None, None), rows[4], rows[4]]
    return documents(rows, ", lang string, score double, lines string")
