import pytest
from tests.llm.support import write_corpus
from wickline.llm import queries
from wickline.workspace import materialize_to_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    queries.repeated_spans,
    queries.language_id,
    queries.line_dedup,
    queries.toxicity,
    queries.main_text,
    queries.contamination,
    queries.token_files,
    queries.sentence_pieces,
    queries.near_duplicates,
    queries.quality,
]


def documents(rows):
    return [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
