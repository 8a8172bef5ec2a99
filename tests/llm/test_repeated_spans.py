import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_df,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)
from tests.support import require_data_folder
from wickline.llm import queries
from wickline.llm.repeated_spans import remove_repeated_spans
from wickline.llm.suffix_sort import build_bucket_pointers
from wickline.llm.texts import Texts


def brute_force(rows, length):
    """Yield the expected (doc_id, spans, kept_bytes) by counting every sliding byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=90), max_size=5),
    st.integers(1, 40),
    st.integers(1, 3),
)
def test_bucket_pointers_match_suffix_sort_order(texts, depth, repeats):
    texts = Texts.of(pa.array([text * repeats for text in texts], pa.string()))
    positions, pointers = build_bucket_pointers(texts, depth)
    prefixes = [texts.raw[pos : pos + depth] for pos in positions]
    distinct_prefixes = sorted(set(prefixes))
    distinct_pointers = sorted(set(pointers))
    assert [*map(distinct_pointers.index, pointers)] == [
        *map(distinct_prefixes.index, prefixes)
    ]


@pytest.mark.parametrize("length, max_snippets", [(400, 512), (400, 2), (23, 3)])
def test_matches_brute_force(spark, length, max_snippets):
    passage = generate_text(1, 150)
    boilerplate = generate_text(2, 15)
    rng = random.Random(3)
    texts = [
        *(
            f"{generate_text(i, 30)} {passage[rng.randrange(99) : -rng.randrange(1, 99)]}{i}"
            for i in range(30)
        ),
        *(
            f"{generate_text(i, 80, 'fr')} {boilerplate} {generate_text(-i, 80, 'de')}"
            for i in range(40, 60)
        ),
        *(apply_random_edits(generate_text(7, 400, "de"), i, 3) for i in range(6)),
        *(
            f"{delimiter}{generate_text(8, 200)[:size]}{delimiter}"
            for delimiter, size in zip("<>[", (400, 400, 399))
        ),
        "a" * 400,
        "b" * 401,
        "xyz" * 500,
        generate_text(9, 100) + "|" + generate_text(9, 100),
        generate_text(10, 40)[:200],
        generate_text(10, 100)[200:],
        generate_text(10, 100),
        generate_text(11, 30_000) + passage + generate_text(12, 30_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(77, generate_text(13, 100))] * 2]
    cleaned = remove_repeated_spans(
        create_df(spark, rows), length, max_snippets
    ).collect()
    actual = [
        (row.doc_id, [*map(tuple, row.spans)], bytes(row.kept_bytes)) for row in cleaned
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, length))
    assert {row.key for row in cleaned} == {"extra"}


def test_query_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(brute_force(rows, 400), rows)
    ]
    assert sorted_tuples(
        queries.repeated_spans(spark, require_data_folder("sf0.01")).collect()
    ) == sorted_tuples(expected)
