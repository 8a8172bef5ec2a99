import random
from itertools import combinations

import pytest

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
from wickline.llm.near_dedup import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)


def hash_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    shingle_sets = [hash_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and 7 * len(shingle_sets[i] & shingle_sets[j]) >= 3 * (min_size + max_size)
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def make_corpus():
    unique_words = [f"w{i}" for i in range(400)]
    shared_prefix = generate_text(1, 70)
    texts = [
        # A chain of documents whose adjacent pairs are exactly at the Jaccard threshold,
        # followed by a pair just below it.
        *(" ".join(unique_words[start : start + 74]) for start in range(0, 200, 10)),
        *(" ".join(unique_words[start : start + 73]) for start in (300, 310)),
        *(apply_random_edits(generate_text(2, 120), i, i % 5) for i in range(150)),
        *(f"{shared_prefix} {generate_text(-i, 5 + i % 40)}" for i in range(10, 130)),
        *[
            generate_text(3, 50),
            generate_text(3, 50).upper(),
            generate_text(3, 50).replace(" ", "\t \n"),
        ]
        * 15,
        *["two words", "Two  WORDS", "two words more", "É", "é", "", ""],
        generate_text(4, 60_000),
        apply_random_edits(generate_text(4, 60_000), 5, 300),
        generate_text(4, 30_000) + generate_text(6, 30_000),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, generate_text(3, 50))]


@pytest.mark.parametrize("leaf_size", [JoinSettings().leaf_size, 8])
def test_matches_brute_force(spark, leaf_size):
    rows = make_corpus()
    actual = near_duplicate_groups(
        create_df(spark, rows), JoinSettings(leaf_size=leaf_size)
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(brute_force(rows))


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (5, apply_random_edits(text, 1)),
        (6, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs = create_df(spark, rows)
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == [5, 7, 8]
    assert set(deduplicated) <= set(docs.collect())


def test_join_settings_are_derived_from_recall():
    assert (JoinSettings(recall=0.9).trees, JoinSettings().trees) == (2, 5)
    assert (
        JoinSettings().min_equal_tokens < JoinSettings(recall=0.9).min_equal_tokens < 96
    )
    with pytest.raises(ValueError):
        JoinSettings(threshold=0.4)


def test_query_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    actual = queries.near_duplicates(spark, require_data_folder("sf0.01"))
    assert sorted_tuples(actual.collect()) == sorted_tuples(brute_force(rows))
