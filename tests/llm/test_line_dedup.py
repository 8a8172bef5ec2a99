import random
import re
import unicodedata
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import raise_error

from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_df,
    sorted_tuples,
    generate_text,
)
from wickline.llm import edit_similarity, line_dedup
from wickline.llm.components import connected_components
from wickline.llm.edit_similarity import is_similar, prefilter_pairs
from wickline.llm.line_dedup import remove_repeated_lines
from wickline.llm.line_sketches import compute_line_sketches, sketch_entries
from wickline.llm.short_lines import SHORT_LINE_LENGTH, short_line_links


def normalize_line(line):
    without_punctuation = "".join(
        c for c in line.lower() if unicodedata.category(c)[0] != "P"
    )
    return " ".join(re.findall("[^ \t\r]+", without_punctuation))


@cache
def similar(one, other):
    if 5 * abs(len(one) - len(other)) > max(len(one), len(other)):
        return False
    row = range(len(other) + 1)
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return 5 * row[-1] <= max(len(one), len(other))


def brute_force(rows):
    normalized_lines = {
        normalize_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    groups = {line: {line} for line in normalized_lines}
    for left, right in combinations(normalized_lines, 2):
        if right not in groups[left] and similar(left, right):
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            if normalize_line(line) not in seen:
                retained_lines.append(line)
                seen |= groups.get(normalize_line(line), set())
        results[doc_id, text] = text and "\n".join(retained_lines)
    return [(doc_id, results[doc_id, text]) for doc_id, text in rows]


@pytest.mark.parametrize("min_weight", [20, 1])
def test_matches_brute_force(spark, monkeypatch, min_weight):
    monkeypatch.setattr(line_dedup, "PART_ROWS", 4)
    rng = random.Random(1)
    originals = [generate_text(i, rng.choice([2, 5, 9, 14, 25])) for i in range(12)]
    lines = [
        apply_random_edits(rng.choice(originals), i, rng.randrange(4))
        for i in range(300)
    ]
    lines += [line.upper() + "!" for line in originals] + ["", "---", "  "] * 3
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::60])) for i in range(60)] + EDGE_CASE_ROWS
    cleaned = remove_repeated_lines(
        create_df(spark, rows), min_block_weight=min_weight
    ).collect()
    assert sorted_tuples(row[:2] for row in cleaned) == sorted_tuples(brute_force(rows))
    assert all(row.line == "extra" for row in cleaned)
    assert all(
        r.text.count("\n") + 1 == r.n_lines - r.n_removed_lines
        for r in cleaned
        if r.text
    )


def test_removes_duplicates_with_one_word_edit_at_any_line_length(spark):
    lines = [generate_text(i, 30) for i in range(200)] + [
        generate_text(-1, 150_000, "de")
    ]
    extended_line = lines[-1][:400_000] + generate_text(-2, 50) + lines[-1][400_000:]
    rows = [
        *enumerate(
            lines
            + [apply_random_edits(line, i) for i, line in enumerate(lines)]
            + [extended_line]
        )
    ]
    cleaned = remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    removed_counts = dict(cleaned.select("doc_id", "n_removed_lines").collect())
    assert [removed_counts[i] for i, _ in rows] == [0] * len(lines) + [1] * (
        len(lines) + 1
    )


def assert_only_duplicates_removed(spark, lines, duplicates):
    docs = spark.createDataFrame(
        [*enumerate(lines + duplicates)], "doc_id long, text string"
    )
    removed_counts = sorted(
        remove_repeated_lines(docs).select("doc_id", "n_removed_lines").collect()
    )
    assert [n for _, n in removed_counts] == [0] * len(lines) + [1] * len(duplicates)


def test_removes_duplicates_with_many_word_edits(spark):
    lines = [generate_text(i, 40 + i) for i in range(60)]
    variants = [
        apply_random_edits(line, i, line.count(" ") // 6)
        for i, line in enumerate(lines)
    ]
    near_duplicates = [
        variant for line, variant in zip(lines, variants) if similar(line, variant)
    ]
    assert len(near_duplicates) > 50
    assert_only_duplicates_removed(spark, lines, near_duplicates)


def test_removes_duplicates_with_one_edit_in_low_weight_and_unsegmented_lines(spark):
    rng = random.Random(3)
    lines = [generate_text(i, 8 + i % 13) for i in range(130)]
    lines += [
        " ".join(f"{rng.randrange(4096):03x}" for _ in range(16)) for _ in range(20)
    ]
    variants = [apply_random_edits(line, i) for i, line in enumerate(lines)]
    for length in range(10, 200, 5):
        lines.append("".join(chr(rng.randrange(0x4E00, 0x5600)) for _ in range(length)))
        variants.append(lines[-1][:4] + "かな" + lines[-1][6:])
    assert_only_duplicates_removed(
        spark, lines, [b for a, b in zip(lines, variants) if similar(a, b)]
    )


def test_links_all_similar_short_line_pairs(spark):
    rng, lines = random.Random(4), set()
    for length in range(1, SHORT_LINE_LENGTH + 1):
        line = "".join(rng.choices("abcé漢", k=length))
        for _ in range(length // 5 + 3):
            lines.add(line[:SHORT_LINE_LENGTH])
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", "x", "😀"])
                + line[pos + rng.randrange(2) :]
            )
    rows = [*enumerate(sorted(lines - {""}))]
    links = short_line_links(spark.createDataFrame(rows, "line long, text string"), 0.8)
    assert {tuple(sorted(link)) for link in links.collect()} == {
        (a, b)
        for (a, text_a), (b, text_b) in combinations(rows, 2)
        if similar(text_a, text_b)
    }


def test_stored_sketches_use_under_three_bytes_per_key(spark, tmp_path):
    lines = spark.createDataFrame(
        [(i, generate_text(i, 30)) for i in range(300)], "line long, text string"
    )
    sketches = compute_line_sketches(lines).coalesce(1)
    sketches.write.option("parquet.enable.dictionary", "false").parquet(
        str(tmp_path / "table")
    )
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("table/*.parquet"))
    assert sketch_entries(sketches).distinct().count() > size_bytes / 3


def test_batched_verification_covers_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PASS_CHARS", 3000)
    rows = [
        (i, apply_random_edits(generate_text(i % 4, 8 + i % 4 * 2), i, i % 3))
        for i in range(16)
    ]
    pairs = spark.createDataFrame([*combinations(range(16), 2)], "a long, b long")
    actual = line_dedup._verify_pairs(
        pairs, spark.createDataFrame(rows, "line long, text string"), 0.8
    )
    assert sorted(actual.collect()) == [
        (a, b)
        for (a, text_a), (b, text_b) in combinations(rows, 2)
        if similar(text_a, text_b)
    ]


def test_each_batch_shuffles_only_referenced_texts(spark, monkeypatch):
    shuffled_counts = []
    original_never_broadcast = line_dedup.never_broadcast

    def never_broadcast_spy(df):
        if df.dtypes[1][1] == "string":
            shuffled_counts.append(df.count())
        return original_never_broadcast(df)

    monkeypatch.setattr(line_dedup, "never_broadcast", never_broadcast_spy)
    monkeypatch.setattr(line_dedup, "PASS_CHARS", 1000)
    rows = [(i, generate_text(i // 2, 10) + "s" * (i % 2)) for i in range(40)]
    pairs = spark.createDataFrame(
        [(i, i + 1) for i in range(0, 40, 2)], "a long, b long"
    )
    actual = line_dedup._verify_pairs(
        pairs, spark.createDataFrame(rows, "line long, text string"), 0.8
    )
    assert sorted(actual.collect()) == sorted(pairs.collect())
    assert len(shuffled_counts) > 2
    assert sum(shuffled_counts) == len(rows)


@pytest.mark.parametrize("crowd", [2, 12, 1000])
def test_bucket_leaders_are_independent_of_skew_threshold(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "PROBE_STEP", 2)
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    monkeypatch.setattr(line_dedup, "PASSES", 2)
    rows = [
        (i, apply_random_edits(generate_text(i % 5 // 4, 12), i)) for i in range(50)
    ] + [(50, generate_text(9, 12))]
    lines = spark.createDataFrame(rows, "line long, text string")
    empty_blocks = spark.createDataFrame(
        [], "line long, weights long, low long, high long"
    )
    buckets = {}
    for line, bucket in sketch_entries(compute_line_sketches(lines)).collect():
        buckets.setdefault(bucket, set()).add(line)
    members = line_dedup._get_bucket_members(empty_blocks, lines, 20)
    assert set(members.select("bucket", "line", "leader").collect()) == {
        (bucket, line, min(line_ids))
        for bucket, line_ids in buckets.items()
        if len(line_ids) > 1
        for line in line_ids
    }


def test_short_and_dissimilar_lines_skip_word_edit_scripts(spark, monkeypatch):
    monkeypatch.setattr(
        edit_similarity, "_REPLACING_COST", "int(raise_error(words.a[0]))"
    )
    short_line = generate_text(1, 20)
    rows = [(short_line, apply_random_edits(short_line, 1), True)]
    rows += [
        (generate_text(2, 900)[:size], generate_text(3, 900)[:size], False)
        for size in (100, 700, 3000)
    ]
    pairs = spark.createDataFrame(rows, "a string, b string, expected boolean")
    assert sorted_tuples(
        pairs.select("a", "b", is_similar("a", "b", 0.8)).collect()
    ) == sorted_tuples(rows)


def test_unrelated_lines_are_pruned_before_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "is_similar", lambda *_: raise_error("one").cast("boolean")
    )
    rows = [(i, generate_text(i, 40)[:90]) for i in range(9)]
    lines = spark.createDataFrame(rows, "line long, text string")
    pairs = spark.createDataFrame([*combinations(range(9), 2)], "a long, b long")
    assert line_dedup._verify_pairs(pairs, lines, 0.8).isEmpty()


def test_prefilter_keeps_all_pairs_within_edit_budget(spark):
    rng, rows = random.Random(6), []
    alphabet = [
        chr(code + n) for code in (0x61, 0xE0, 0x4E00, 0x1F600) for n in range(26)
    ]
    for length in [*range(1, 130), 2047, 2048, 2049]:
        line, max_edits = "".join(rng.choices(alphabet, k=length)), length // 5
        variants = [
            line[max_edits:],
            line[max_edits // 2 :] + "#" * (max_edits // 2),
            "#" * (length // 4) + line,
        ]
        for replacement in ("", "#", "#{}"):
            positions = rng.sample(range(1, length, 3), max_edits)
            variants.append(
                "".join(
                    replacement.format(c) if n in positions else c
                    for n, c in enumerate(line)
                )
            )
        rows += [
            pair for variant in variants for pair in ((line, variant), (variant, line))
        ]
    pairs = spark.createDataFrame([*set(rows)], "one string, other string")
    assert sorted(prefilter_pairs(pairs, 0.8).collect()) == sorted(set(rows))


def test_edit_similarity_is_exact(spark):
    rng = random.Random(5)

    def replace_random_span(words):
        pos = rng.randrange(len(words))
        width = rng.randrange(4)
        return (
            words[:pos]
            + generate_text(rng.random(), rng.randrange(4)).split()
            + words[pos + width :]
        )

    lines = [generate_text(i, rng.randint(4, 12)) for i in range(400)]
    pairs = [
        (line, " ".join(replace_random_span(replace_random_span(line.split()))))
        for line in lines
    ]
    actual = spark.createDataFrame(pairs, "a string, b string").withColumn(
        "ok", is_similar("a", "b", 0.8)
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        (a, b, similar(a, b)) for a, b in pairs
    )


def test_long_line_chunks_share_one_edit_budget(spark):
    line = generate_text(3, 1000).replace(" ", "")[:3000]

    def substitute_chars(positions):
        return "".join(
            "#" if pos in positions else char for pos, char in enumerate(line)
        )

    edit_positions = [
        range(600),
        range(601),
        range(2400, 3000),
        range(0, 3000, 5),
        {1, *range(0, 3000, 5)},
    ]
    rows = [
        (len(positions), line, substitute_chars(positions))
        for positions in edit_positions
    ]
    pairs = spark.createDataFrame(rows, "edits int, a string, b string")
    actual = pairs.select("edits", is_similar("a", "b", 0.8)).collect()
    assert sorted_tuples(actual) == [(600, True)] * 3 + [(601, False)] * 2


def test_shift_in_long_line_counts_once_toward_edit_distance(spark):
    line = generate_text(3, 2000, "de").replace(" ", "")[:5000]
    rows = [
        (shift, line, line[shift:] + "#" * shift) for shift in (150, 500, 501, 1001)
    ]
    pairs = spark.createDataFrame(rows, "shift int, a string, b string")
    actual = pairs.select("shift", is_similar("a", "b", 0.8)).collect()
    assert dict(actual) == {150: True, 500: True, 501: False, 1001: False}


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 500), 999], 200
    )
