import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_tuples,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import require_data_folder
from wickline.llm import queries
from wickline.llm.quality import assess_quality, fit_platt_scaling, train_quality_model
from wickline.llm.rows import sample_labelled_docs
from wickline.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Synthetic insults, and misspelled variants that never appear in the training data.
INSULTS = ["blorgwump", "zukkface", "quazzpig"]
MISSPELLED_INSULTS = ["bl0rgwump", "zukkkfase", "QUAZZPIGS!"]


def insert_insults(text, seed, insults):
    rng, words = random.Random(seed), text.split()
    for _ in range(len(words) // 40 + 1):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_toxic_corpus():
    texts = [generate_text(i, 20 + i % 150) for i in range(400)]
    rows = [
        (i, insert_insults(text, i, INSULTS) if i % 4 == 0 else text)
        for i, text in enumerate(texts)
    ]
    return rows, [(i, None, int(i % 4 == 0)) for i in range(400)]


def generate_spam(seed):
    """Generate synthetic keyword spam."""
    words = generate_text(seed, 80).split()
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    docs = create_df(
        spark, [(i % 50, f"text {i}") for i in range(200)] + EDGE_CASE_ROWS
    )
    labels = [(i, i % 2, None) for i in range(50)] * 2 + [
        (3, 0, None),
        (None, 1, 1),
        (9001, 7, 1),
    ]
    labels = create_df(spark, labels, LABELS_SCHEMA)
    full_sample = sample_labelled_docs(docs, labels, "quality", 1000).collect()
    assert sorted(row.doc_id for row in full_sample) == [i for i in range(50) if i != 3]
    balanced_sample = sample_labelled_docs(
        docs, labels, "quality", 5, per_label=True
    ).collect()
    assert sorted(row.label for row in balanced_sample) == [0] * 5 + [1] * 5


def test_detects_unseen_misspellings(spark):
    rows, labels = make_toxic_corpus()
    model = train_toxicity_model(
        create_df(spark, rows + EDGE_CASE_ROWS), create_df(spark, labels, LABELS_SCHEMA)
    )
    clean = [generate_text(-i, 60) for i in range(1000, 1050)] + [
        generate_text(-1, 1000) * 300
    ]
    toxic = [
        insert_insults(generate_text(i, 30), i, MISSPELLED_INSULTS)
        for i in range(2000, 2050)
    ]
    toxic.append(
        generate_text(5, 5000)
        + " "
        + insert_insults(generate_text(6, 1000), 7, INSULTS) * 300
    )
    test_rows = [
        *((0, text) for text in clean),
        *((1, text) for text in toxic),
        *EDGE_CASE_ROWS,
    ]
    scored = score_toxicity(create_df(spark, test_rows), model).collect()
    assert len(scored) == len(test_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert sum(row.predicted for row in scored if row.doc_id == 1) >= 0.95 * len(toxic)
    assert not any(row.predicted for row in scored if row.doc_id != 1)


def test_held_out_labels_do_not_affect_toxicity_scores(spark, tmp_path_factory):
    rows, labels = make_toxic_corpus()
    held_out = {i: zlib.crc32(b"%d" % i) % 5 == 0 for i, _ in rows}
    flipped = [(i, None, toxic ^ held_out[i]) for i, _, toxic in labels]
    folders = (
        write_corpus(tmp_path_factory.mktemp("t"), rows, labels=label_rows)
        for label_rows in (labels, flipped)
    )
    baseline, flipped_result = (
        sorted(queries.toxicity(spark, folder).collect()) for folder in folders
    )
    assert baseline == flipped_result
    assert [(row.held_out, row.predicted) for row in baseline] == [
        (held_out[i], toxic) for i, _, toxic in labels
    ]


@pytest.mark.parametrize(
    "label, toxic, kept", [(None, 0, True), (0, 0, False), (1, 1, True)]
)
def test_training_with_fewer_than_two_classes(spark, label, toxic, kept):
    docs = create_df(spark, [(i, generate_text(i, 30)) for i in range(5)])
    labels = create_df(spark, [(i, label, label) for i in range(5)], LABELS_SCHEMA)
    assert (
        score_toxicity(docs, train_toxicity_model(docs, labels)).first().predicted
        == toxic
    )
    assert assess_quality(docs, train_quality_model(docs, labels)).first().kept == kept


def test_quality_metrics_and_filter_decisions(spark):
    rows = [
        (i, generate_text(i, 20 + i % 200) if i % 4 else generate_spam(i))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 > 0), None) for i in range(300)] + [
        (9001, 0, 0),
        (9002, None, 0),
    ]
    ten_words = "one two three four five six seven eight nine ten"
    edge_cases = [
        ten_words,
        ten_words[4:],
        f"{ten_words} {generate_text(1, 80)} {ten_words}",
        f"{ten_words} {generate_text(1, 79)} {ten_words}",
        "a " * 6,
    ]
    edge_cases += [
        "x\nx\n x\nx\r\n \n \n\n\nx",
        "#*$%&|<>@",
        generate_text(2, 100_000) + "\n" + generate_text(2, 9),
    ]
    docs = create_df(spark, rows + EDGE_CASE_ROWS + [*enumerate(edge_cases, 500)])
    assessed = assess_quality(
        docs, train_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    metric_cols = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert sorted_tuples(row[:2] for row in assessed) == sorted_tuples(
        row[:2] for row in docs.collect()
    )
    for row in assessed:
        assert tuple(row[name] for name in metric_cols) == reference_counts(row.text)
        assert row.kept == (not row.base_failed and row.quality_score >= 0.5)
        assert row.doc_id not in range(300, 400) or row.kept == (row.doc_id % 4 > 0)


def test_platt_scaling_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-(0.5 * margins - 1)))).astype(int)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_queries_on_sample_data(spark):
    labels = {row["doc_id"]: row for row in read_sample_rows("labels")}
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    scored = (
        queries.toxicity(spark, require_data_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    correct = [
        row.predicted == labels[row.doc_id]["toxic"]
        for row in scored
        if row.doc_id in labels
    ]
    assert np.mean(correct) >= 0.9

    assessed = queries.quality(spark, require_data_folder("sf0.01")).collect()
    assert all(row[1:7] == reference_counts(texts[row.doc_id]) for row in assessed)
    correct = [
        row.kept == labels[row.doc_id]["quality"]
        for row in assessed
        if row.doc_id in labels
    ]
    assert np.mean(correct) >= 0.9
