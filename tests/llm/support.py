"""Helpers for building small test corpora, including edge cases every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import require_data_folder

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES_BY_LANG = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar".split(),
    "de": "sch ein ich und der ung keit heit ber ge ver zu ä ö ü ß pf tz ie ach".split(),
    "fr": "eau ou é è oi ai que ment tion aux eux elle ier ç ê tre vi pa le ré".split(),
}
# Null and duplicate IDs; null, empty and blank texts; a duplicate row; and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (None, None),
    (None, "a row without an id, which is still a document of more than ten words"),
    (9004, "one id with two texts, of which this is the first one to come"),
    (9004, "quite another text under an id that is already taken by some row"),
    (9005, "this very row is delivered twice, word for word and id for id"),
    (9005, "this very row is delivered twice, word for word and id for id"),
    (-7, "Ünïcödé 漢字かな 😀 no break İstanbul\x00nul\r\nwindows line\n\n"),
    (9006, "12345 67890 !!!"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key _entry _result row copy label line root word n lines entry SCORE kept ids"
).split()


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


def create_df(spark, rows, schema: str = DOCS_SCHEMA):
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    rows = spark.createDataFrame(rows, schema).repartition(3)
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{require_data_folder('sf0.01')}/{table}.parquet").to_pylist()


def write_corpus(folder, documents=(), benchmark=(), labels=(), pages=()) -> str:
    """Write the four corpus tables to Parquet from row tuples and return the folder path."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            dict(
                doc_id=long_type,
                text=string_type,
                lang=string_type,
                source=string_type,
                n_chars=long_type,
            ),
        ),
        "benchmark": (benchmark, dict(item_id=long_type, text=string_type)),
        "labels": (
            labels,
            dict(doc_id=long_type, quality=pa.int32(), toxic=pa.int32()),
        ),
        "pages": (pages, dict(page_id=long_type, url=string_type, html=string_type)),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
