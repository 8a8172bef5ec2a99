import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)
from tests.support import configured, require_data_folder
from wickline.llm import queries
from wickline.llm.byte_pairs import CachedEncoder
from wickline.llm.packed_blocks import pack_blocks, unpack_blocks
from wickline.llm.texts import Texts
from wickline.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from wickline.llm.tokenizer_files import resolve_tokenizer_path

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.,!'<é漢я7", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


def reference_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 2**32 - 1), st.integers(500, 520)), max_size=40),
    st.integers(1, 20),
    st.sampled_from([1, 50, 90, 100]),
)
def test_blocks_round_trip(values, repeats, percentile):
    values = np.repeat(np.array(values, np.uint32), repeats)
    blocks, offsets = pack_blocks(values, percentile)
    assert unpack_blocks(blocks, offsets)[: len(values)].tolist() == values.tolist()
    assert (
        unpack_blocks(blocks, offsets[1:3])[: len(values[128:256])].tolist()
        == values[128:256].tolist()
    )


def test_block_binary_layout():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[4] = 1000 + (0x123 << 1)
    blocks, offsets = pack_blocks(values)
    assert (
        blocks == struct.pack("<IBBB", 1000, 1, 1, 2) + b"\xaa" * 16 + b"\x04\x23\x01"
    )
    with pytest.raises(ValueError):
        unpack_blocks(blocks, offsets - [0, 1])


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    encoder = CachedEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    for _ in range(3):
        texts = ["".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(3000)]
        assert encoder.encode(Texts.of(pa.array(texts))).to_pylist() == reference_ids(
            tokenizer, texts
        )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, path):
    rows = (
        [(i * 7 % 101, generate_text(i, i)) for i in range(100)]
        + [(50, generate_text(1, 60_000))]
        + EDGE_CASE_ROWS
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_df(spark, rows), str(tmp_path), f"file://{path}", end_id=2
        )
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 1

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    encoded = reference_ids(Tokenizer.from_file(path), [text or "" for _, text in rows])
    expected = [(doc_id, [*ids, 2]) for (doc_id, _), ids in zip(rows, encoded)]
    assert sorted_tuples((row.doc_id, row.ids) for row in actual) == sorted_tuples(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    stream = [token for row in actual for token in row.ids]
    for start, stop in [
        (0, 1),
        (130, 20_000),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        chunks = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]


def test_query_on_sample_data(spark, path):
    rows = sorted((row["doc_id"], row["text"]) for row in read_sample_rows("documents"))
    encoded = [
        [*ids, 2]
        for ids in reference_ids(Tokenizer.from_file(path), [t for _, t in rows])
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(rows, offsets, encoded)
    ]
    assert sorted_tuples(
        queries.token_files(spark, require_data_folder("sf0.01")).collect()
    ) == sorted_tuples(expected)
