"""Main-text extraction by diffing each page against its nearest neighbours on the same host.

Pages with similar URL paths usually share a template. Their lines are aligned by longest common
subsequence (LCS), and the aligned lines are treated as template boilerplate.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from wickline.llm.html_lines import extract_content_lines
from wickline.llm.rows import ROW_KEY_TYPE, row_key, with_lookup, with_result_columns
from wickline.llm.tasks import Columns, map_blocks, make_block_udf
from wickline.operators.joins import never_broadcast
from wickline.operators.ordering import top_n_per_group, number_rows
from wickline.workspace import materialize_to_parquet

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"
# Number of candidate pages on each side in path order, and how many are used as reference pages.
NEIGHBOUR_RADIUS = 2
NUM_REFERENCE_PAGES = 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of each page (page_id, url, html), with one line per block.

    Lines from `extract_content_lines` are dropped if they align with both of the page's reference
    pages, or with its only one. Reference pages are the neighbours whose paths share the longest
    prefix with the page's path. Neighbours that share no lines (a different template) or all lines
    (a duplicate) are skipped. Lines marked up as article prose are always kept, since articles can
    also share sentences.

    A page with no usable URL, or the only page on its host, has no reference pages and is filtered
    by markup alone. Null or empty HTML yields empty text. Rows with the same URL have the same
    neighbours, and only one of them is used as a neighbour of other pages.
    """
    key = row_key("page_id", "url", "html")
    keyed_pages = pages.select(
        key.alias("key"),
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        "html",
    )
    outlines = materialize_to_parquet(
        map_blocks(
            keyed_pages.filter("host != ''"),
            _extract_outlines,
            f"key {ROW_KEY_TYPE}, host string, path string, lines array<long>",
            by="html",
        )
    )
    joined = outlines.distinct().join(
        never_broadcast(_find_neighbours(outlines)), ["host", "path"]
    )
    schema = f"key {ROW_KEY_TYPE}, shared array<int>"
    shared = materialize_to_parquet(
        map_blocks(joined, _find_shared_lines, schema, 1 << 16, by="lines")
    )
    render_udf = make_block_udf(pages.sparkSession, _render_main_text, "text string")

    def add_main_text(df: DataFrame, entry: Column) -> DataFrame:
        return with_result_columns(df, render_udf("html", entry["shared"]))

    return with_lookup(pages, key, shared.filter("size(shared) > 0"), add_main_text)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`.

    Uses Hirschberg's algorithm to keep memory linear, storing each DP table row as a bit vector.
    """
    common = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in common]
    left, right = [left[position] for position in positions], [
        item for item in right if item in common
    ]
    if len(left) <= 1 or left == right:
        return positions
    middle = len(left) // 2
    forward = _lcs_prefix_lengths(left[:middle], right)
    backward = _lcs_prefix_lengths(left[middle:][::-1], right[::-1])
    split = max(
        range(len(right) + 1), key=lambda i: forward[i] + backward[len(right) - i]
    )
    head = longest_common_subsequence(left[:middle], right[:split])
    tail = longest_common_subsequence(left[middle:], right[split:])
    return [positions[i] for i in head] + [positions[middle + i] for i in tail]


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the LCS length of `left` and each prefix of `right`."""
    match_masks = defaultdict(int)
    for position, item in enumerate(right):
        match_masks[item] |= 1 << position
    full_mask = row_bits = (1 << len(right)) - 1
    for item in left:
        matches = row_bits & match_masks.get(item, 0)
        row_bits = (row_bits + matches | row_bits - matches) & full_mask
    bits = reversed(f"{row_bits:0{len(right)}b}")
    return list(accumulate((bit == "0" for bit in bits), initial=0))


def _extract_outlines(batch: pa.RecordBatch) -> Columns:
    line_hashes = [
        [xxh3_64_intdigest(line.text) >> 1 for line in extract_content_lines(html)]
        for html in _decode_strings(batch["html"])
    ]
    return {
        "key": batch["key"],
        "host": batch["host"],
        "path": batch["path"],
        "lines": line_hashes,
    }


def _find_neighbours(outlines: DataFrame) -> DataFrame:
    """Return the `nearby` pages for each (host, path).

    Ranking is distributed across tasks, so it scales to hosts of any size.
    """
    deduped = top_n_per_group(
        outlines.filter("size(lines) > 0"), ["host", "path"], ["key"], 1, "copy"
    )
    ranks, _ = number_rows(deduped.select("host", "path"), ["host", "path"], "rank")
    offsets = array(
        *(
            lit(offset)
            for offset in range(-NEIGHBOUR_RADIUS, NEIGHBOUR_RADIUS + 1)
            if offset
        )
    )
    candidates = deduped.join(never_broadcast(ranks), ["host", "path"]).withColumn(
        "step", explode(offsets)
    )
    page = struct(F.abs("step").alias("distance"), "path", "lines")
    neighbours = candidates.groupBy(
        "host", (col("rank") + col("step")).alias("rank")
    ).agg(sort_array(collect_list(page)).alias("nearby"))
    return ranks.join(never_broadcast(neighbours), ["host", "rank"]).drop("rank")


def _find_shared_lines(batch: pa.RecordBatch) -> Columns:
    shared = []
    for page in batch.select(["path", "lines", "nearby"]).to_pylist():
        neighbours = sorted(
            page["nearby"],
            key=lambda other: -len(commonprefix([page["path"], other["path"]])),
        )
        alignments = (
            longest_common_subsequence(page["lines"], other["lines"])
            for other in neighbours
        )
        partial_matches = (
            set(indices)
            for indices in alignments
            if 0 < len(indices) < len(page["lines"])
        )
        reference_matches = list(islice(partial_matches, NUM_REFERENCE_PAGES))
        shared.append(
            sorted(set.intersection(*reference_matches)) if reference_matches else []
        )
    return {"key": batch["key"], "shared": shared}


def _render_main_text(html: pa.Array, shared: pa.Array) -> Columns:
    texts = []
    for page, shared_indices in zip(_decode_strings(html), shared.to_pylist()):
        template_indices = set(shared_indices or ())
        lines = enumerate(extract_content_lines(page))
        texts.append(
            "\n".join(
                line.text
                for i, line in lines
                if line.vouched or i not in template_indices
            )
        )
    return {"text": texts}


def _decode_strings(column: pa.Array) -> list[str]:
    values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in values]
