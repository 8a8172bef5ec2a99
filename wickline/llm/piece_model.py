"""SentencePiece model loaded as a vocabulary table, with normalisation and decoding logic."""

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wickline.llm.texts import (
    Texts,
    Words,
    to_binary_array,
    sizes_to_bounds,
    flatten_list_array,
)

SPACE_MARK = "▁"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Detects identity normalisation: every other normalisation rule changes this string.
_NORMALIZATION_PROBE = " Ａ  ﬁ\t"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and the metadata needed to encode and decode text.

    `pieces` has one row per piece that can match text, with U+2581 replaced by a space. Each row
    holds the piece's id, score and BPE merge rule. The piece is merged from a left part and a right
    part of `right_size` characters, provided the piece ending at the merge boundary has a `place`
    in [`after_from`, `after_to`). See `_build_merge_rules`.
    """

    definition: bytes
    pieces: pa.Table
    is_bpe: bool
    keeps_text: bool
    unknown_id: int
    first_byte_id: int | None
    surfaces: pa.Array
    joinable: np.ndarray

    @classmethod
    def of(cls, definition: bytes) -> "PieceModel":
        processor = SentencePieceProcessor(model_proto=definition)
        surfaces, ids, scores, byte_ids = [], {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
        joinable = np.zeros((256, 256), bool)
        for piece_bytes in map(str.encode, ids):
            joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        joinable[:, list(_CONTINUATION_BYTES)] = True
        int_fields = {"id": list(ids.values()), **_build_merge_rules(scores)}
        columns = {
            name: pa.array(values, pa.int32()) for name, values in int_fields.items()
        }
        return cls(
            definition,
            pa.table({"piece": list(ids), "score": list(scores.values()), **columns}),
            # A BPE model's scores are negated merge ranks; a unigram model's are log-probabilities.
            is_bpe=all(score.is_integer() for score in scores.values()),
            keeps_text=processor.normalize(_NORMALIZATION_PROBE).replace(
                SPACE_MARK, " "
            )
            == " " + _NORMALIZATION_PROBE,
            unknown_id=processor.unk_id(),
            first_byte_id=min(byte_ids, default=None),
            surfaces=pa.array(surfaces, pa.large_binary()),
            joinable=joinable.ravel(),
        )

    def words(self, column: pa.Array) -> Words:
        """Normalise texts and split them between bytes that are never adjacent in any piece."""
        texts = self._normalised(column)
        byte_pairs = np.ndarray(max(len(texts.raw) - 1, 0), ">u2", texts.raw, strides=1)
        return texts.cut(texts.cuts(~self.joinable.take(byte_pairs)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, bounds = flatten_list_array(id_lists)
        is_valid = (ids >= 0) & (ids < len(self.surfaces))
        ids = np.where(is_valid, ids, self.unknown_id).astype(np.int32, copy=False)
        piece_texts = Texts.of(self.surfaces.take(ids))
        texts = to_binary_array(piece_texts.raw, piece_texts.bounds[bounds]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _normalised(self, column: pa.Array) -> Texts:
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        if self.keeps_text:
            texts = [text and b" " + text for text in texts]
        else:
            texts = map(
                SentencePieceProcessor(model_proto=self.definition).normalize, texts
            )
        texts = [text.replace(SPACE_MARK.encode(), b" ") for text in texts]
        return Texts(b"".join(texts), sizes_to_bounds([*map(len, texts)]))


def _build_merge_rules(scores: dict[str, float]) -> dict[str, list[int]]:
    """Encode the BPE merge order as a range check on the piece before a merge boundary.

    A piece is always merged from the same two parts. Build a forest in which each piece's parent is
    its right part, so its ancestors are the earlier pieces that ended at the same position. Left
    and right merge only if left has not been consumed by an earlier merge, that is, if the piece
    that would otherwise end at the boundary is left itself or is in the subtree of a child of left
    that merges later. A preorder traversal that visits the latest merges first gives those pieces a
    contiguous range of `place` values.
    """
    boundaries = {piece: _last_merge_boundary(piece, scores) for piece in scores}
    children = defaultdict(list)
    for piece in sorted(scores, key=scores.get):
        children[piece[boundaries[piece] :] if boundaries[piece] else None].append(
            piece
        )
    preorder, subtree_ends = {}, {}

    def visit(piece: str) -> None:
        preorder[piece] = len(preorder)
        for child in children[piece]:
            visit(child)
        subtree_ends[piece] = len(preorder)

    for root in children[None]:
        visit(root)

    def get_predecessor_range(piece: str) -> tuple[int, int]:
        left = piece[: boundaries[piece]]
        if not left:
            return 0, 0
        # When scores tie, the leftmost merge is applied first.
        n_later = bisect_left(children[left], scores[piece], key=scores.get)
        return preorder[left], (
            subtree_ends[children[left][n_later - 1]] if n_later else preorder[left] + 1
        )

    ranges = [get_predecessor_range(piece) for piece in scores]
    return {
        "right_size": [len(piece) - boundary for piece, boundary in boundaries.items()],
        "place": [preorder[piece] for piece in scores],
        "after_from": [start for start, _ in ranges],
        "after_to": [stop for _, stop in ranges],
    }


def _last_merge_boundary(piece: str, scores: dict[str, float]) -> int:
    """Return the split offset of the final merge that produces `piece`, or 0 if there is none."""
    parts = list(piece)
    while len(parts) > 2:
        merges = [
            (scores[a + b], -i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]
        if not merges:
            return 0
        best_idx = -max(merges)[1]
        parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
    return len(parts[0]) if len(parts) == 2 else 0
