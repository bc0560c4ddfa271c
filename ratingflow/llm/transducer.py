"""Streaming byte-level BPE encoder and decoder, with memory usage independent of text and word length."""

import codecs
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.llm.batches import (
    to_binary_array,
    concat_bytes,
    lengths_to_offsets,
    segment_ids,
    run_starts,
)
from ratingflow.llm.pretokens import (
    LOOKAHEAD_BYTES,
    LOOKBEHIND_BYTES,
    pretoken_start_mask,
)
from ratingflow.llm.vocabulary import END_OF_TEXT, NO_MERGE, Vocabulary

# Pretokens up to this length use the vectorized merge; longer ones are merged individually, a window at a time.
_SHORT_PIECE_BYTES = 256
_WINDOW_BYTES = 2**14


class Encoder:
    """Incrementally encodes UTF-8 bytes to token ids, buffering only bytes whose tokens could still change.

    ``END_OF_TEXT`` may be used to separate texts. It is encoded as the vocabulary's ``end_id``.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        # Later bytes may complete a special token, shift a pretoken boundary, and so trigger a chain of merges.
        self.lookahead = (
            max(map(len, vocabulary.markers), default=0)
            + LOOKAHEAD_BYTES
            + vocabulary.lookahead
        )
        self.held = b""
        self._behind = b""
        self._rank_of: dict[int, int] = {}

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the ids it finalizes. The chunk may end anywhere, even mid-character."""
        text = self.held + chunk
        for special, marker in self.vocabulary.markers.items():
            text = text.replace(special, marker)
        starts = pretoken_start_mask(self._behind + text, self.vocabulary.classes)[
            len(self._behind) :
        ]
        starts[:1] = True
        pretokens = to_binary_array(
            np.frombuffer(text, np.uint8), np.append(np.flatnonzero(starts), len(text))
        )
        stable_bytes = max(text.rfind(END_OF_TEXT) + 1, len(text) - self.lookahead)
        ids, consumed = self._ending_by(
            self._encode(pretokens), len(text), stable_bytes
        )
        self._behind = (
            self._behind + text[max(0, consumed - LOOKBEHIND_BYTES) : consumed]
        )[-LOOKBEHIND_BYTES:]
        self.held = text[consumed:]
        return ids

    def finish(self) -> np.ndarray:
        """Flush the remaining ids, leaving the encoder ready for the next text."""
        return self.feed(END_OF_TEXT)[:-1]

    def _ending_by(
        self, ids: np.ndarray, n_bytes: int, limit: int
    ) -> tuple[np.ndarray, int]:
        """Given ids spanning ``n_bytes``, return those fully within the first ``limit`` bytes and their byte count."""
        n_ids = len(ids)
        while n_bytes > limit:
            n_ids -= 1
            n_bytes -= int(self.vocabulary.widths[ids[n_ids]])
        return ids[:n_ids], n_bytes

    def _encode(self, pretokens: pa.Array) -> np.ndarray:
        """Return the concatenated ids of all pretokens, encoding each distinct pretoken only once."""
        dict_array = pretokens.dictionary_encode()
        is_long = pc.greater(
            pc.binary_length(dict_array.dictionary), _SHORT_PIECE_BYTES
        )
        encoded = _apply_merges_vectorized(
            pc.if_else(is_long, b"", dict_array.dictionary), self.vocabulary
        )
        if long_ids := [
            self._merge_long(pretoken).tobytes()
            for pretoken in dict_array.dictionary.filter(is_long).to_pylist()
        ]:
            encoded = pc.replace_with_mask(encoded, is_long, pa.array(long_ids))
        return concat_bytes(encoded.take(dict_array.indices))[0].view(np.uint32)

    def _merge_long(self, pretoken: bytes) -> np.ndarray:
        step = max(_WINDOW_BYTES, int(self.vocabulary.widths.max()))
        id_chunks = []
        offset = 0
        window = step + self.vocabulary.lookahead
        while len(pretoken) - offset > window:
            ids, consumed = self._ending_by(
                self._merge_one(pretoken[offset : offset + window]), window, step
            )
            id_chunks.append(ids)
            offset += consumed
        return np.concatenate([*id_chunks, self._merge_one(pretoken[offset:])])

    def _merge_one(self, pretoken: bytes) -> np.ndarray:
        """Apply BPE merges to a linked list of tokens, using a heap of pairs ordered by rank, then position."""
        vocabulary = self.vocabulary
        base = len(self.vocabulary.widths)
        self._rank_of = self._rank_of or {
            pair: rank for rank, pair in enumerate(vocabulary.pairs.tolist())
        }
        # The sentinels at both ends never merge. Their id also serves as a tombstone for removed tokens.
        ids = vocabulary.byte_ids[
            np.frombuffer(END_OF_TEXT + pretoken + END_OF_TEXT, np.uint8)
        ].tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] * base + ids[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := get_rank(pos)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if rank == get_rank(pos):
                ids[pos], ids[next_pos[pos]] = int(vocabulary.merged[rank]), ids[0]
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heappush(heap, (rank, neighbour))
        return np.array([token_id for token_id in ids if token_id != ids[0]], np.uint32)


class Decoder:
    """Incrementally decodes token ids to text, buffering at most three bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = vocabulary.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Consume ids and return the characters they complete."""
        token_bytes = self._spellings.take(ids[ids < len(self._spellings)])
        return self._characters.decode(concat_bytes(token_bytes)[0].tobytes())

    def finish(self) -> str:
        """Flush any incomplete trailing character, leaving the decoder ready for the next text."""
        return self._characters.decode(b"", final=True)


def _apply_merges_vectorized(pretokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return packed ids per pretoken. Each iteration applies the lowest-rank merge of every unfinished pretoken."""
    data, offsets = concat_bytes(pretokens)
    pretoken_idx, pos = segment_ids(np.diff(offsets)).astype(np.int32), np.arange(
        len(data), dtype=np.int32
    )
    # Each token is stored at the position of its first byte.
    ids = vocabulary.byte_ids[data]
    is_token_start = np.ones(len(data), bool)

    def get_ranks(left: np.ndarray) -> np.ndarray:
        right = np.minimum(left + 1, len(pretoken_idx) - 1)
        pair_ranks = vocabulary.ranks(ids[pos[left]], ids[pos[right]])
        pair_ranks[(pretoken_idx[left] != pretoken_idx[right]) | (left == right)] = (
            NO_MERGE
        )
        return pair_ranks

    rank = get_ranks(np.arange(len(data)))
    while len(pretoken_idx):
        starts = run_starts(pretoken_idx)
        min_rank = np.repeat(
            np.minimum.reduceat(rank, starts), np.diff(starts, append=len(pretoken_idx))
        )
        is_active = min_rank != NO_MERGE
        merge_mask = is_active & (rank == min_rank)
        # In a run such as "aaaa" the matches overlap, so only every other match is merged.
        overlapping = np.flatnonzero(merge_mask[1:] & merge_mask[:-1]) + 1
        runs = run_starts(overlapping - np.arange(len(overlapping)))
        run_start = np.repeat(overlapping[runs], np.diff(runs, append=len(overlapping)))
        merge_mask[overlapping[(overlapping - run_start) % 2 == 0]] = False

        left = np.flatnonzero(merge_mask)
        ids[pos[left]] = vocabulary.merged[rank[left]]
        is_token_start[pos[left + 1]] = is_active[left + 1] = False
        active = np.flatnonzero(is_active)
        pretoken_idx, pos, rank, changed = (
            pretoken_idx[active],
            pos[active],
            rank[active],
            merge_mask[active],
        )
        changed[:-1] |= changed[1:]
        stale = np.flatnonzero(changed)
        rank[stale] = get_ranks(stale)
    return to_binary_array(
        ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]
    )
