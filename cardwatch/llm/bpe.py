"""Byte-level BPE encoding and decoding as recursive SQL, in an embedded DuckDB per partition.

Texts are pre-tokenised into words with a regex. Each word missing from the partition's cache is exploded into one row
per byte. A recursive query joins those rows to the merge table and merges each word's leftmost lowest-rank pair until
no merge applies. An ordered aggregation over token rows decodes ids back into bytes. No shuffle is needed.

A null text is encoded as an empty string, and null ids decode to empty bytes. Special tokens are treated as ordinary
text. Each row is processed independently and in full, so row order, duplicates and rows without an id are preserved.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardwatch.llm.batches import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_bounded_spans,
    text_chunks,
)
from cardwatch.llm.corpus import to_valid_utf8, text_or_empty

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenisation pattern that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These limits bound a task's memory use and run time without affecting results.
BYTES_PER_MERGE = 200_000
TOKENS_PER_DECODE = 1_000_000
TOKENS_PER_RUN = 32
REMEMBERED_WORDS = 500_000
LONGEST_WORD_IN_SQL = 256

NO_TOKEN = -1

# Each row stores the next token, which avoids a window function. A step drops the pair's left row, writes the merged
# token to its right row, and updates ``following`` in the preceding row. A merge's rank is the merged token's id.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, pos, token, following, settled) AS (
    SELECT word, pos, token, following, false FROM byte_rows
    UNION ALL
    SELECT word,
           if(pos > best_pos, pos - 1, pos),
           if(pos = best_pos + 1, best_rank, token),
           if(pos = best_pos - 1, best_rank, following),
           best_pos IS NULL
    FROM state LEFT JOIN (
        SELECT word, min((rank::BIGINT << 32) + pos) AS best,
               (best >> 32)::INTEGER AS best_rank, (best & 4294967295)::INTEGER AS best_pos
        FROM state JOIN merges USING (token, following) WHERE NOT settled GROUP BY word
    ) USING (word)
    WHERE NOT settled AND pos IS DISTINCT FROM best_pos
)
SELECT word, token FROM state WHERE settled ORDER BY word, pos
"""
# Each row holds a run of tokens, so that fewer rows are sorted. A token may end mid-character and only strings can be
# aggregated, so bytes are concatenated as hex. ``spellings`` is a single-row lookup of every token's hex string.
DECODE_SQL = """
SELECT text, unhex(string_agg(list_aggregate(list_select(digits, run), 'string_agg', ''), '' ORDER BY pos))
FROM token_rows, spellings GROUP BY text
"""
# Use one thread per task and never spill to disk. The joins are ordered by hand, with the small (build) side last.
DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "disabled_optimizers": "join_order,build_side_probe_side",
}


class Vocabulary:
    """A BPE vocabulary: ``tokens`` in rank order, and ``merges``, every token pair that forms another token."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.tokens = pa.array(tokens, pa.binary())
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "rank"],
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        lines = [
            line.rpartition(b" ") for line in file.read_bytes().splitlines() if line
        ]
        tokens = {int(rank): base64.b64decode(token) for token, _, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise each document, returning the ``keep`` columns, ``n_tokens`` and ``token_ids``."""

    def encode_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids.value_lengths().cast(pa.int64()), ids]

    texts_df = docs.select(*keep, to_valid_utf8(text_or_empty()))
    return _with_codec(
        texts_df, vocabulary, encode_batch, "n_tokens long, token_ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``. Out-of-vocabulary ids raise an error."""
    ids_df = encoded_df.select("doc_id", "token_ids")
    return _with_codec(
        ids_df, vocabulary, lambda codec, ids: [codec.decode(ids)], "decoded binary"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` (little-endian uint32) and ``decoded``."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        offsets, tokens = from_list_array(ids)
        return [
            pa.array(
                [
                    part.tobytes()
                    for part in np.split(tokens.astype("<u4"), offsets[1:-1])
                ]
            ),
            codec.decode(ids),
        ]

    texts_df = docs.select("doc_id", to_valid_utf8(text_or_empty()))
    return _with_codec(
        texts_df, vocabulary, round_trip_batch, "packed_ids binary, decoded binary"
    )


def _with_codec(
    rows: DataFrame,
    vocabulary: Vocabulary,
    batch_fn: Callable[[Codec, pa.Array], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` to the last column and replace it with the resulting columns, declared in ``output_ddl``."""
    schema = StructType([*rows.schema[:-1], *StructType.fromDDL(output_ddl)])
    iter_chunks = text_chunks if rows.columns[-1] == "text" else iter

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config=DATABASE_SETTINGS) as connection:
            codec = Codec(connection, vocabulary)
            for chunk in iter_chunks(batches):
                *passthrough_columns, input_column = chunk.columns
                yield pa.record_batch(
                    [*passthrough_columns, *batch_fn(codec, input_column)], schema.names
                )

    return rows.mapInArrow(process_partition, schema)


class Codec:
    """Per-partition BPE encoder and decoder, with a DuckDB connection and a cache of encoded words."""

    def __init__(self, connection: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = connection
        self._vocabulary = vocabulary
        self._split = partial(regex.compile(SPLIT_PATTERN).findall, concurrent=False)
        ranks = np.arange(len(vocabulary.tokens), dtype=np.int32)
        connection.from_arrow(vocabulary.merges).create("merges")
        token_table = connection.from_arrow(
            pa.table({"token": ranks, "content": vocabulary.tokens})
        )
        token_table.aggregate("list(hex(content) ORDER BY token) AS digits").create(
            "spellings"
        )
        # Seed the cache with the vocabulary, since a word that is already a token needs no merging.
        self._words = vocabulary.tokens
        self._ids = to_list_array(np.arange(len(ranks) + 1), ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids. Phrases repeat often, so they are deduplicated before the slow regex split."""
        text_offsets, content, is_boundary = _find_phrase_boundaries(texts)
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        phrases = _split_at_offsets(content, split_offsets).dictionary_encode()

        phrase_offsets, content, is_boundary = _find_phrase_boundaries(
            phrases.dictionary
        )
        passages = _split_at_offsets(
            content, phrase_offsets[~is_boundary[phrase_offsets]]
        ).to_pylist()
        words = pa.array(
            [word for passage in passages for word in self._split(passage)], pa.string()
        ).cast(pa.binary())
        word_dict = words.dictionary_encode()

        word_tokens = self._ids_of(word_dict.dictionary).take(word_dict.indices)
        phrase_tokens = _regroup_token_ids(
            word_tokens,
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
            phrase_offsets,
        )
        return _regroup_token_ids(
            phrase_tokens.take(phrases.indices), split_offsets, text_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = [b""] * len(ids)
        for start, end in iter_bounded_spans(
            ids.value_lengths().fill_null(0).to_numpy(), TOKENS_PER_DECODE
        ):
            offsets, tokens = from_list_array(ids[start:end])
            if ((tokens < 0) | (tokens >= len(self._vocabulary.tokens))).any():
                raise ValueError("Some ids are not in the vocabulary.")
            run_offsets = np.union1d(offsets, np.arange(0, len(tokens), TOKENS_PER_RUN))
            text_indices = (
                start + np.searchsorted(offsets, run_offsets[:-1], "right") - 1
            )
            rows = pa.table(
                {
                    "text": text_indices,
                    "pos": run_offsets[:-1],
                    "run": to_list_array(run_offsets, tokens + 1),
                }
            )
            for text_index, content in (
                self._database.register("token_rows", rows)
                .execute(DECODE_SQL)
                .fetchall()
            ):
                decoded[text_index] = content
        return pa.array(decoded, pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        vocab_size = len(self._vocabulary.tokens)
        if len(self._words) > vocab_size + REMEMBERED_WORDS:
            self._words, self._ids = self._words[:vocab_size], self._ids[:vocab_size]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        lengths = pc.binary_length(words).to_numpy()
        short_misses = np.flatnonzero(
            (cache_indices < 0) & (lengths <= LONGEST_WORD_IN_SQL)
        )
        long_misses = np.flatnonzero(
            (cache_indices < 0) & (lengths > LONGEST_WORD_IN_SQL)
        )
        merged = [
            self._merge(words.take(short_misses[a:b]))
            for a, b in iter_bounded_spans(lengths[short_misses], BYTES_PER_MERGE)
        ]
        if len(long_misses):
            merged.append(self._merge_long(words.take(long_misses)))

        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *merged])
        return self._ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        tokens = self._vocabulary.byte_ranks[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = NO_TOKEN
        word_indices = offsets_to_parent_indices(offsets).astype(np.int32)
        pos = np.arange(len(tokens), dtype=np.int32)
        rows = pa.table(
            {
                "word": word_indices,
                "pos": pos,
                "token": tokens,
                "following": next_tokens,
            }
        )
        merged = (
            self._database.register("byte_rows", rows)
            .execute(BPE_MERGE_SQL)
            .fetchnumpy()
        )
        return to_list_array(
            lengths_to_offsets(np.bincount(merged["word"], minlength=len(words))),
            merged["token"],
        )

    def _merge_long(self, words: pa.Array) -> pa.ListArray:
        """Merge long words in Python. The query rescans a word per merge: quadratic for blobs or separator lines."""
        left, right, ranks = (
            column.to_numpy().tolist() for column in self._vocabulary.merges.columns
        )
        merges = dict(zip(zip(left, right), ranks))
        unmerged = (
            self._vocabulary.byte_ranks[list(word)].tolist()
            for word in words.to_pylist()
        )
        return pa.array(
            [_apply_merges(tokens, merges) for tokens in unmerged], pa.list_(pa.int32())
        )


def _find_phrase_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Buffer, np.ndarray]:
    """Return the texts' offsets, their concatenated bytes and a mask of phrase boundaries.

    A boundary is where a space follows a visible ASCII character: the pattern splits there regardless of context.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    content = pa.concat_arrays([texts]).buffers()[2]
    raw_bytes = np.frombuffer(content, np.int8, offsets[-1])
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[1:-1] = (raw_bytes[1:] == ord(" ")) & (raw_bytes[:-1] > ord(" "))
    return offsets, content, is_boundary


def _split_at_offsets(content: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), content
    )


def _regroup_token_ids(
    ids: pa.ListArray, source_offsets: np.ndarray, target_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate per-span token ids into the larger spans of ``target_offsets``, a subset of ``source_offsets``."""
    token_offsets, tokens = from_list_array(ids)
    return to_list_array(
        token_offsets[np.searchsorted(source_offsets, target_offsets)], tokens
    )


def _apply_merges(
    tokens: list[int | None], merges: dict[tuple[int, int], int]
) -> list[int]:
    """Apply BPE merges using a min-heap, in the same order as ``BPE_MERGE_SQL``."""
    heap = [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]
    heapq.heapify(heap)
    tokens = [*tokens, None]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    while heap:
        rank, pos = heapq.heappop(heap)
        if merges.get((tokens[pos], tokens[next_pos[pos]])) != rank:
            continue
        tokens[pos], tokens[next_pos[pos]] = rank, None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (tokens[left], tokens[right]) in merges:
                heapq.heappush(heap, (merges[tokens[left], tokens[right]], left))
    return [token for token in tokens if token is not None]
