"""Test token files and sequence packing against direct tokenization of each full text."""

import math
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from churnloom.llm import queries, tokenizing
from churnloom.llm.packing import (
    PackingConfig,
    pack_documents,
    build_padded_sequences,
    place_by_cost,
)
from churnloom.llm.token_files import TokenShard, read_token_files, write_token_files
from churnloom.llm.tokenizing import TextEncoder, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
END = 2
SMALL_PACKING_SETTING = PackingConfig(
    capacity=64, attention_weight=0.02, pool_bytes=20_000
)


@cache
def load_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def encoder(name):
    return TextEncoder(tokenizer_path(name), END)


def reference_token_ids(name, text, end=END):
    return [*load_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode(text_encoder, texts):
    ids, bounds = text_encoder.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(sorted(set("".join(EDGE_CASE_TEXTS[1:]))))
        | st.text(" \n.,a's")
        | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_or_stale_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 20)
    monkeypatch.setattr(tokenizing, "_MISSES_BEFORE_FORGETTING", 150)
    text_encoder = TextEncoder(tokenizer_path(BYTE_LEVEL), END)
    for seed in (1, 2, 1, 3, 1):
        assert encode(text_encoder, [generate_prose(60, seed)]) == [
            reference_token_ids(BYTE_LEVEL, generate_prose(60, seed))
        ]


def test_32_bit_ids_and_cross_word_tokens_round_trip(spark, folder, tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 70_000}
    Tokenizer(models.BPE(vocabulary, [("a", " ")])).save(str(tmp_path / "tiny.json"))
    write_token_files(
        make_documents_df(spark, [(1, "a a")]),
        folder,
        TextEncoder(str(tmp_path / "tiny.json"), END),
    )
    assert read_token_files(folder).collect() == [
        (1, 0, 3, serialize_token_ids([70_000, 0, END]))
    ]


def test_token_files_store_flat_ids_ordered_by_doc_id(spark, folder, as_if_large):
    manifest = sorted(
        write_token_files(
            make_edge_case_documents(spark), folder, encoder(BYTE_LEVEL)
        ).collect()
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    Path(folder.path, "shards", "part-0000000-unfinished.ids").write_bytes(b"\1\2\3")

    rows = read_token_files(folder).orderBy("start").collect()
    expected = [
        (doc_id, serialize_token_ids(reference_token_ids(BYTE_LEVEL, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        -3,
        *range(len(EDGE_CASE_TEXTS)),
        50,
        50,
        50,
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()

    stems = [f"{folder.path}/shards/{entry.name}" for entry in manifest]
    flat_ids = np.concatenate([np.memmap(f"{stem}.ids", "<u2", "r") for stem in stems])
    assert len(stems) > 1 and serialize_token_ids(flat_ids) == b"".join(
        row.ids for row in rows
    )
    for entry, stem in zip(manifest, stems):
        first_row = rows[entry.document_base]
        with TokenShard(stem, entry.id_bytes) as shard:
            assert (entry.token_base, serialize_token_ids(shard.ids(0, 1))) == (
                first_row.start,
                first_row.ids,
            )
    with pytest.raises(FileExistsError):
        write_token_files(make_edge_case_documents(spark), folder, encoder(BYTE_LEVEL))


def test_empty_input_produces_no_files_or_segments(spark, folder):
    empty_df = make_documents_df(spark, [])
    assert write_token_files(empty_df, folder, encoder(BYTE_LEVEL)).collect() == []
    assert (
        read_token_files(folder).collect()
        == pack_documents(empty_df, encoder(WORD_LEVEL)).collect()
        == []
    )


@given(st.lists(st.integers(1, 200), max_size=60))
def test_each_segment_is_assigned_to_lowest_cost_sequence_with_capacity(lengths):
    placements = place_by_cost(lengths, SMALL_PACKING_SETTING)
    n_sequences = math.ceil(sum(lengths) / SMALL_PACKING_SETTING.capacity)
    free_space = [SMALL_PACKING_SETTING.capacity] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    for document, start, length, sequence, offset in placements:
        assert (
            remaining[document] == max(remaining)
            and start == lengths[document] - remaining[document]
        )
        candidate_costs = [
            cost
            for cost, space in zip(costs, free_space)
            if space >= remaining[document]
        ]
        assert (
            length == min(remaining[document], max(free_space))
            and offset == SMALL_PACKING_SETTING.capacity - free_space[sequence]
        )
        assert length <= free_space[sequence] and costs[sequence] == min(
            candidate_costs, default=costs[sequence]
        )
        free_space[sequence] -= length
        costs[sequence] += SMALL_PACKING_SETTING.cost(length)
        remaining[document] -= length
    assert not any(remaining)


def assert_contiguous_packing(segments, capacity):
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packing_edge_cases_is_lossless_and_order_independent(spark):
    packed_df = pack_documents(
        make_edge_case_documents(spark), encoder(WORD_LEVEL), SMALL_PACKING_SETTING
    )
    segments = packed_df.collect()
    assert_contiguous_packing(segments, SMALL_PACKING_SETTING.capacity)
    actual = [
        (segment.doc_id, segment.doc_tokens, segment.start + position, token)
        for segment in segments
        for position, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    ]
    tokenized_docs = [
        (doc_id, reference_token_ids(WORD_LEVEL, text))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(ids), *pair)
        for doc_id, ids in tokenized_docs
        for pair in enumerate(ids)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    reordered_df = make_documents_df(spark, make_edge_case_rows()[::-1]).repartition(3)
    assert_same_rows(
        pack_documents(
            reordered_df, encoder(WORD_LEVEL), SMALL_PACKING_SETTING
        ).collect(),
        segments,
    )

    ids_by_sequence = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        ids_by_sequence[segment.sequence_id] += segment.ids
    padded = {
        sequence_id: (ids + serialize_token_ids([9] * 64))[: 4 * 64]
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert (
        dict(
            build_padded_sequences(packed_df, 9, SMALL_PACKING_SETTING)
            .select("sequence_id", "ids")
            .collect()
        )
        == padded
    )


def test_pool_skewed_by_duplicate_rows_is_packed_in_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    text = generate_prose(30, "hot")
    segments = pack_documents(
        make_documents_df(spark, [(1, text)] * 900),
        encoder(WORD_LEVEL),
        SMALL_PACKING_SETTING,
    ).collect()
    assert assert_contiguous_packing(segments, SMALL_PACKING_SETTING.capacity) > 0.99
    assert sum(segment.length for segment in segments) == 900 * len(
        reference_token_ids(WORD_LEVEL, text)
    )


def test_query_checksums_match_reference_tokenizer(spark, samples):
    location = samples / "sf0.01"
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(location / "documents.parquet").to_pylist()
    }
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = reference_token_ids(BYTE_LEVEL, texts[doc_id], end=0)
        expected.append((doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids))))
        start += len(ids)
    assert sorted(queries.token_files(spark, str(location)).collect()) == expected

    segments = sorted(queries.packing(spark, str(location)).collect())
    doc_offsets = defaultdict(int)
    ids_by_doc = {
        doc_id: reference_token_ids(WORD_LEVEL, text) for doc_id, text in texts.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            serialize_token_ids(ids_by_doc[doc_id][start : start + length])
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert assert_contiguous_packing(segments, 4096) > 0.99
