"""Test the wavelet matrix against NumPy arrays, and token shards against the reference tokenizer."""

import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_sample_dir
from tillhouse.llm import encoding
from tillhouse.llm.encoding import Encoder
from tillhouse.llm.jobs import TOKENIZER_FILE, token_files
from tillhouse.llm.token_shards import TokenShards, write_token_shards
from tillhouse.llm.wavelet import WaveletMatrix, pack_planes


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize(
    "length, bound",
    [(0, 1), (1, 1), (511, 2), (512, 256), (70_000, 50_257), (900, 1 << 20)],
)
def test_wavelet_matrix_queries_match_numpy(length, bound):
    values = (np.random.default_rng(length).zipf(1.3, length) * 7919 % bound).astype(
        np.uint32
    )
    matrix = WaveletMatrix(pack_planes(values), length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, bound - 1, bound, 1 << 40, *values[:20].tolist()}:
        positions = np.flatnonzero(values.astype(np.int64) == value)
        assert matrix.locate(value).tolist() == positions.tolist()
        assert matrix.count(value) == len(positions)
        assert matrix.count(value, 100, 600) == np.count_nonzero(
            (positions >= 100) & (positions < 600)
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        chr(0x180E),
        chr(0x200B),
        chr(0xFEFF),
    ]
    fragments = [
        *spaces,
        *[" ", "\n"] * 10,
        "'s",
        "'",
        "ll",
        "the",
        "12",
        *"é×字क😀!._\0",
        "<|endoftext|>",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=0
    )
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 30_000)
    for batch in (
        [""],
        *(texts[start : start + 300] for start in range(0, len(texts), 300)),
    ):
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch])
        ] == reference_encode(batch, name)


def test_encoder_batches_cache_misses_and_skips_tokenizer_on_cache_hits(monkeypatch):
    tokenized_chunks, original_ask = [], Encoder._ask
    monkeypatch.setattr(
        Encoder,
        "_ask",
        lambda encoder, chunks: tokenized_chunks.extend(chunks)
        or original_ask(encoder, chunks),
    )
    text = "".join(f" word{i}" for i in range(640))
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"), end_id=0)
    for _ in range(2):
        assert [
            ids.tolist() for ids in encoder.encode([text.encode()])
        ] == reference_encode([text])
    assert len(tokenized_chunks) == 10


def test_cache_slot_collisions_preserve_token_ids():
    texts = [f" international{infix}understanding" for infix in ("cat", "dog", "eel")]
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"), end_id=0)
    for batch in (texts[:1], texts[1:], texts):
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch])
        ] == reference_encode(batch)


def test_shards_support_range_count_and_occurrence_queries(spark, tmp_path):
    texts = [generate_text(i, 30) for i in range(40)]
    docs_df = documents(spark, texts).repartition(3)
    write_token_shards(
        docs_df, str(tmp_path / "out"), get_tokenizer_path(), shard_tokens=500
    )
    files = list(tmp_path.glob("out/*.parquet"))
    assert len(files) > 5 and all(
        pq.read_metadata(file).num_rows == 1 for file in files
    )

    shards = TokenShards(spark, str(tmp_path / "out"))
    tokens = reference_encode(texts)
    stream = [token for doc_tokens in tokens for token in doc_tokens]
    target_token = reference_encode([" the"])[0][0]
    assert_same_rows(shards.stretch(450, 1700), list(enumerate(stream))[450:1700])
    assert_same_rows(
        shards.counts([0, target_token, 99_999]),
        [(token, stream.count(token)) for token in (0, target_token, 99_999)],
    )
    positions = [
        (doc_id, offset)
        for doc_id, doc_tokens in enumerate(tokens)
        for offset, token in enumerate(doc_tokens)
        if token == target_token
    ]
    assert_same_rows(shards.occurrences(target_token), positions)


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA),
        "id shard text_hash planes",
    )
    shards = write_token_shards(
        docs_df, str(tmp_path / "out"), get_tokenizer_path(), shard_tokens=100
    )
    rows = shards.with_starts(shards.documents()).orderBy("start").collect()
    assert [row.id for row in rows] == [row[0] for row in make_edge_case_documents()]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()
    actual_tokens = [np.frombuffer(row.tokens, "<u4").tolist() for row in rows]
    assert sorted(actual_tokens) == sorted(
        reference_encode(row[1] for row in make_edge_case_documents())
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path / "out"), get_tokenizer_path()
    )
    assert (
        shards.with_starts(shards.documents()).collect()
        == shards.stretch(0, 10).collect()
        == []
    )


def test_token_files_job_matches_reference_tokenizer_on_sample_data(spark):
    ids, texts = zip(*sorted(read_sample_rows("documents", ["doc_id", "text"])))
    tokens = reference_encode(texts)
    starts = np.cumsum([0, *map(len, tokens)]).tolist()
    expected = zip(
        ids,
        starts,
        map(len, tokens),
        (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in tokens),
    )
    assert_same_rows(token_files(spark, get_sample_dir("sf0.01")), expected)
