"""Test text encoding, the shard format and token file round trips."""

import io
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridlake.llm.encoding import TextEncoder
from gridlake.llm.queries import read_table, token_file_report
from gridlake.llm.shards import CorruptShardError, ShardReader, write_shard
from gridlake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import DOCUMENT, EDGE_CASE_ROWS, documents
from tests.rows import frame, tuples

TEXT_FRAGMENTS = [
    *"aZ1 \n\t\r.,'-$é×я語😀\x1c\x85\xa0\u2028\u3000",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
DOCUMENTS = [(None, [0]), (-5, [70_000, 2, 0]), (7, [3] * 500), (7, [])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(tokenizer_file, name):
    tokenizer_json = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=1_000, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in actual] == expected

    assert_encodings_match()


@pytest.fixture
def shard() -> bytes:
    buffer = io.BytesIO()
    write_shard(
        buffer, [(doc_id, np.array(ids)) for doc_id, ids in DOCUMENTS], id_bytes=4
    )
    return buffer.getvalue()


def test_shard_conforms_to_zstd_seekable_format(shard):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(shard, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == [
        n for _, ids in DOCUMENTS for n in ids
    ]
    assert struct.unpack("<IBI", shard[-9:]) == (5, 0x80, 0x8F92EAB1)
    magic, seek_table_size, compressed_size, *size_and_checksum = struct.unpack_from(
        "<5I", shard, len(shard) - 9 - 5 * 12 - 8
    )
    assert (magic, seek_table_size) == (0x184D2A5E, 5 * 12 + 9)
    assert zstandard.decompress(shard[:compressed_size]) == bytes(4)
    assert size_and_checksum == [4, xxhash.xxh64(bytes(4)).intdigest() % 2**32]


def test_frames_support_random_access(shard):
    reader = ShardReader(io.BytesIO(shard))
    actual = [(reader.doc_ids[n], reader.token_ids(n).tolist()) for n in (3, 2, 1, 0)]
    assert actual == DOCUMENTS[::-1]
    assert reader.starts.tolist() == [0, 1, 4, 504]


def test_corruption_is_detected_and_isolated_to_its_frame(shard):
    # The file is corrupted on purpose.
    reader = ShardReader(io.BytesIO(shard.replace(struct.pack("<I", 70_000), b"oops")))
    with pytest.raises(CorruptShardError, match="Frame 1"):
        reader.token_ids(1)
    assert reader.token_ids(2).tolist() == [3] * 500
    for corrupted in (
        b"",
        shard[:-1],
        shard[1:],
        shard.replace(struct.pack("<q", -5), bytes(8)),
    ):
        with pytest.raises(CorruptShardError):
            ShardReader(io.BytesIO(corrupted))


def test_report_matches_full_text_encoding(spark, corpus_dir, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    doc_ids, texts = zip(
        *tuples(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert tuples(token_file_report(spark, corpus_dir)) == list(expected)


def test_edge_case_rows_round_trip_in_order_and_filter_by_doc_id(
    spark, tmp_path, tokenizer_file
):
    token_dir = str(tmp_path / "token files é")
    decode = Tokenizer.from_file(str(tokenizer_file)).decode
    original_conf = spark.conf.getAll
    write_token_files(
        frame(spark, DOCUMENT, EDGE_CASE_ROWS), token_dir, tokenizer_file, end_id=99_999
    )
    assert spark.conf.getAll == original_conf
    Path(token_dir, "tokens", "shard-0000000-of-a-lost-executor.zst").write_bytes(
        b"cut short"
    )

    stored_rows = tuples(
        read_token_files(spark, token_dir), "start", "doc_id", "token_ids"
    )
    actual = [(doc_id, decode(ids[:-1]), ids[-1]) for _, doc_id, ids in stored_rows]
    expected = [(doc_id, text or "", 99_999) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids = [doc_id for doc_id, *_ in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    requested_ids_df = frame(spark, "doc_id long", [(21,), (4,), (4,), (404,)])
    filtered_rows = tuples(
        read_token_files(spark, token_dir, requested_ids_df),
        "start",
        "doc_id",
        "token_ids",
    )
    assert filtered_rows == [row for row in stored_rows if row[1] in (4, 21)]


def test_write_rejects_existing_directory(spark, tmp_path, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path), tokenizer_file)


def shard_sizes(spark, token_dir: str) -> list[int]:
    return [
        size
        for (size,) in tuples(spark.read.parquet(f"{token_dir}/manifest"), "n_tokens")
    ]


def test_consecutive_long_texts_do_not_skew_shard_sizes(
    spark, tmp_path, tokenizer_file
):
    token_dir = str(tmp_path / "tokens")
    texts = ["a"] * 2_000 + [" a" * 5_000] * 80
    write_token_files(
        documents(spark, texts), token_dir, tokenizer_file, shard_bytes=100_000
    )
    sizes = shard_sizes(spark, token_dir)
    assert sum(sizes) == 2_000 * 2 + 80 * 5_001
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize("repeated", [(5, "b"), (None, None)])
def test_duplicate_rows_are_distributed_across_shards(
    spark, tmp_path, tokenizer_file, repeated
):
    token_dir = str(tmp_path / "tokens")
    rows = [repeated] * 1_001 + [(5, "c"), (6, "d")]
    docs = frame(spark, "doc_id long, text string", rows)
    write_token_files(docs, token_dir, tokenizer_file, shard_bytes=250, task_rows=100)
    assert max(sizes := shard_sizes(spark, token_dir)) < sum(sizes) / 3

    decode = Tokenizer.from_file(str(tokenizer_file)).decode
    stored_rows = tuples(
        read_token_files(spark, token_dir), "start", "doc_id", "token_ids"
    )
    assert [doc_id for _, doc_id, _ in stored_rows] == [doc_id for doc_id, _ in rows]
    assert Counter(
        (doc_id, decode(ids[:-1]) or None) for _, doc_id, ids in stored_rows
    ) == Counter(rows)
