"""Tests for flat and plane-compressed token files, using round trips and hand-built files."""

import random
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coplay.llm.flat_tokens import count_tokens, write_flat_tokens
from coplay.llm.plane_files import PlaneLayout, read_token_planes, write_token_planes
from coplay.llm.queries import WORD_TOKENIZER, token_plane_round_trip
from coplay.llm.token_ids import TextEncoder, TokenStream
from coplay.llm.vocabularies import resolve_vocabulary_path
from coplay.sources.schemas import InputError
from tests.compare import assert_same_rows
from tests.llm.tables import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    table,
    with_colliding_columns,
)

ID_LISTS_SCHEMA = "doc_id bigint, ids array<int>"


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("by_word", [False, True])
def test_encoding_by_word_matches_full_text_encoding(spark, by_word, plain_specials):
    path = resolve_vocabulary_path(WORD_TOKENIZER)
    encoder = TextEncoder.from_file(
        spark, path, by_word=by_word, plain_specials=plain_specials
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [generate_text(50, 1), *EDGE_CASE_TEXTS[1:]],
        ["", " "],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer(spark):
    encoder = TextEncoder.from_file(
        spark, resolve_vocabulary_path("byte_bpe_50k.json"), by_word=True
    )
    with pytest.raises(ValueError, match="across white space"):
        encoder.encode(pa.array(["two words"]))


def test_pack_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="do not fit"):
        TokenStream(end_id=1).pack(pa.array([[65_536]]))


@pytest.mark.parametrize(
    ("planes", "id_bytes", "block"), [("bytes", 2, 16), ("bits", 4, 13)]
)
def test_plane_round_trip_preserves_order(
    spark, many_slices, tmp_path, planes, id_bytes, block
):
    rng = random.Random(block)
    folder = str(tmp_path / "token planes")
    sizes = [
        0,
        block - 1,
        block - 1,
        block,
        900,
        *(rng.randrange(40) for _ in range(60)),
    ]
    rows = [
        (n, rng.choices(range(2 ** (8 * id_bytes - 1)), k=k))
        for n, k in enumerate(sizes)
    ]
    rows = [(None, [7]), (-3, None), (-2, [5]), (-2, [5]), *rows]
    docs = with_colliding_columns(
        table(spark, rng.sample(rows, len(rows)), ID_LISTS_SCHEMA)
    )
    write_token_planes(
        docs, folder, TokenStream(1, id_bytes), PlaneLayout(block, planes)
    )
    # Simulate a partial shard left by a lost executor.
    Path(folder, "shard-000000-abandoned.planes").write_bytes(b"half a chunk")

    ids = [[*(tokens or []), 1] for _, tokens in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), tokens)
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    assert_same_rows(read_token_planes(spark, folder), expected)
    assert len(list(Path(folder).glob("*.planes"))) > 3


def test_plane_files_detect_corruption_and_reject_overwrite(spark, output):
    docs = table(spark, [(1, list(range(500)))], ID_LISTS_SCHEMA)
    with pytest.raises(InputError, match="no finished token files"):
        read_token_planes(spark, output)
    write_token_planes(docs, output, TokenStream(1))
    with pytest.raises(FileExistsError):
        write_token_planes(docs, output, TokenStream(1))
    [shard] = Path(output).glob("*.planes")
    content = bytearray(shard.read_bytes())
    # Flip one bit to corrupt the shard.
    content[60] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="ZstdError"):
        read_token_planes(spark, output).collect()


def test_empty_input_produces_empty_output(spark, output):
    empty_df = table(spark, [], ID_LISTS_SCHEMA)
    write_token_planes(empty_df, f"{output}/planes", TokenStream(1))
    assert read_token_planes(spark, f"{output}/planes").collect() == []
    assert write_flat_tokens(empty_df, f"{output}/flat", TokenStream(1)).collect() == []
    assert count_tokens(spark, f"{output}/flat", 1).collect() == []


def test_round_trip_query_returns_all_documents(spark, small):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in sorted(read_table_rows(small, "documents", "doc_id", "text")):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_same_rows(token_plane_round_trip(spark, small), expected)


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 2**22)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, many_slices, tmp_path, id_bytes, block_tokens
):
    rng = random.Random(3)
    end_id = 0x0101
    expected = []
    # File name -> (sizes of terminated documents, size of the unterminated tail).
    layouts = {
        "mixed file": ([0, 0, 6, 7, 100, *(rng.randrange(12) for _ in range(30))], 0),
        "cut-off": ([3], 20),
        "no-separator": ([], 15),
        "empty": ([], 0),
    }
    for name, (sizes, tail_size) in layouts.items():
        ids = []
        for ordinal, size in enumerate(
            [*sizes, tail_size][: len(sizes) + bool(tail_size)]
        ):
            terminated = ordinal < len(sizes)
            expected.append((name, ordinal, len(ids), size, terminated))
            # Adjacent ids can contain the separator's bytes at an unaligned offset.
            ids += rng.choices([0x0100, 0x0001], k=size) + [end_id] * terminated
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    counts = count_tokens(
        spark, str(tmp_path), end_id, id_bytes, block_tokens
    ).collect()
    assert_same_rows([(Path(row.file).name, *row[1:]) for row in counts], expected)


def test_count_tokens_rejects_file_truncated_mid_id(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(InputError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), 1)


def test_token_counts_join_back_to_doc_ids(spark, tmp_path):
    path = resolve_vocabulary_path(WORD_TOKENIZER)
    rows = make_edge_case_docs()
    folder = str(tmp_path / "flat tokens")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens, end_id = True, tokenizer.token_to_id(
        "<|endoftext|>"
    )
    encoder = TextEncoder.from_file(spark, path, by_word=True, plain_specials=True)
    docs = with_colliding_columns(table(spark, rows))
    doc_index = write_flat_tokens(docs, folder, TokenStream(end_id, encoder=encoder))
    counts = count_tokens(spark, folder, end_id, block_tokens=5000).join(
        doc_index, ["file", "ordinal"]
    )
    expected = [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(counts.select("doc_id", "n_tokens"), expected)


def test_failed_write_exposes_no_partial_output(spark, output):
    docs = table(spark, [(1, [5, 6]), (2, [5, 1, 6])], ID_LISTS_SCHEMA)
    with pytest.raises(Exception, match="holds the end id"):
        write_flat_tokens(docs, output, TokenStream(1))
    assert count_tokens(spark, output, 1).collect() == []
