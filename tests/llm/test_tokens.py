import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tieout.llm.encoding import LATIN_LETTERS, Encoder, WordEncoder
from tieout.llm.queries import TOKENIZER_FILE, token_digests
from tieout.llm.seekable import ShardReader, ShardWriter
from tieout.llm.tokens import Vocabulary, read_token_shards, write_token_shards

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_BPE_VOCAB = Vocabulary(str(TOKENIZER_DIR / TOKENIZER_FILE), 1, by_word=True)
BYTE_BPE_VOCAB = Vocabulary(str(TOKENIZER_DIR / "byte_bpe_50k.json"), 50256)


def encode_reference(
    texts: list[str | None], vocabulary: Vocabulary = WORD_BPE_VOCAB
) -> list[list[int]]:
    encodings = Tokenizer.from_file(vocabulary.path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@pytest.mark.parametrize("vocabulary", [WORD_BPE_VOCAB, BYTE_BPE_VOCAB])
def test_round_trip_over_many_shards(spark, tmp_path, vocabulary):
    dest = str(tmp_path / "a folder")
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 37 % 200 - 50, generate_text(n, n)) for n in range(200)),
    ]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        manifest_df = write_token_shards(
            documents(spark, rows), dest, vocabulary, shard_tokens=3000
        )
    assert manifest_df.count() > 12
    actual = read_token_shards(spark, dest).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.token_ids) for row in actual[:-1]),
    ]
    expected = [
        (doc_id, *ids)
        for doc_id, ids in zip(doc_ids, encode_reference(texts, vocabulary))
    ]
    assert support.to_multiset(
        (row.doc_id, *row.token_ids) for row in actual
    ) == support.to_multiset(expected)


def test_reads_only_requested_frames_and_detects_corruption(spark, dest):
    [shard] = write_token_shards(
        documents(spark, [(n, generate_text(n)) for n in range(10)]),
        dest,
        WORD_BPE_VOCAB,
    ).collect()
    shard_path = Path(dest, shard.file)
    content = bytearray(shard_path.read_bytes())
    # Corrupt the first document's frame and simulate an orphan file left by a failed task attempt.
    content[100] ^= 1
    shard_path.write_bytes(content)
    Path(dest, "0000000-00000-stray.zst").write_bytes(content[:500])
    requested_rows = (
        read_token_shards(spark, dest, [7, 3, 99]).orderBy("doc_id").collect()
    )
    assert [row.token_ids for row in requested_rows] == encode_reference(
        [generate_text(3), generate_text(7)]
    )
    with pytest.raises(PythonException, match="checksum|damaged"):
        read_token_shards(spark, dest, [0]).collect()
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), dest, WORD_BPE_VOCAB)


def test_shard_is_valid_zstandard_with_seek_table():
    buffer = io.BytesIO()
    frames = [np.array(ids, "<u4").tobytes() for ids in ([70_000, 1], [1], [5] * 1000)]
    writer = ShardWriter(buffer, 4)
    for doc_id, frame in zip([-1, 0, None], frames):
        writer.add(doc_id, frame)
    writer.finish()
    stream = zstandard.ZstdDecompressor().stream_reader(
        buffer.getvalue(), read_across_frames=True
    )
    assert stream.read() == b"".join(frames)
    reader = ShardReader(buffer)
    assert (reader.doc_ids, reader.starts[:3].tolist()) == ([-1, 0, None], [0, 2, 3])
    assert reader.token_ids(0).tolist() == [70_000, 1]
    for truncated in (buffer.getvalue()[:-1], b""):
        with pytest.raises(ValueError):
            ShardReader(io.BytesIO(truncated))


@pytest.fixture(scope="module")
def encoders():
    return [
        encoder_cls(Path(WORD_BPE_VOCAB.path).read_text())
        for encoder_cls in (WordEncoder, Encoder)
    ]


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1c\xa0\u0301\u030cΣİ.,'<!", "'s", "<|endoftext|>"]
)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=4)
        | st.text(LATIN_LETTERS, max_size=8)
        | EDGE_CASE_FRAGMENTS
        | st.just(" ")
    )
)
def test_word_encoder_matches_full_text_encoder(encoders, fragments):
    word_tokens, full_text_tokens = (
        list(encoder.encode(pa.array(["".join(fragments), *fragments])))
        for encoder in encoders
    )
    assert word_tokens == full_text_tokens


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        WordEncoder(Path(BYTE_BPE_VOCAB.path).read_text())


def test_empty_table(spark, dest):
    assert write_token_shards(documents(spark, []), dest, WORD_BPE_VOCAB).count() == 0
    assert read_token_shards(spark, dest).count() == 0


def test_supplied_documents_match_reference_tokenizer(spark, medium_source, supplied):
    doc_ids, texts = zip(*sorted(supplied("documents", "doc_id", "text")))
    token_ids = encode_reference(texts)
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert support.to_multiset(
        token_digests(spark, medium_source)
    ) == support.to_multiset(expected)
