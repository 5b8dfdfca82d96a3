"""Tests that per-word encoding matches full-text reference tokenization and that token files round-trip."""

import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from candlewick.llm import queries
from candlewick.llm.token_files import read_token_files, write_token_files
from candlewick.llm.tokens import Encoder, get_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_id,
    checksum,
    make_documents_df,
    reference_token_ids,
)


def assert_matches_reference_tokenizer(spark, path):
    rng = random.Random(0)
    reference = Tokenizer.from_file(path)
    encoder = Encoder(spark, path, 2)
    fragments = [
        *"   \n\n\t\r.,'!1Σςİé文🙂  ́\x85\x1f\x00",
        "the",
        "The",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    fragments += [*"ÉßÿÀ×;:?)*&%$#", " wordCase"]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1_500)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            [*encoding.ids, 2]
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("name", [queries.FILE_VOCABULARY, queries.PACKING_VOCABULARY])
def test_word_splitting_preserves_token_ids(spark, name):
    assert_matches_reference_tokenizer(spark, get_tokenizer_path(name))


def test_falls_back_to_full_text_when_word_splitting_is_unsupported(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(get_tokenizer_path(queries.FILE_VOCABULARY)).to_str()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(spark, str(tmp_path / "prefixed.json"))


def stored(texts, end_id=2):
    """Return the expected start offset and token IDs of each document in the token files."""
    ids = reference_token_ids(
        dict(sorted(texts.items())), queries.FILE_VOCABULARY, end_id
    )
    return dict(
        zip(
            ids,
            zip(itertools.accumulate(map(len, ids.values()), initial=0), ids.values()),
        )
    )


def read_document_tokens(spark, token_dir, doc_ids=None):
    rows = collect_by_id(read_token_files(spark, str(token_dir), doc_ids))
    return {
        doc_id: (start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, (start, ids) in rows.items()
    }


def write(docs_df, token_dir, end_id=2):
    write_token_files(
        docs_df,
        str(token_dir),
        Encoder(
            docs_df.sparkSession, get_tokenizer_path(queries.FILE_VOCABULARY), end_id
        ),
    )


def test_query_matches_reference_offsets_lengths_and_checksums(spark, sample_dir):
    documents = stored(corpora.read_sample_texts(sample_dir))
    expected = {
        doc_id: (start, len(ids), checksum(ids))
        for doc_id, (start, ids) in documents.items()
    }
    result_df = queries.token_files(spark, sample_dir)
    assert collect_by_id(result_df) == expected and {
        dtype for _, dtype in result_df.dtypes
    } == {"bigint"}


def test_reads_documents_by_offset_and_dictionary_improves_compression(spark, tmp_path):
    texts = {doc_id: corpora.prose(doc_id, 30) for doc_id in range(30_000)}
    write(make_documents_df(spark, texts.items()), tmp_path)
    index = pq.read_table(tmp_path / "index").sort_by("doc_id").to_pylist()
    expected = stored(texts)
    assert len({entry["file"] for entry in index}) > 1
    (tmp_path / "frames" / "left-by-a-lost-task.bin").write_bytes(b"unfinished")
    doc_ids = [0, 17, 18, 29_999]
    actual = read_document_tokens(
        spark, tmp_path, make_documents_df(spark, [(doc_id, "") for doc_id in doc_ids])
    )
    assert actual == {doc_id: expected[doc_id] for doc_id in doc_ids}

    entry = index[17]
    uncompressed = np.array(expected[17][1], "<u2").tobytes()
    frame = (tmp_path / "frames" / entry["file"]).read_bytes()[entry["byte_offset"] :][
        : entry["byte_length"]
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.bin").read_bytes()
    )
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == uncompressed
    assert len(frame) < 0.8 * len(zstandard.compress(uncompressed))


def test_round_trips_edge_case_rows_and_token_ids_above_uint16(spark, tmp_path):
    write(corpora.make_edge_case_df(spark), tmp_path.as_uri(), end_id=70_000)
    assert read_document_tokens(spark, tmp_path) == stored(
        corpora.EDGE_CASE_DOCUMENTS, 70_000
    )


def test_handles_empty_input_and_rejects_existing_output_and_mismatched_dictionary(
    spark, tmp_path
):
    write(make_documents_df(spark, []), tmp_path)
    assert read_document_tokens(spark, tmp_path) == {}
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, ["more"]), tmp_path)
    (tmp_path / "dictionary.bin").write_bytes(b"deliberately wrong")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_files(spark, str(tmp_path))
