"""End-to-end tests for the corpus CLI. All texts and addresses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick.llm.cli import main
from candlewick.llm.token_files import read_token_files
from candlewick.llm.tokens import get_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import prose

TEXTS = {
    1: prose(1, 80),
    2: prose(1, 80) + " tail",
    3: prose(3, 80) + "\nPage 3",
    4: prose(4, 80) + "\nPage 4",
}
VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture
def table(tmp_path_factory):
    def write_table(texts=None, **columns):
        path = str(tmp_path_factory.mktemp("table") / "rows.parquet")
        documents = (
            {"doc_id": list(texts), "text": list(texts.values())} if texts else {}
        )
        pq.write_table(pa.table(documents | columns), path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*args, "--to", output_path])
        return output_path

    return run_command


def column(path, name, by="doc_id"):
    return pq.read_table(path).sort_by(by)[name].to_pylist()


def test_deduplicates_new_batch_against_incremental_index(run, table):
    first_batch = {1: "one", 2: "two"}
    second_batch = {3: "three"}
    index_path = run(
        "index", table(second_batch), "--index", run("index", table(first_batch))
    )
    incoming_path = table({4: "ONE", 5: "Three", 6: "new", 7: "new"})
    assert column(
        run(
            "exact-dedup",
            incoming_path,
            "--history",
            table(first_batch | second_batch),
            "--index",
            index_path,
        ),
        "doc_id",
    ) == [7]


def test_filter_commands_can_be_chained(run, table):
    filtered_path = run(
        "quality", table(TEXTS), "--labels", table(doc_id=[1], quality=[1])
    )
    deduped_path = run("near-dedup", filtered_path)
    decontaminated_path = run(
        "decontaminate",
        deduped_path,
        "--benchmark",
        table(item_id=[0], text=[prose(1, 12)]),
    )
    assert column(
        run("line-dedup", decontaminated_path, "--min-documents", "2"), "text"
    ) == [prose(3, 80), prose(4, 80)]


def test_models_train_on_separate_examples(run, table):
    examples_path = table({9: "plain words"}, lang=["xx"])
    docs_path = table({1: "write to ann@example.org", 2: "12"})
    assert column(run("languages", docs_path, "--examples", examples_path), "lang") == [
        "xx",
        "und",
    ]
    assert column(run("mask", docs_path, "--examples", examples_path), "text") == [
        "write to <EMAIL>",
        "12",
    ]


def test_url_filter_applies_rules_and_blocklist(run, table):
    pages_path = table(
        page_id=[1, 2, 3],
        url=[f"https://example.org/{path}" for path in ("ads/1", "listed", "fine")],
    )
    options = (
        "--blocklist",
        table(url=["http://example.org/listed/"]),
        "--rule",
        "block",
        "Example.org",
        "/ads/",
    )
    assert column(
        run("filter-urls", pages_path, *options), "verdict", by="page_id"
    ) == ["block", "block", "allow"]


def test_packed_sequences_and_token_files_contain_all_tokens(spark, run, table):
    options = "--tokenizer", get_tokenizer_path(VOCABULARY), "--end-id", "2"
    expected = corpora.reference_token_ids(TEXTS, VOCABULARY, 2)
    sequences = column(
        run("pack", table(TEXTS), *options, "--capacity", "128"),
        "ids",
        by="sequence_id",
    )
    assert max(map(len, sequences)) == 4 * 128 and sum(map(len, sequences)) == 4 * sum(
        map(len, expected.values())
    )
    checksums_df = read_token_files(
        spark, run("token-files", table(TEXTS), *options)
    ).selectExpr("doc_id", "crc32(ids)")
    assert dict(checksums_df.collect()) == {
        doc_id: corpora.checksum(ids) for doc_id, ids in expected.items()
    }
