"""Apply one corpus operator to a Parquet table and write its result to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language,
    packing,
    personal_data,
    quality,
)
from candlewick.llm.line_templates import drop_recurring_lines
from candlewick.llm.queries import QUALITY_THRESHOLD, SEQUENCE_TOKENS
from candlewick.llm.token_files import write_token_files
from candlewick.llm.tokens import Encoder
from candlewick.llm.url_filter import UrlRule, classify_urls

_OPTIONS = {
    "table": {
        "help": "Parquet table with doc_id and text; for filter-urls, with page_id and url"
    },
    "--to": {"required": True, "help": "new folder for the result"},
    "--blocklist": {"required": True, "help": "Parquet table with the column url"},
    "--rule": {
        "action": "append",
        "default": [],
        "nargs": 3,
        "metavar": ("VERDICT", "HOST", "PATH"),
        "help": "allow or block a path on a host and its subdomains; may be repeated",
    },
    "--examples": {
        "help": "Parquet table of the documents to learn from, instead of the table itself"
    },
    "--labels": {
        "required": True,
        "help": "Parquet table with doc_id and quality, 0 or 1",
    },
    "--min-score": {
        "type": float,
        "default": QUALITY_THRESHOLD,
        "help": "least quality score that stays",
    },
    "--history": {"help": "Parquet table of the documents accepted earlier"},
    "--index": {"help": "the history's index, as the command index wrote it"},
    "--similarity": {
        "type": float,
        "default": 0.8,
        "help": "least Jaccard similarity of near copies",
    },
    "--min-documents": {
        "type": int,
        "default": 5,
        "help": "in how many documents a template must recur",
    },
    "--benchmark": {"required": True, "help": "Parquet table with item_id and text"},
    "--tokenizer": {
        "required": True,
        "help": "vocabulary file of the tokenizers library",
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that ends each document",
    },
    "--capacity": {
        "type": int,
        "default": SEQUENCE_TOKENS,
        "help": "most tokens in a sequence",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Existing output is never overwritten."""
    options = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("candlewick.llm")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    options.command(spark.read.parquet(options.table), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *flags: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in ("table", "--to", *flags):
            subparser.add_argument(flag, **_OPTIONS[flag])

    add_command("filter-urls", _filter_urls, "--blocklist", "--rule")
    add_command("languages", _identify_languages, "--examples")
    add_command("quality", _filter_quality, "--labels", "--examples", "--min-score")
    add_command("index", _build_index, "--index")
    add_command("exact-dedup", _exact_dedup, "--history", "--index")
    add_command("near-dedup", _near_dedup, "--similarity")
    add_command("line-dedup", _line_dedup, "--min-documents")
    add_command("decontaminate", _decontaminate, "--benchmark")
    add_command("mask", _mask_pii, "--examples")
    add_command("pack", _pack, "--tokenizer", "--end-id", "--capacity")
    add_command("token-files", _write_token_files, "--tokenizer", "--end-id")
    return parser


def _filter_urls(pages: DataFrame, options: argparse.Namespace) -> None:
    """Classify each page's URL using the rules, falling back to the blocklist."""
    rules = [
        UrlRule(verdict, host.lower(), path) for verdict, host, path in options.rule
    ]
    classify_urls(pages, _read_optional_table(options.blocklist), rules).write.parquet(
        options.to
    )


def _identify_languages(docs: DataFrame, options: argparse.Namespace) -> None:
    """Train on the lang column, then identify each document's language and its monolingual spans."""
    model = language.fit_language_model(
        _read_optional_table(options.examples or options.table)
    )
    language.identify_languages(docs, model).write.parquet(options.to)


def _filter_quality(docs: DataFrame, options: argparse.Namespace) -> None:
    """Train a quality classifier on labelled documents, then drop documents below the minimum score."""
    model = quality.fit_quality_model(
        _read_optional_table(options.examples or options.table),
        _read_optional_table(options.labels),
    )
    quality.drop_low_quality(docs, model, options.min_score).write.parquet(options.to)


def _build_index(docs: DataFrame, options: argparse.Namespace) -> None:
    """Index accepted documents for exact-dedup, extending an existing index if one is given."""
    index_df = (
        exact_dedup.extend_index(_read_optional_table(options.index), docs)
        if options.index
        else exact_dedup.build_index(docs)
    )
    index_df.write.parquet(options.to)


def _exact_dedup(docs: DataFrame, options: argparse.Namespace) -> None:
    """Deduplicate documents by exact text, within the input and against other documents in the history."""
    exact_dedup.drop_exact_duplicates(
        docs, _read_optional_table(options.history), _read_optional_table(options.index)
    ).write.parquet(options.to)


def _near_dedup(docs: DataFrame, options: argparse.Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    jaccard.drop_near_duplicates(docs, options.similarity).write.parquet(options.to)


def _line_dedup(docs: DataFrame, options: argparse.Namespace) -> None:
    """Remove boilerplate lines whose template recurs across documents."""
    drop_recurring_lines(docs, options.min_documents).write.parquet(options.to)


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> None:
    """Drop documents whose text overlaps a benchmark item."""
    decontamination.drop_contaminated(
        docs, _read_optional_table(options.benchmark)
    ).write.parquet(options.to)


def _mask_pii(docs: DataFrame, options: argparse.Namespace) -> None:
    """Mask PII in each document and write the masked text with the detected spans."""
    tagger = personal_data.fit_tagger(
        _read_optional_table(options.examples or options.table)
    )
    masked_df = personal_data.find_pii(docs, tagger, mask=True)
    masked_df.withColumnRenamed("masked_text", "text").write.parquet(options.to)


def _pack(docs: DataFrame, options: argparse.Namespace) -> None:
    """Pack documents into training sequences and write their token IDs and document start offsets."""
    chunks_df = packing.chunk_documents(
        docs,
        Encoder(docs.sparkSession, options.tokenizer, options.end_id),
        options.capacity,
    )
    packing.assemble_sequences(
        packing.pack_chunks(chunks_df, options.capacity)
    ).write.parquet(options.to)


def _write_token_files(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write token IDs to compressed files that support random access by document."""
    write_token_files(
        docs, options.to, Encoder(docs.sparkSession, options.tokenizer, options.end_id)
    )


def _read_optional_table(path: str | None) -> DataFrame | None:
    return SparkSession.active().read.parquet(path) if path else None
