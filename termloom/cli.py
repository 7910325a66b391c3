"""Command-line interface. Exit status is 0 for success, 1 for a failed job and 2 for a usage error."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from termloom import queries
from termloom.functions.layouts import POSTING_REPORT, POSTING_TOTALS, Layout
from termloom.functions.text import SUFFIX_LENGTH
from termloom.jobs import indexing, keyed
from termloom.jobs.stored_index import StoredIndex
from termloom.operators.archives import (
    get_latest_run_postings,
    parse_index_lines,
    parse_posting_reports,
)
from termloom.operators.cells import AVERAGE_COLUMN
from termloom.operators.postings import term_frequency
from termloom.operators.split_lines import parse_split_lines
from termloom.operators.tokens import (
    DROP_PATTERN,
    STOP_WORDS,
    derive_doc_name,
    docs_from_table,
    tokenize,
)
from termloom.plans.partitioning import repartition_small_scan
from termloom.plans.unions import union_all
from termloom.session import build_session
from termloom.sources.corpus import DEFAULT_UNPACK, scan_text_corpus
from termloom.sources.keyed_table import replace_keyed_table, scan_binary_table
from termloom.sources.quarantine import Quarantine
from termloom.sources.staging import require_output_absent
from termloom.sources.tables import read_table, stream_table, write_table
from termloom.sources.text_output import (
    COMPRESSIONS,
    read_index_runs,
    read_lines_with_offsets,
    read_text_output,
)
from termloom.sources.unpacking import PACKED_SUFFIXES
from termloom.streaming import indexing as streaming
from termloom.streaming.runner import StreamRunner


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in queries and return them keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables"]
    }


def _quarantine(args: Namespace) -> Quarantine | None:
    return Quarantine(args.quarantine) if args.quarantine else None


def _read_docs(spark: SparkSession, args: Namespace, suffix_length: int) -> DataFrame:
    quarantine = _quarantine(args)
    if args.format == "text":
        lines = scan_text_corpus(spark, args.input, quarantine, args.unpack)
    else:
        lines = read_table(spark, args.input, "corpus_lines")
    return repartition_small_scan(derive_doc_name(lines, suffix_length, quarantine))


def _create_stream_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.quarantine, args.interval)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Write the index as sorted text and upsert each term's average into a keyed table."""
    docs = _read_docs(spark, args, args.suffix_length)
    indexing.build_inverted_index(
        docs, args.output, args.table, args.shards, args.compression
    )


def _index_split(spark: SparkSession, args: Namespace) -> None:
    """Write the index as sorted text in which long posting lists continue over numbered lines."""
    indexing.write_split_index(
        _read_docs(spark, args, args.suffix_length),
        args.output,
        args.per_line,
        args.compression,
    )


def _load_split(spark: SparkSession, args: Namespace) -> None:
    """Turn split index lines back into a Parquet table of postings, after checking that every term is whole."""
    parts = parse_split_lines(read_text_output(spark, args.lines))
    write_table(parts.selectExpr("term", "inline(postings)"), args.output)


def _index_table(spark: SparkSession, args: Namespace) -> None:
    """Write the index of any Parquet table that has an id column and a text column."""
    docs = docs_from_table(
        repartition_small_scan(spark.read.parquet(args.source)),
        args.id_column,
        args.text_column,
    )
    postings = term_frequency(tokenize(docs))
    indexing.write_index_text(
        postings, args.output, shards=args.shards, compression=args.compression
    )


def _index_months(spark: SparkSession, args: Namespace) -> None:
    """Index each month of a table of lines against one keyed table, skipping finished months, then export it."""
    require_output_absent(spark, args.export)
    docs = derive_doc_name(
        read_table(spark, args.source, "corpus_lines"),
        args.suffix_length,
        _quarantine(args),
    )
    indexing.index_by_month(repartition_small_scan(docs), args.months, args.table)
    keyed.export_keyed_table(
        spark, args.table, AVERAGE_COLUMN[0], args.export, _quarantine(args)
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace a keyed table with each term's unrounded average."""
    indexing.rebuild_frequency_table(
        _read_docs(spark, args, args.suffix_length), args.table
    )


def _rebuild_binary(spark: SparkSession, args: Namespace) -> None:
    """Replace a table of nested cells with each term's unrounded average as an 8-byte double."""
    indexing.write_binary_frequencies(
        _read_docs(spark, args, args.suffix_length), args.table
    )


def _load_stop_words(spark: SparkSession, args: Namespace) -> Sequence[str] | DataFrame:
    return (
        read_table(spark, args.stop_table, "stop_words")
        if args.stop_table
        else args.stop_words
    )


def _write_filtered_index(spark: SparkSession, args: Namespace, layout: Layout) -> None:
    docs = _read_docs(spark, args, suffix_length=0)
    stop_words = _load_stop_words(spark, args)
    indexing.write_filtered_index_report(
        docs, args.output, args.drop, stop_words, layout, args.shards, args.compression
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write a readable multi-line report of the terms that pass the filters, under whole file names."""
    _write_filtered_index(spark, args, POSTING_REPORT)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the readable report together with a directory of the file and offset of each term's record."""
    docs = _read_docs(spark, args, suffix_length=0)
    indexing.publish_report(
        docs, args.output, args.compression, args.drop, _load_stop_words(spark, args)
    )


def _totals(spark: SparkSession, args: Namespace) -> None:
    """Write the filtered index with one line per term, as sorted shards."""
    _write_filtered_index(spark, args, POSTING_TOTALS)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export one family of a keyed table as sorted lines of key and number."""
    keyed.export_keyed_table(
        spark, args.table, args.family, args.output, _quarantine(args)
    )


def _export_families(spark: SparkSession, args: Namespace) -> None:
    """Export each all-numeric family of a keyed table to its own folder. Fails afterwards if any other is found."""
    failed = keyed.export_all_families(spark, args.table, args.output).filter(
        "NOT exported"
    )
    if not failed.isEmpty():
        failed.orderBy("family").show(truncate=False)
        raise ValueError("families with malformed numbers were not exported")


def _export_binary(spark: SparkSession, args: Namespace) -> None:
    """Export one family of a table of nested cells with binary doubles."""
    keyed.export_binary_rows(
        scan_binary_table(spark, args.source),
        args.output,
        args.family,
        _quarantine(args),
    )


def _import_cells(spark: SparkSession, args: Namespace) -> None:
    """Replace a keyed table with a Parquet table of cells."""
    replace_keyed_table(read_table(spark, args.source, "term_cells"), args.table)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of cell writes into a keyed table."""
    keyed.apply_cell_writes(
        read_table(spark, args.source, "cell_writes"), args.table, _quarantine(args)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a keyed table's versions into one, and list the folders that may then be removed."""
    for superseded_dir in keyed.compact_keyed_table(spark, args.table):
        print(superseded_dir)


def _merge_runs(spark: SparkSession, args: Namespace) -> None:
    """Merge the index text of several runs into one; each document's newest run wins."""
    if args.format == "text":
        archive = read_index_runs(spark, args.runs)
    else:
        archive = union_all(
            read_table(spark, path, "archived_index") for path in args.runs
        )
    postings = get_latest_run_postings(parse_index_lines(archive, _quarantine(args)))
    indexing.write_index_text(postings, args.output, compression=args.compression)


def _load_reports(spark: SparkSession, args: Namespace) -> None:
    """Turn reports in either layout back into a Parquet table of postings."""
    if args.format == "text":
        reports = read_lines_with_offsets(spark, args.input)
    else:
        reports = read_table(spark, args.input, "archived_reports")
    write_table(parse_posting_reports(reports, _quarantine(args)), args.output)


def _add_delivery(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of text to a stored index, once per delivery name."""
    postings = term_frequency(tokenize(_read_docs(spark, args, args.suffix_length)))
    StoredIndex(spark, args.index).add(postings, args.delivery)


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of document puts and deletes to a stored index."""
    StoredIndex(spark, args.index).apply_changes(
        read_table(spark, args.source, "document_changes"), _quarantine(args)
    )


def _print_index(spark: SparkSession, args: Namespace) -> None:
    """Write a stored index as sorted index text."""
    index = StoredIndex(spark, args.index)
    if not index.store.exists():
        raise FileNotFoundError(f"there is no stored index at {args.index}")
    indexing.write_index_text(
        index.postings(), args.output, shards=args.shards, compression=args.compression
    )


def _stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored index and a keyed table of averages current as a table of lines grows."""
    lines = stream_table(spark, args.source, "corpus_lines")
    streaming.index_lines(
        lines,
        _create_stream_runner(args),
        StoredIndex(spark, args.index),
        args.table,
        args.suffix_length,
    )


def _stream_folder(spark: SparkSession, args: Namespace) -> None:
    """Keep a postings table current as raw text files land in a folder."""
    streaming.index_folder(
        spark,
        args.input,
        _create_stream_runner(args),
        args.postings,
        args.suffix_length,
        args.unpack,
    )


def _stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored index current as a table of document changes grows."""
    changes = stream_table(spark, args.source, "document_changes")
    streaming.apply_document_changes(
        changes, _create_stream_runner(args), StoredIndex(spark, args.index)
    )


def _stream_writes(spark: SparkSession, args: Namespace) -> None:
    """Keep a keyed table current as a table of cell writes grows."""
    streaming.apply_cell_writes(
        stream_table(spark, args.source, "cell_writes"),
        _create_stream_runner(args),
        args.table,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables and write its result as Parquet."""
    write_table(get_named_queries()[args.name](spark, args.tables), args.output)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must have the form KEY=VALUE")
    return key, value


_ARGUMENTS = {
    "input": {
        "help": "a text file, folder or glob; with --format table, a Parquet table of lines"
    },
    "source": {"help": "the Parquet table to read"},
    "runs": {
        "nargs": "+",
        "help": "folders of index text, oldest first; with --format table, tables of such lines",
    },
    "lines": {"help": "the folder of split index lines"},
    "output": {"help": "the folder to write, which must not exist"},
    "table": {"help": "the keyed table's folder"},
    "index": {"help": "the stored index's folder"},
    "postings": {"help": "the postings table's folder"},
    "months": {"help": "the folder that holds one index folder per month"},
    "export": {"help": "the folder for the exported averages, which must not exist"},
    "checkpoint": {"help": "the stream's checkpoint folder; reuse it to resume"},
    "family": {"help": "the column family"},
    "id_column": {"help": "the column that names each document"},
    "text_column": {"help": "the column that holds the text"},
    "shards": {"type": _positive, "help": "the number of shards"},
    "delivery": {"help": "a name for the delivery"},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "tables": {"help": "the folder that holds the input tables as NAME.parquet"},
    "--format": {
        "choices": ["text", "table"],
        "default": "text",
        "help": "what the input is (default: %(default)s)",
    },
    "--suffix-length": {
        "type": int,
        "default": SUFFIX_LENGTH,
        "help": "characters cut from a file name to name its document (default: %(default)s)",
    },
    "--quarantine": {
        "help": "set unusable input aside in this folder instead of failing"
    },
    "--shards": {
        "type": _positive,
        "help": "write this many sorted shards instead of one sorted sequence of files",
    },
    "--compression": {
        "choices": COMPRESSIONS,
        "default": "none",
        "help": "pack the text files (default: %(default)s)",
    },
    "--per-line": {
        "type": _positive,
        "default": 100,
        "help": "the most postings in a line (default: %(default)s)",
    },
    "--unpack": {
        "nargs": "*",
        "choices": PACKED_SUFFIXES,
        "default": DEFAULT_UNPACK,
        "help": "unpack the input files with these endings, and take all others as plain text (default: .gz)",
    },
    "--drop": {
        "default": DROP_PATTERN,
        "help": "drop terms that match this expression (default: %(default)s)",
    },
    "--stop-words": {
        "nargs": "*",
        "default": STOP_WORDS,
        "help": "terms to drop (default: 29 single kana)",
    },
    "--stop-table": {
        "help": "take the stop words from the term column of this Parquet table instead"
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '1 minute' (default: catch up and end)"
    },
    "--conf": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
}

_CORPUS_OPTIONS = "--format --unpack --suffix-length --quarantine"
_FILTER_OPTIONS = (
    "--format --unpack --quarantine --drop --stop-words --stop-table --compression"
)
_STREAM_OPTIONS = "checkpoint --quarantine --interval"

_COMMANDS = {
    "index": (_index, f"input output table {_CORPUS_OPTIONS} --shards --compression"),
    "index-split": (
        _index_split,
        f"input output {_CORPUS_OPTIONS} --per-line --compression",
    ),
    "load-split": (_load_split, "lines output"),
    "index-table": (
        _index_table,
        "source id_column text_column output --shards --compression",
    ),
    "index-months": (
        _index_months,
        "source months table export --suffix-length --quarantine",
    ),
    "rebuild": (_rebuild, f"input table {_CORPUS_OPTIONS}"),
    "rebuild-binary": (_rebuild_binary, f"input table {_CORPUS_OPTIONS}"),
    "publish": (_publish, f"input output {_FILTER_OPTIONS}"),
    "report": (_report, f"input output {_FILTER_OPTIONS} --shards"),
    "totals": (_totals, f"input output shards {_FILTER_OPTIONS}"),
    "export": (_export, "table family output --quarantine"),
    "export-families": (_export_families, "table output"),
    "export-binary": (_export_binary, "source family output --quarantine"),
    "import-cells": (_import_cells, "source table"),
    "upsert": (_upsert, "source table --quarantine"),
    "compact": (_compact, "table"),
    "merge-runs": (_merge_runs, "runs output --format --quarantine --compression"),
    "load-reports": (_load_reports, "input output --format --quarantine"),
    "add-delivery": (_add_delivery, f"input index delivery {_CORPUS_OPTIONS}"),
    "apply-changes": (_apply_changes, "source index --quarantine"),
    "print-index": (_print_index, "index output --shards --compression"),
    "stream-lines": (
        _stream_lines,
        f"source index table {_STREAM_OPTIONS} --suffix-length",
    ),
    "stream-folder": (
        _stream_folder,
        f"input postings {_STREAM_OPTIONS} --unpack --suffix-length",
    ),
    "stream-changes": (_stream_changes, f"source index {_STREAM_OPTIONS}"),
    "stream-writes": (_stream_writes, f"source table {_STREAM_OPTIONS}"),
    "query": (_query, "name tables output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Build and maintain inverted indexes with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in [*arguments.split(), "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(dict(args.conf))
    try:
        if "output" in args:
            require_output_absent(spark, args.output)
        args.run(spark, args)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(f"termloom {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
