"""Test postings, posting lists and their text layouts."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.functions.layouts import INDEX_LINES, POSTING_REPORT, POSTING_TOTALS
from termloom.operators.archives import parse_index_lines, parse_posting_reports
from termloom.operators.arrangement import shard_by_term, sort_by_term
from termloom.operators.cells import average_cells
from termloom.operators.postings import (
    average_frequency,
    build_posting_lists,
    term_frequency,
    term_statistics,
)
from termloom.operators.reports import (
    render_index_lines,
    render_posting_report,
    render_posting_totals,
    render_records,
)
from termloom.operators.split_lines import parse_split_lines, render_split_lines
from termloom.operators.tokens import (
    filter_stopwords,
    filter_token_pattern,
    find_terms_in_context,
    tokenize,
    tokenize_in_context,
)
from termloom.plans.workspace import materialize
from tests.support import row_multiset, physical_plan, rows


def make_tokens(spark, docs):
    return tokenize(spark.createDataFrame(docs, "doc string, text string"))


@pytest.fixture(scope="module")
def skewed_postings(spark):
    """Return materialized postings, a third of which belong to the term ``hot``."""
    docs = [
        (f"d{i}", "hot " * (1 + i % 3) + f"warm{i % 5} cold{i}") for i in range(400)
    ]
    return materialize(term_frequency(make_tokens(spark, docs)))


def test_postings_and_terms_are_in_byte_order(spark):
    postings = term_frequency(
        make_tokens(spark, [("d2", "a 𠮟"), ("d10", "a \ufffd"), ("d1", "a! a")])
    )
    assert [line for _, line in rows(render_index_lines(postings))] == [
        "a\t1.00,\td1:1;d10:1;d2:1;",
        "a!\t1.00,\td1:1;",
        "\ufffd\t1.00,\td10:1;",
        "𠮟\t1.00,\td2:1;",
    ]


def test_default_filters_and_both_report_layouts(spark):
    tokens = make_tokens(
        spark, [("a.txt", "江湖 abc 9剑 は 江湖 剑9 はは"), ("b.txt", "江湖 プ éa Z")]
    )
    postings = term_frequency(filter_stopwords(filter_token_pattern(tokens)))
    assert [line for _, line in rows(render_posting_report(postings))] == [
        "éa\t\n\t<b.txt,1>;\n\t[total=1/1,average=1.00].",
        "はは\t\n\t<a.txt,1>;\n\t[total=1/1,average=1.00].",
        "剑9\t\n\t<a.txt,1>;\n\t[total=1/1,average=1.00].",
        "江湖\t\n\t<a.txt,2>;\n\t<b.txt,1>;\n\t[total=3/2,average=1.50].",
    ]
    assert [line for _, line in rows(render_posting_totals(postings))] == [
        "éa\t<b.txt,1>;<total,1>.",
        "はは\t<a.txt,1>;<total,1>.",
        "剑9\t<a.txt,1>;<total,1>.",
        "江湖\t<a.txt,2>;<b.txt,1>;<total,3>.",
    ]


@pytest.mark.parametrize("stop_words", [["a", None, "", " b"], []])
def test_stop_word_list_and_dataframe_give_same_result(spark, stop_words):
    tokens = make_tokens(spark, [("d", "a A b a")])
    stop_words_df = spark.createDataFrame(
        [(word,) for word in stop_words], "term string"
    )
    expected = Counter(("d", term) for term in "aAba" if term not in stop_words)
    assert (
        row_multiset(filter_stopwords(tokens, stop_words))
        == row_multiset(filter_stopwords(tokens, stop_words_df))
        == expected
    )


def test_context_window_does_not_cross_rows(spark):
    lines = spark.createDataFrame([("a b c",), ("",), (None,), ("d",)], "text string")
    assert rows(tokenize_in_context(lines, before=2, after=1)) == [
        (0, "a", (None, None), ("b",)),
        (1, "b", (None, "a"), ("c",)),
        (2, "c", ("a", "b"), (None,)),
        (0, "d", (None, None), (None,)),
    ]


def test_returns_context_only_for_search_terms_even_in_very_long_row(
    large_data_plans, spark
):
    lines = spark.createDataFrame(
        [("a b c",), ("",), (None,), ("x " * 500_000 + "c y",)], "text string"
    )
    search_terms = spark.createDataFrame(
        [("a",), ("c",), ("c",), (None,)], "term string"
    )
    assert sorted(
        rows(find_terms_in_context(lines, search_terms, before=2, after=1))
    ) == [
        (0, "a", (None, None), ("b",)),
        (2, "c", ("a", "b"), (None,)),
        (500_000, "c", ("x", "x"), ("y",)),
    ]


@hypothesis_settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["d1", "d10", "d2", "é"]),
            st.none() | st.text("ab#剑𠮟 \t\n\r\f\x0b"),
        )
    )
)
def test_posting_lists_match_python_reference(spark, docs):
    counts = Counter(
        (term, doc)
        for doc, text in docs
        for term in re.split("[ \t\n\r\f]", text or "")
        if term
    )
    expected = set()
    for term in {term for term, _ in counts}:
        postings = tuple(
            sorted(
                (doc, tf)
                for (posting_term, doc), tf in counts.items()
                if posting_term == term
            )
        )
        total = sum(tf for _, tf in postings)
        expected.add((term, len(postings), total, total / len(postings), postings))
    assert row_multiset(
        build_posting_lists(term_frequency(make_tokens(spark, docs)))
    ) == Counter(expected)


def test_block_aggregation_of_frequent_terms_preserves_results(
    large_data_plans, skewed_postings
):
    assert row_multiset(
        build_posting_lists(skewed_postings, block_postings=7)
    ) == row_multiset(build_posting_lists(skewed_postings))
    for layout in (INDEX_LINES, POSTING_REPORT):
        blockwise_records = render_records(skewed_postings, layout, block_postings=7)
        assert rows(blockwise_records) == rows(render_records(skewed_postings, layout))


def test_frequent_term_renders_as_one_line_with_global_average(
    large_data_plans, spark, skewed_postings
):
    term_stats = materialize(term_statistics(skewed_postings))
    records = rows(
        render_records(skewed_postings, INDEX_LINES, terms=term_stats, block_postings=4)
    )
    averages = rows(average_cells(term_stats).select("row_key", "value"))
    assert [
        (term, line.split("\t")[1].rstrip(",")) for term, line in records
    ] == sorted(averages)
    assert re.findall("d[0-9]+", dict(records)["hot"]) == sorted(
        f"d{i}" for i in range(400)
    )

    archive = [(1, "part", offset, line) for offset, (_, line) in enumerate(records)]
    parsed = parse_index_lines(
        spark.createDataFrame(archive, ["run_id", "index_file", "byte_offset", "line"])
    )
    assert row_multiset(parsed.drop("run_id")) == row_multiset(skewed_postings)


def test_oversized_posting_list_raises_error_naming_term(skewed_postings, monkeypatch):
    monkeypatch.setattr("termloom.operators.postings.MAX_LIST_BYTES", 2_000)
    with pytest.raises(ValueError, match="term 'hot' take 2690 bytes"):
        render_records(skewed_postings, INDEX_LINES, block_postings=30)


def test_split_lines_include_global_totals_and_escape_doc_names_after_sorting(spark):
    postings = term_frequency(
        make_tokens(spark, [("a;b", "t t u"), ("a9", "t"), ("%3A\n:", "t t")])
    )
    lines = render_split_lines(postings, per_line=2)
    assert [line for *_, line in rows(lines)] == [
        "t\t1/2\t3\t5\t1.67\t%253A%0A%3A:2;a9:1;",
        "t\t2/2\t3\t5\t1.67\ta%3Bb:2;",
        "u\t1/1\t1\t1\t1.00\ta%3Bb:1;",
    ]
    assert row_multiset(
        parse_split_lines(lines).selectExpr("term", "inline(postings)")
    ) == row_multiset(postings)


def test_split_lines_distribute_frequent_term_across_partitions(
    large_data_plans, skewed_postings
):
    lines = render_split_lines(skewed_postings, per_line=1, block_postings=30)
    assert rows(lines) == rows(render_split_lines(skewed_postings, per_line=1))
    assert (
        max(row_multiset(lines.select(F.spark_partition_id())).values())
        < 1.5 * 1_200 / 8
    )


@pytest.mark.parametrize(
    "damaged",
    [
        ["1/2 a:1;"],
        ["1/2 a:1;", "1/2 b:2;"],
        ["1/2 a:1;", "2/2 b:1;"],
        ["1/2 a:1;", "2/2 b:1;c:1;"],
        ["1/1 a"],
    ],
)
def test_parse_split_lines_rejects_corrupt_input(spark, damaged):
    # These corrupt records are synthetic.
    lines = [("t\t" + line.replace(" ", "\t2\t3\t1.50\t"),) for line in damaged]
    with pytest.raises(Exception, match="parts of term 't'|malformed split line"):
        parse_split_lines(spark.createDataFrame(lines, "line string"))


@pytest.mark.parametrize("layout", [POSTING_REPORT, POSTING_TOTALS])
def test_posting_reports_round_trip(large_data_plans, spark, skewed_postings, layout):
    text = "\n".join(
        line
        for _, line in rows(render_records(skewed_postings, layout, block_postings=100))
    )
    lines = [("report", offset, line) for offset, line in enumerate(text.split("\n"))]
    parsed = parse_posting_reports(
        spark.createDataFrame(lines, ["path", "byte_offset", "line"])
    )
    assert row_multiset(parsed.drop("path")) == row_multiset(skewed_postings)


def test_sorting_and_sharding(large_data_plans, skewed_postings):
    terms = [term for term, _, _ in rows(sort_by_term(skewed_postings))]
    assert terms == sorted(terms)
    shard_terms = rows(
        shard_by_term(skewed_postings, 3).select(F.spark_partition_id(), "term")
    )
    assert shard_terms == sorted(shard_terms)
    assert len(set(shard_terms)) == len(set(terms)) and {
        shard for shard, _ in shard_terms
    } == {0, 1, 2}


def test_term_statistics_use_two_shuffles_and_no_collect_list(spark):
    for operator in (term_statistics, average_frequency):
        plan = physical_plan(operator(term_frequency(make_tokens(spark, [("d", "a")]))))
        assert plan.count("Exchange") == 2 and plan.count("partial_count") == 2
        assert not re.search("collect_list|Python|SinglePartition", plan)


def test_index_is_grouped_and_sorted_in_one_shuffle(skewed_postings):
    plan = physical_plan(render_index_lines(skewed_postings))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_frequent_terms_add_no_extra_shuffle_after_union(skewed_postings):
    plan = physical_plan(
        render_records(skewed_postings, INDEX_LINES, block_postings=30)
    )
    assert plan.split("Union")[0].count("Exchange") == 1


def test_postings_are_aggregated_before_sharding(skewed_postings):
    post_shuffle, pre_shuffle = physical_plan(
        render_posting_totals(skewed_postings, shards=3)
    ).split("Exchange", 1)
    assert "collect_list" not in post_shuffle and "collect_list" in pre_shuffle


def test_precomputed_statistics_avoid_recounting_documents(
    skewed_postings, monkeypatch
):
    term_stats = materialize(term_statistics(skewed_postings))
    monkeypatch.delattr("termloom.operators.postings.term_statistics")
    assert "count(" not in physical_plan(
        render_records(
            skewed_postings, INDEX_LINES, terms=term_stats, block_postings=30
        )
    )


def test_frequent_term_renders_as_one_line_in_one_shard(
    large_data_plans, skewed_postings
):
    records = render_records(
        skewed_postings, POSTING_TOTALS, shards=3, block_postings=30
    )
    shard_terms = rows(records.select(F.spark_partition_id(), "term"))
    assert (
        shard_terms == sorted(shard_terms)
        and len(shard_terms) == 406
        and {shard for shard, _ in shard_terms} == {0, 1, 2}
    )
