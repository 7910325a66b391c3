"""Query functions paired with the reference SQL that defines their expected results."""

from termloom.queries import (
    archives,
    indexing,
    keyed,
    search,
    statistics,
    steps,
    streams,
    structures,
)

SQL_CASES = [
    (indexing.build_inverted_index, indexing.STORED_AVERAGES_AND_LINES_SQL),
    (indexing.rebuild_frequency_table, indexing.FREQUENCY_CELLS_SQL),
    (indexing.filtered_index_report, indexing.FILTERED_REPORT_SQL),
    (indexing.monthly_index_then_export, indexing.LATEST_MONTH_AVERAGES_SQL),
    (indexing.index_text_table, indexing.DOCUMENTS_INDEX_SQL),
    (indexing.incremental_index_update, indexing.TERMS_AROUND_DELIVERY_SQL),
    (indexing.apply_document_changes, indexing.TERMS_AROUND_CHANGES_SQL),
    (indexing.split_index_lines, indexing.SPLIT_LINES_SQL),
    (indexing.write_binary_frequencies, indexing.BINARY_FREQUENCIES_SQL),
    (keyed.compact_keyed_table, keyed.COMPACTED_CELLS_SQL),
    (archives.diff_index_runs, archives.RUN_CHANGES_SQL),
    (steps.document_name_audit, steps.FILE_NAME_AUDIT_SQL),
    (steps.derive_doc_name, steps.NAMED_LINES_SQL),
    (steps.tokenize, steps.TOKENS_SQL),
    (steps.filter_token_pattern, steps.TOKENS_PASSING_PATTERN_SQL),
    (steps.filter_stopwords, steps.TOKENS_WITHOUT_STOP_WORDS_SQL),
    (steps.token_filter_counts, steps.FILTER_COUNTS_SQL),
    (steps.index_with_stop_list, steps.TERMS_NOT_IN_STOP_LISTS_SQL),
    (steps.document_frequency, steps.DOCUMENT_FREQUENCY_SQL),
    (steps.collection_frequency, steps.COLLECTION_FREQUENCY_SQL),
    (steps.average_frequency, steps.AVERAGE_FREQUENCY_SQL),
    (steps.posting_lists, steps.POSTING_LISTS_SQL),
    (steps.render_index_lines, steps.INDEX_LINES_SQL),
    (steps.render_posting_report, steps.REPORT_RECORDS_SQL),
    (steps.render_posting_totals, steps.TOTALS_LINES_SQL),
    (steps.write_text_output, steps.VOCABULARY_LINES_SQL),
    (steps.sort_by_term, steps.TERM_POSITIONS_SQL),
    (keyed.scan_keyed_table, keyed.ALL_CELLS_SQL),
    (keyed.select_family_cells, keyed.FAMILY_CELLS_SQL),
    (keyed.numeric_cells, keyed.FAMILY_NUMBERS_SQL),
    (keyed.export_keyed_table, keyed.EXPORTED_LINES_SQL),
    (keyed.export_all_families, keyed.FAMILY_EXPORTS_SQL),
    (keyed.export_binary_frequencies, keyed.BINARY_NUMBERS_SQL),
    (keyed.upsert_keyed_table, keyed.MERGED_CELLS_SQL),
    (keyed.replace_keyed_table, keyed.WRITTEN_CELLS_SQL),
    (keyed.scan_keyed_table_as_of, keyed.ROWS_AS_OF_SQL),
    (keyed.stored_average_history, keyed.AVERAGE_PERIODS_SQL),
    (keyed.reconcile_stored_averages, keyed.RECONCILED_AVERAGES_SQL),
    (archives.load_index_lines, archives.ARCHIVED_POSTINGS_SQL),
    (archives.audit_index_lines, archives.INDEX_FAULTS_SQL),
    (archives.merge_index_runs, archives.MERGED_INDEX_SQL),
    (archives.load_posting_reports, archives.REPORT_POSTINGS_SQL),
    (structures.term_frequency, structures.POSTINGS_SQL),
    (structures.term_dictionary, structures.DICTIONARY_SQL),
    (structures.balanced_term_ranges, structures.TERM_RANGES_SQL),
    (structures.positional_index, structures.POSITIONS_SQL),
    (structures.posting_blocks, structures.POSTING_BLOCKS_SQL),
    (structures.character_bigram_index, structures.BIGRAM_POSTINGS_SQL),
    (structures.prefix_completions, structures.PREFIX_COMPLETIONS_SQL),
    (statistics.document_vectors, statistics.UNIT_VECTORS_SQL),
    (statistics.document_keywords, statistics.DOCUMENT_KEYWORDS_SQL),
    (statistics.author_tf_idf, statistics.AUTHOR_WEIGHTS_SQL),
    (statistics.genre_keywords, statistics.GENRE_KEYWORDS_SQL),
    (statistics.terms_by_average_frequency, statistics.AVERAGE_RANKING_SQL),
    (statistics.bursty_terms, statistics.BURSTINESS_SQL),
    (statistics.frequency_spectrum, statistics.SPECTRUM_SQL),
    (statistics.vocabulary_growth, statistics.DAILY_GROWTH_SQL),
    (statistics.stop_word_candidates, statistics.STOP_WORD_CANDIDATES_SQL),
    (statistics.catalog_rollup, statistics.CATALOG_ROLLUP_SQL),
    (statistics.collocations, statistics.COLLOCATIONS_SQL),
    (statistics.term_cooccurrence, statistics.TOP_NEIGHBOURS_SQL),
    (statistics.recurring_phrases, statistics.RECURRING_PHRASES_SQL),
    (search.boolean_search, search.BOOLEAN_MATCHES_SQL),
    (search.phrase_search, search.PHRASE_MATCHES_SQL),
    (search.proximity_search, search.NEARBY_MATCHES_SQL),
    (search.bm25_search, search.BM25_RANKING_SQL),
    (search.keyword_in_context, search.CONCORDANCE_SQL),
    (search.wildcard_term_search, search.WILDCARD_MATCHES_SQL),
    (search.spelling_suggestions, search.SPELLING_SUGGESTIONS_SQL),
    (streams.stream_inverted_index, streams.TERMS_WITH_AVERAGES_SQL),
    (streams.stream_cell_writes, streams.LAST_WRITES_SQL),
    (streams.stream_document_changes, streams.REVISED_POSTINGS_SQL),
    (streams.stream_daily_top_terms, streams.DAILY_TOP_TERMS_SQL),
    (streams.stream_new_terms, streams.NEW_TERMS_SQL),
    (streams.stream_search_alerts, streams.SEARCH_ALERTS_SQL),
    (streams.stream_ingest_monitor, streams.FEED_HEALTH_SQL),
]
