"""Every query that has a plain SQL statement of its result equals it, on the smallest tables and on the odd ones."""

import pytest

from tessera.plans import corpus, corpus_sql, feed, feed_sql, feed_stream, people, people_sql, registry, registry_sql, user_functions
from tests.oracle import assert_same, duck

CASES = [
    (corpus.debug_tap, corpus_sql.DEBUG_TAP),
    (corpus.tokenize_space, corpus_sql.TOKENIZE_SPACE),
    (corpus.tokenize_apostrophe, corpus_sql.TOKENIZE_APOSTROPHE),
    (corpus.tokenize_contraction, corpus_sql.TOKENIZE_CONTRACTION),
    (corpus.tokenize_letters, corpus_sql.TOKENIZE_LETTERS),
    (corpus.tokenizer_disagreement, corpus_sql.TOKENIZER_DISAGREEMENT),
    (corpus.top_words_apostrophe, corpus_sql.TOP_WORDS_APOSTROPHE),
    (corpus.top_words_contraction, corpus_sql.TOP_WORDS_CONTRACTION),
    (corpus.top_words_letters, corpus_sql.TOP_WORDS_LETTERS),
    (corpus.file_line_stats, corpus_sql.FILE_LINE_STATS),
    (corpus.repeated_lines, corpus_sql.REPEATED_LINES),
    (corpus.word_bigram_count, corpus_sql.WORD_BIGRAM_COUNT),
    (corpus.count_lines, corpus_sql.COUNT_LINES),
    (corpus.word_count_all_tokenizers, corpus_sql.WORD_COUNT_ALL_TOKENIZERS),
    (corpus.vocabulary_size_by_tokenizer, corpus_sql.VOCABULARY_SIZE_BY_TOKENIZER),
    (corpus.word_count_per_file, corpus_sql.WORD_COUNT_PER_FILE),
    (corpus.top_words_per_file, corpus_sql.TOP_WORDS_PER_FILE),
    (corpus.word_document_frequency, corpus_sql.WORD_DOCUMENT_FREQUENCY),
    (people.people_city_job, people_sql.PEOPLE_CITY_JOB),
    (people.distinct_cities_by_position, people_sql.DISTINCT_CITIES_BY_POSITION),
    (people.distinct_cities_typed, people_sql.DISTINCT_CITIES_TYPED),
    (people.people_age_stats_by_city, people_sql.PEOPLE_AGE_STATS_BY_CITY),
    (people.people_duplicate_lines, people_sql.PEOPLE_DUPLICATE_LINES),
    (people.split_delimited, people_sql.SPLIT_DELIMITED),
    (people.key_by_position, people_sql.KEY_BY_POSITION),
    (people.parse_people_records, people_sql.PARSE_PEOPLE_RECORDS),
    (people.people_parse_errors, people_sql.PEOPLE_PARSE_ERRORS),
    (people.group_by_key_city, people_sql.GROUP_BY_KEY_CITY),
    (people.group_by_field_city, people_sql.GROUP_BY_FIELD_CITY),
    (people.city_record_counts, people_sql.CITY_RECORD_COUNTS),
    (registry.registry_duplicate_cpfs, registry_sql.REGISTRY_DUPLICATE_CPFS),
    (registry.registry_cpf_format_check, registry_sql.REGISTRY_CPF_FORMAT_CHECK),
    (registry.registry_distinct_rows, registry_sql.REGISTRY_DISTINCT_ROWS),
    (feed.window_assign, feed_sql.WINDOW_ASSIGN),
    (feed.windowed_word_count_batch, feed_sql.WINDOWED_WORD_COUNT_BATCH),
    (feed.windowed_message_counts, feed_sql.WINDOWED_MESSAGE_COUNTS),
    (feed.sliding_window_word_count, feed_sql.SLIDING_WINDOW_WORD_COUNT),
    (feed.late_message_audit, feed_sql.LATE_MESSAGE_AUDIT),
    (feed.stream_late_rate_hourly, feed_sql.STREAM_LATE_RATE_HOURLY),
    (feed.stream_word_count, feed_sql.STREAM_WORD_COUNT),
    (feed.message_top_words, feed_sql.STREAM_TOP_WORDS),
    (feed.windowed_top_words_batch, feed_sql.WINDOWED_TOP_WORDS),
    (feed.delivery_lateness, feed_sql.DELIVERY_LATENESS),
    (feed.attribute_key_counts, feed_sql.ATTRIBUTE_KEY_COUNTS),
    (feed.subscription_hourly_volume, feed_sql.SUBSCRIPTION_HOURLY_VOLUME),
    (corpus.file_keywords, corpus_sql.FILE_KEYWORDS),
    (corpus.speaker_speech_stats, corpus_sql.SPEAKER_SPEECH_STATS),
    (feed.trending_words_hourly, feed_sql.TRENDING_WORDS_HOURLY),
    (feed_stream.stream_unknown_words, feed_sql.STREAM_UNKNOWN_WORDS),
    (feed_stream.stream_redelivery_delay, feed_sql.STREAM_REDELIVERY_DELAY),
    (feed_stream.subscription_silences, feed_sql.SUBSCRIPTION_SILENCES),
    (feed_stream.message_bursts, feed_sql.MESSAGE_BURSTS),
    (feed_stream.stream_in_arrival_order, feed_sql.STREAM_IN_ARRIVAL_ORDER),
    (feed.word_sketches_by_hour, feed_sql.WORD_SKETCHES_BY_HOUR),
    (corpus.distinct_words_by_file_set, corpus_sql.DISTINCT_WORDS_BY_FILE_SET),
    (user_functions.user_table_function, corpus_sql.STANZAS),
    (user_functions.jvm_aggregate_function, corpus_sql.LONGEST_WORDS),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_small_tables(spark, small, query, sql):
    assert_same(query(spark, small), duck(small), sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)
