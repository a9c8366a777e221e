"""Each query that has a SQL statement of its result returns exactly what the SQL returns, on
the small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from streamscore.plans import clinical, reviews, topics
from tests.conftest import same_as_sql

CASES = [
    (clinical, "heart_split"), (clinical, "heart_category_index"), (clinical, "heart_one_hot"),
    (clinical, "heart_feature_vectors"), (clinical, "heart_skipped_records"),
    (clinical, "heart_row_counts"), (clinical, "heart_null_profile"),
    (clinical, "heart_distinct_categories"), (clinical, "heart_column_stats"),
    (clinical, "heart_label_check"), (clinical, "heart_preview"),
    (clinical, "heart_label_rate_by_site"), (clinical, "heart_single_factor_fit"),
    (reviews, "review_split"), (reviews, "review_tokens"), (reviews, "review_filtered_tokens"),
    (reviews, "review_vocabulary"), (reviews, "review_idf"), (reviews, "review_term_counts"),
    (reviews, "review_tfidf"), (reviews, "review_top_terms_by_label"),
    (reviews, "review_length_stats"), (reviews, "review_drop_nulls"),
    (reviews, "review_null_profile"), (reviews, "review_label_check"),
    (reviews, "review_preview"), (reviews, "review_row_counts"), (reviews, "documents_tfidf"),
    (topics, "heart_message_decode"), (topics, "heart_message_parse"),
    (topics, "heart_message_rejects"), (topics, "heart_offset_gaps"),
    (topics, "review_offset_gaps"), (topics, "heart_message_dedup"),
    (topics, "review_message_dedup"), (topics, "heart_late_messages"),
    (topics, "heart_top_keys"), (topics, "review_message_rejects"),
    (topics, "heart_messages_per_minute"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, request, which, module, name):
    folder = request.getfixturevalue(which)
    got, want = same_as_sql(getattr(module, name)(spark, folder), folder,
                            getattr(module, f"{name.upper()}_SQL"))
    assert got == want
