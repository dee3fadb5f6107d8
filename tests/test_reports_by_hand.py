"""Test each report on small inputs with hand-computed results. "yuck" and "grot" are placeholder banned words."""

from __future__ import annotations

from datetime import date

import pytest

from reviewsieve.operators import moderation_reports
from reviewsieve.operators.spellings import find_obfuscated_spellings
from reviewsieve.queries import moderation, quality, summaries, versions
from tests import odd_tables
from tests.helpers import assert_same_rows, at, create_df, jobs_started, word_list

NAN = float("nan")
MAY_1, MAY_2, MAY_3, MAY_4 = (at(f"2024-05-0{day}T12:00") for day in range(1, 5))
EARLY = at("2024-06-10T23:59:59")
LATE = at("2024-06-28")
EARLY_DAY = date(2024, 6, 10)
LATE_DAY = date(2024, 6, 28)
ON_THE_LIMIT = "yuck" + "." * 16
JUST_UNDER = "yuck" + "." * 17


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, terms=("yuck",), **tables):
        return query(
            spark,
            odd_tables.write(
                tmp_path, {"banned_words": [(term,) for term in terms], **tables}
            ),
        )

    return run_query


def test_funnel_counts_each_row_in_first_matching_category(report):
    reviews = [
        (1, 1, "", 5.0, MAY_1, EARLY),
        (1, 2, ON_THE_LIMIT, 5.0, MAY_2, LATE),
        (1, 2, JUST_UNDER, 5.0, MAY_1, EARLY),
        (1, None, "first upload wins the tie", 5.0, MAY_1, EARLY),
        (1, None, "second upload", 5.0, MAY_1, LATE),
        (2, 1, "undated twin", 5.0, None, LATE),
        (2, 1, "undated twin", 5.0, None, LATE),
        (2, 2, "a second too old", 5.0, at("2021-06-30T23:59:59"), LATE),
    ]
    expected = [(EARLY_DAY, 3, 1, 0, 0, 0, 0, 2), (LATE_DAY, 5, 0, 1, 2, 1, 1, 0)]
    assert_same_rows(report(quality.run_funnel, reviews=reviews), expected)


def test_version_is_out_of_order_only_if_uploaded_strictly_later(report):
    reviews = [
        (1, None, "a", NAN, MAY_3, EARLY),
        (1, None, "older, but in the same upload", 5.0, MAY_2, EARLY),
        (1, None, "a", NAN, MAY_3, LATE),
        (1, None, "A", NAN, MAY_3, LATE),
        (1, None, "overtaken", 5.0, MAY_1, LATE),
        (1, None, "undated", 5.0, None, LATE),
        (1, -1, "another key", 5.0, MAY_1, LATE),
    ]
    expected = [(EARLY_DAY, 2, 1, 2, 0, 0), (LATE_DAY, 5, 1, 4, 1, 1)]
    assert_same_rows(report(quality.redelivery_report, reviews=reviews), expected)


def test_term_usage_counts_hits_per_term_and_ranks_ties_equally(report):
    reviews = [
        (1, 1, "GROTTY grot yuck", 5.0, None, EARLY),
        (None, 1, "yuck, grot" + "." * 40, 5.0, None, EARLY),
    ]
    usage_df = report(
        moderation.term_usage,
        ("grot", " Grotty\t", "YUCK", "yuck", "unused", ""),
        reviews=reviews,
    )
    expected = [
        ("grot", 2, 2, 1, 1, 1),
        ("yuck", 2, 2, 1, 1, 1),
        ("grotty", 1, 1, 1, 1, 3),
        ("unused", 0, 0, 0, 0, 4),
    ]
    assert_same_rows(usage_df, expected)


def test_embedded_term_is_chosen_by_length_then_alphabetically(report):
    reviews = [
        (1, 1, "Grotto, grotto! yuck yuckgrot", 4.0, None, EARLY),
        (1, 2, "grotto2 égrotty", 10.5, None, EARLY),
        (1, 3, None, 5.0, None, EARLY),
    ]
    expected = [
        ("grotto", "grot", 3, 2, 4.0),
        ("yuckgrot", "grot", 1, 1, 4.0),
        ("égrotty", "grotty", 1, 1, None),
    ]
    assert_same_rows(
        report(
            moderation.embedded_term_words, ("yuck", "grot", "grotty"), reviews=reviews
        ),
        expected,
    )


def test_change_impact_compares_each_word_list_with_previous_version(report):
    word_list_versions = [
        (EARLY, "yuck"),
        (EARLY, "YUCK "),
        (LATE, "grot"),
        (LATE, " "),
    ]
    texts = [None, ON_THE_LIMIT, JUST_UNDER, "grot", "fine"]
    reviews = [(1, 1, text, 5.0, None, EARLY) for text in texts]
    impact_df = report(
        moderation.word_list_change_impact,
        reviews=reviews,
        word_list_versions=word_list_versions,
    )
    assert_same_rows(impact_df, [(EARLY, 1, 0, 2, 1, 0, 1), (LATE, 1, 1, 2, 1, 1, 1)])


def test_rejected_updates_are_counted_only_after_latest_accepted_version(report):
    versions_by_key = {
        None: [
            ("yuck", MAY_1),
            ("fine", MAY_2),
            ("yuck", MAY_3),
            ("", MAY_3),
            (None, MAY_4),
            ("fine", None),
        ],
        2: [("fine", MAY_2), ("yuck", MAY_2)],
        3: [("yuck", MAY_1), ("yuck", MAY_2)],
    }
    reviews = [
        (1, key, text, 5.0, ts, EARLY)
        for key, rows in versions_by_key.items()
        for text, ts in rows
    ]
    assert_same_rows(
        report(moderation.rejected_updates, reviews=reviews),
        [(1, None, MAY_2, MAY_4, 2)],
    )


def test_rejected_updates_handles_skewed_key(spark):
    edits_df = spark.range(50_000).selectExpr(
        "7L AS restaurant_id",
        "if(id = 0, 1, NULL) AS review_id",
        "if(id = 9999, 'fine', 'yuck') AS text",
        "timestamp_seconds(id) AS published_at",
    )
    rejected_df = moderation_reports.find_rejected_updates(
        edits_df, word_list(spark, "yuck")
    )
    assert_same_rows(
        rejected_df.select("review_id", "rejected_versions"), [(None, 40_000)]
    )


def test_reinstates_only_rows_rejected_by_word_list_active_at_upload(report):
    word_list_versions = [(EARLY, "yuck"), (LATE, "grot")]
    reviews = [
        (1, 1, "yuck yuck and then grot", 5.0, MAY_1, EARLY),
        (1, 1, "yuck", 5.0, None, EARLY),
        (1, 2, "yuck before any list", 5.0, MAY_1, MAY_4),
        (1, 3, "yuck grot", 5.0, MAY_1, EARLY),
        (1, 4, "", 5.0, MAY_1, EARLY),
    ]
    reinstated_df = report(
        moderation.reinstate_discarded,
        reviews=reviews,
        word_list_versions=word_list_versions,
    )
    assert_same_rows(reinstated_df, [(1, 1, "yuck yuck and then ****", 5.0, MAY_1)])


def test_classifies_each_change_type(report):
    stored = [
        (1, None, "a", NAN, MAY_1),
        (1, 2, "a", 5.0, MAY_2),
        (1, 2, "z", 5.0, None),
        (1, 3, "a", 5.0, None),
    ]
    stored += [(1, 4, "b", 5.0, MAY_1)]
    batch = [
        (1, None, "a", NAN, MAY_1),
        (1, -1, "a", 5.0, MAY_1),
        (1, 2, "a", 5.0, MAY_1),
        (1, 3, "a", 5.0, MAY_1),
    ]
    batch += [(1, 4, "a", 5.0, MAY_1)]
    changes_df = report(
        versions.classify_batch_changes,
        reviews=[(*row, LATE) for row in batch],
        stored_reviews=stored,
    )
    expected = [
        (1, None, "unchanged", MAY_1, MAY_1, False),
        (1, -1, "insert", MAY_1, None, False),
        (1, 2, "stale", MAY_1, MAY_2, True),
        (1, 3, "update", MAY_1, None, True),
        (1, 4, "update", MAY_1, MAY_1, False),
    ]
    assert_same_rows(changes_df, expected)


def test_summary_change_report_counts_new_and_expired_keys(report):
    reviews = [
        (1, 1, "ages out", 2.0, at("2021-06-24"), EARLY),
        (1, 2, "edited", 4.0, MAY_1, at("2024-06-24T23:59:59")),
        (1, 2, "edited", 8.0, MAY_2, at("2024-06-25")),
        (None, 1, "enters", NAN, MAY_1, LATE),
        (2, 1, "uploaded too late", 5.0, MAY_1, at("2024-07-02")),
    ]
    expected = [(1, 2, 1, 3.0, 8.0, 0, 1), (None, 0, 1, None, None, 1, 0)]
    assert_same_rows(report(summaries.summary_change_report, reviews=reviews), expected)


def test_top_rated_requires_ten_valid_reviews_and_breaks_ties_by_review_count(report):
    def make_reviews(restaurant_id: int, *ratings: float) -> list[tuple]:
        return [
            (restaurant_id, review_id, "a", rating, at("2024-06-29"))
            for review_id, rating in enumerate(ratings)
        ]

    stored = (
        make_reviews(0, *[10.0] * 10)
        + make_reviews(1, *[10.0] * 9, NAN)
        + make_reviews(2, *[8.0] * 9, 8.000001)
    )
    stored += make_reviews(3, *[8.0] * 11) + [(3, 0, "an older version", 1.0, MAY_1)]
    expected = [(1, 3, 11, 8.0, 2), (2, 2, 10, 8.0000001, 2)]
    assert_same_rows(
        report(summaries.top_rated_restaurants, stored_reviews=stored), expected
    )


def test_hit_positions_are_correct_in_long_text_with_many_hits(report):
    hits_df = report(
        moderation.find_term_hits, reviews=[(1, 1, "😋Yuck." * 300, 5.0, None, EARLY)]
    )
    assert_same_rows(
        hits_df.select("hit_no", "start_position"),
        [(i + 1, 6 * i + 2) for i in range(300)],
    )


def test_spelling_search_job_count_is_linear_in_chain_length(spark):
    chain = ["b" * num_edits + "a" * (12 - num_edits) for num_edits in range(13)]
    with jobs_started(spark) as jobs:
        spellings_df = find_obfuscated_spellings(
            create_df(spark, [(" ".join(chain),)], "text string"),
            word_list(spark, chain[0]),
        )
    assert_same_rows(
        spellings_df,
        [(word, chain[0], hops, 1) for hops, word in enumerate(chain) if hops],
    )
    assert len(jobs) <= 3 * len(chain) + 10
