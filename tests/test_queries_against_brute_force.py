"""Check raw-line, sampling and approximate queries against a plain Python reference implementation."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from reviewsieve.queries import (
    curation,
    moderation,
    quality,
    reading,
    streams,
    summaries,
    upkeep,
)
from tests import brute_force as bf
from tests.helpers import assert_same_rows, read_table, collect_rows


@cache
def terms(data_dir: str) -> set[str]:
    return bf.normalize_terms([row[0] for row in read_table(data_dir, "banned_words")])


def parse_records(
    lines: list[tuple], field_types: dict = bf.REVIEW_FIELD_TYPES
) -> list[tuple]:
    return [
        row for line in lines for row in bf.parse_line_leniently(line[-1], field_types)
    ]


@cache
def first_load(data_dir: str) -> list[tuple]:
    return bf.get_latest_versions(
        bf.moderate_rows(
            parse_records(read_table(data_dir, "review_lines")), terms(data_dir)
        )
    )


def compute_expected_merge(data_dir: str) -> list[tuple]:
    batch_keys = {row[:2] for row in first_load(data_dir)}
    return first_load(data_dir) + [
        row
        for row in read_table(data_dir, "stored_reviews")
        if row[:2] not in batch_keys
    ]


@cache
def strict(data_dir: str) -> tuple[dict[int, str], list[tuple]]:
    return bf.strict_outcomes(
        {line[0]: line[-1] for line in read_table(data_dir, "review_lines")},
        terms(data_dir),
    )


def get_valid_ratings(rows: list[tuple]) -> list[float]:
    return [row[3] for row in rows if row[3] is not None and 1 <= row[3] <= 10]


def test_read_feed_lenient(spark, data_dir):
    assert_same_rows(
        reading.read_feed_lenient(spark, data_dir),
        parse_records(read_table(data_dir, "review_lines")),
    )


def test_read_feed_folder(spark, data_dir):
    expected = []
    for name, lines in bf.group_rows(
        read_table(data_dir, "review_lines"), lambda line: line[2]
    ).items():
        if name.endswith(".jsonl") and (rows := parse_records(lines)):
            days = [bf.day_of(row) for row in rows if row[4]]
            complete_count = sum(None not in row for row in rows)
            expected.append(
                (
                    name,
                    len(rows),
                    complete_count,
                    min(days, default=None),
                    max(days, default=None),
                )
            )
    assert_same_rows(reading.read_feed_folder(spark, data_dir), expected)


def test_read_lookback_window(spark, data_dir):
    lines = [
        line
        for line in read_table(data_dir, "review_lines")
        if date(2024, 6, 22) <= line[1] <= date(2024, 6, 28)
    ]
    expected = [(line[1], *row) for line in lines for row in parse_records([line])]
    assert_same_rows(reading.read_lookback_window(spark, data_dir), expected)


def test_raw_table_query(spark, data_dir):
    expected = [
        (
            day,
            len(rows),
            len({row[0] for row in rows} - {None}),
            len(get_valid_ratings(rows)),
            bf.mean(get_valid_ratings(rows)),
        )
        for day, lines in bf.group_rows(
            read_table(data_dir, "review_lines"), lambda line: line[1]
        ).items()
        if (rows := parse_records(lines))
    ]
    assert_same_rows(reading.raw_table_query(spark, data_dir), expected)


def test_curate_first_load(spark, data_dir):
    assert_same_rows(
        curation.curate_first_load(spark, data_dir), bf.with_day(first_load(data_dir))
    )


def test_curate_on_file_arrival(spark, data_dir):
    assert_same_rows(
        curation.curate_on_file_arrival(spark, data_dir),
        bf.with_day(first_load(data_dir)),
    )


def test_curate_incremental_load(spark, data_dir):
    assert_same_rows(
        curation.curate_incremental_load(spark, data_dir),
        bf.with_day(compute_expected_merge(data_dir)),
    )


def test_ingest_end_to_end(spark, data_dir):
    assert_same_rows(
        curation.ingest_end_to_end(spark, data_dir),
        bf.summarize(compute_expected_merge(data_dir)),
    )


def test_ingest_second_feed(spark, data_dir):
    dish_rows = bf.moderate_rows(
        parse_records(read_table(data_dir, "dish_lines"), bf.DISH_FIELD_TYPES),
        terms(data_dir),
        10,
    )
    assert_same_rows(
        curation.ingest_second_feed(spark, data_dir),
        bf.summarize(bf.get_latest_versions(dish_rows), years=2),
    )


def test_run_all_feeds(spark, data_dir):
    expected = []
    for feed, table, field_types, threshold_percent, years in [
        ("reviews", "review_lines", bf.REVIEW_FIELD_TYPES, 20, 3),
        ("dishes", "dish_lines", bf.DISH_FIELD_TYPES, 10, 2),
    ]:
        parsed = parse_records(read_table(data_dir, table), field_types)
        moderated = bf.moderate_rows(parsed, terms(data_dir), threshold_percent)
        stored = bf.get_latest_versions(moderated)
        expected.append(
            (
                feed,
                *map(
                    len,
                    (
                        parsed,
                        moderated,
                        stored,
                        bf.filter_recent(stored, years),
                        bf.summarize(stored, years),
                    ),
                ),
            )
        )
    assert_same_rows(curation.run_all_feeds(spark, data_dir), expected)


def test_run_feeds_independently(spark, data_dir):
    def compute_output_metrics(rows: list[tuple], summary: list[tuple]) -> tuple:
        return len(rows), sum(len(row[2]) for row in rows), len(summary)

    dish_rows = bf.get_latest_versions(
        bf.moderate_rows(
            parse_records(read_table(data_dir, "dish_lines"), bf.DISH_FIELD_TYPES),
            terms(data_dir),
            10,
        )
    )
    metrics_by_feed = {
        "reviews": compute_output_metrics(
            first_load(data_dir), bf.summarize(first_load(data_dir))
        ),
        "strict_reviews": compute_output_metrics(
            strict(data_dir)[1],
            [row for row in bf.summarize(strict(data_dir)[1]) if row[5] >= 0],
        ),
    }
    expected = [(1, "dishes", "failed", True, 0, 0, 0)]
    expected.append(
        (
            2,
            "dishes",
            "succeeded",
            None,
            *compute_output_metrics(dish_rows, bf.summarize(dish_rows, years=2)),
        )
    )
    for feed, metrics in metrics_by_feed.items():
        expected += [
            (1, feed, "succeeded", None, *metrics),
            (2, feed, "skipped", None, *metrics),
        ]
    actual = collect_rows(curation.run_feeds_independently(spark, data_dir))
    assert_same_rows(
        [(*row[:3], row[3] and "dishes/words" in row[3], *row[4:]) for row in actual],
        expected,
    )


def test_catch_up_missed_runs(spark, data_dir):
    table, expected = read_table(data_dir, "stored_reviews"), []
    uploads = bf.group_rows(read_table(data_dir, "review_lines"), lambda line: line[1])
    for day in (date(2024, 6, 2) + timedelta(days=offset) for offset in range(30)):
        batch = {
            row[:2]: row
            for row in bf.get_latest_versions(
                bf.moderate_rows(parse_records(uploads[day]), terms(data_dir))
            )
        }
        table = [row for row in table if row[:2] not in batch] + list(batch.values())
        expected += [(day, *metrics) for metrics in bf.summarize(table, today=day)]
    assert_same_rows(curation.catch_up_missed_runs(spark, data_dir), expected)


def test_curate_and_archive_files(spark, data_dir):
    expected = []
    for (day, name), lines in bf.group_rows(
        read_table(data_dir, "review_lines"), lambda line: line[1:3]
    ).items():
        run_no = 1 if day <= date(2024, 6, 15) else 2
        rows = parse_records(lines)
        expected.append(
            (
                day,
                name,
                run_no,
                len(lines),
                len(rows),
                len(bf.moderate_rows(rows, terms(data_dir))),
            )
        )
    assert_same_rows(curation.curate_and_archive_files(spark, data_dir), expected)


def test_curate_strict(spark, data_dir):
    assert_same_rows(
        curation.curate_strict(spark, data_dir), bf.with_day(strict(data_dir)[1])
    )


def test_curate_strict_incremental(spark, data_dir):
    lookback_lines = [
        line
        for line in read_table(data_dir, "review_lines")
        if date(2024, 6, 18) <= line[1] <= bf.TODAY
    ]
    _, batch = bf.strict_outcomes(
        {line[0]: line[-1] for line in lookback_lines}, terms(data_dir)
    )
    batch_keys = {row[:2] for row in batch}
    stored_by_match = bf.group_rows(
        read_table(data_dir, "stored_reviews"), lambda row: row[:2] in batch_keys
    )
    expected = stored_by_match[False] + bf.get_latest_versions(
        stored_by_match[True] + batch
    )
    assert_same_rows(
        curation.curate_strict_incremental(spark, data_dir), bf.with_day(expected)
    )


def test_route_discarded(spark, data_dir):
    expected = [
        (line[0], line[1], strict(data_dir)[0][line[0]])
        for line in read_table(data_dir, "review_lines")
    ]
    assert_same_rows(curation.route_discarded(spark, data_dir), expected)


def test_lenient_strict_gap(spark, data_dir):
    groups_by_mode = [
        bf.group_rows(rows, lambda row: row[0])
        for rows in (bf.filter_recent(first_load(data_dir)), strict(data_dir)[1])
    ]
    expected = []
    for restaurant in {*groups_by_mode[0], *groups_by_mode[1]}:
        left, right = (
            {row[1]: row[3] for row in groups[restaurant]} for groups in groups_by_mode
        )
        unmatched_counts = (
            len(left.keys() - right.keys()),
            len(right.keys() - left.keys()),
        )
        expected.append(
            (
                restaurant,
                len(left),
                len(right),
                bf.mean(left.values()),
                bf.mean(right.values()),
                *unmatched_counts,
            )
        )
    assert_same_rows(curation.lenient_strict_gap(spark, data_dir), expected)


def test_validate_feed_lines(spark, data_dir):
    violations_by_line = {
        line[0]: bf.find_violations(line[-1])
        for line in read_table(data_dir, "review_lines")
    }
    expected = [
        (line_id, not violations, ",".join(violations))
        for line_id, violations in violations_by_line.items()
    ]
    assert_same_rows(quality.validate_feed_lines(spark, data_dir), expected)


def test_stream_validate_quarantine(spark, data_dir):
    counts = Counter(
        (line[1], ",".join(bf.find_violations(line[-1])))
        for line in read_table(data_dir, "review_lines")
    )
    assert_same_rows(
        streams.stream_validate_quarantine(spark, data_dir),
        [(*group, n) for group, n in counts.items()],
    )


def test_file_quality_report(spark, data_dir):
    expected = []
    for file_key, lines in bf.group_rows(
        read_table(data_dir, "review_lines"), lambda line: line[1:3]
    ).items():
        violations = [bf.find_violations(line[-1]) for line in lines]
        counts = Counter(name for names in violations for name in names)
        top_violation = min(
            counts, key=lambda name: (-counts[name], name), default=None
        )
        invalid_count = len(violations) - violations.count([]) - counts["malformed"]
        expected.append(
            (
                *file_key,
                len(violations),
                counts["malformed"],
                invalid_count,
                violations.count([]) / len(violations),
                top_violation,
            )
        )
    assert_same_rows(quality.file_quality_report(spark, data_dir), expected)


def test_schema_drift_report(spark, data_dir):
    observed_fields = [
        (key, bf.json_type(value), line[1])
        for line in read_table(data_dir, "review_lines")
        for key, value in (bf.parse_single_object(line[-1]) or {}).items()
    ]
    declared_fields = {
        (key, "number" if field_type in (int, float) else "string")
        for key, field_type in bf.REVIEW_FIELD_TYPES.items()
    }
    expected = [
        (
            *field,
            len(occurrences),
            min(occurrences)[2],
            max(occurrences)[2],
            field in declared_fields,
        )
        for field, occurrences in bf.group_rows(
            observed_fields, lambda occurrence: occurrence[:2]
        ).items()
    ]
    assert_same_rows(quality.schema_drift_report(spark, data_dir), expected)


def test_export_curated_jsonl_is_an_exact_round_trip(spark, data_dir):
    exported = collect_rows(upkeep.export_curated_jsonl(spark, data_dir))
    stored = read_table(data_dir, "stored_reviews")
    assert_same_rows([row[:-1] for row in exported], bf.with_day(stored))
    assert all(
        list(json.loads(row[-1])) == list(bf.REVIEW_FIELD_TYPES) for row in exported
    )
    reparsed = [(*row[:3], row[4]) for row in parse_records(exported)]
    assert_same_rows(reparsed, [(*row[:3], row[4]) for row in stored])


def test_disguised_term_spellings(spark, data_dir):
    texts = [
        row[2].encode().lower().decode()
        for row in read_table(data_dir, "reviews")
        if row[2]
    ]
    doc_frequency = Counter(
        word for text in texts for word in set(re.findall("[a-z0-9]{5,}", text))
    )
    frontier = {
        term: term for term in terms(data_dir) if re.fullmatch("[a-z0-9]{5,}", term)
    }
    unvisited, expected, hops = set(doc_frequency) - set(frontier), [], 0
    while frontier:
        hops += 1
        seeds_by_word = {
            word: [
                s
                for w, s in frontier.items()
                if len(w) == len(word) and sum(map(str.__ne__, w, word)) == 1
            ]
            for word in unvisited
        }
        frontier = {word: min(seeds) for word, seeds in seeds_by_word.items() if seeds}
        expected += [
            (word, seed, hops, doc_frequency[word]) for word, seed in frontier.items()
        ]
        unvisited -= set(frontier)
    assert_same_rows(moderation.disguised_term_spellings(spark, data_dir), expected)


def test_audit_sample_draws_distinct_members_of_each_stratum(spark, data_dir):
    def get_stratum(row: tuple) -> tuple:
        is_rejected = bf.is_rejected(row[2], terms(data_dir))
        match_spans = bf.find_match_spans(row[2], terms(data_dir))
        return row[5].date(), (
            "rejected" if is_rejected else "masked" if match_spans else "clean"
        )

    strata = bf.group_rows(
        (row for row in read_table(data_dir, "reviews") if row[2]), get_stratum
    )
    samples = bf.group_rows(
        collect_rows(moderation.audit_sample(spark, data_dir)), lambda row: row[:2]
    )
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        population = {row[:3] for row in strata[stratum]}
        assert sorted(row[2] for row in sample) == list(
            range(1, min(20, len(population)) + 1)
        )
        assert {row[3] for row in sample} == {len(population)}
        assert len({row[4:] for row in sample} & population) == len(sample)


def test_approx_distinct_reviews_is_within_five_percent(spark, data_dir):
    rows_by_day = bf.group_rows(
        read_table(data_dir, "reviews"), lambda row: row[5].date()
    )
    estimates = collect_rows(quality.approx_distinct_reviews(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(rows)) for day, rows in rows_by_day.items()
    )
    for day, _, *approx_counts in estimates:
        week_rows = [
            row
            for offset in range(7)
            for row in rows_by_day.get(day - timedelta(days=offset), [])
        ]
        distinct_keys = (
            {row[:2] for row in rows_by_day[day]},
            {row[:2] for row in week_rows},
            {row[0] for row in week_rows} - {None},
        )
        assert all(
            abs(estimate - len(keys)) <= max(3, 0.05 * len(keys))
            for estimate, keys in zip(approx_counts, distinct_keys)
        )


def test_approx_length_quantiles_are_within_one_percent_in_rank(spark, data_dir):
    groups = bf.group_rows(
        bf.filter_recent(read_table(data_dir, "stored_reviews")), lambda row: row[0]
    )
    estimates = collect_rows(summaries.approx_length_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(restaurant, len(rows)) for restaurant, rows in groups.items()],
    )
    for restaurant, count, *approx_quantiles in estimates:
        lengths = [len(row[2]) for row in groups[restaurant]]
        ages = [(bf.TODAY - bf.day_of(row)).days for row in groups[restaurant]]
        for estimate, quantile, values in zip(
            approx_quantiles, (0.5, 0.9, 0.99, 0.5), (lengths, lengths, lengths, ages)
        ):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )


def test_curate_strict_on_arrival(spark, data_dir):
    lines = {line[0]: line[-1] for line in read_table(data_dir, "review_lines")}
    outcomes, accepted_rows = bf.classify_lines_strictly(lines, terms(data_dir))
    expected = [
        (outcomes[line_id], *(None,) * 5, line)
        for line_id, line in lines.items()
        if line_id not in accepted_rows
    ]
    expected += [
        (outcomes[line_id] if bf.filter_recent([row]) else "outdated", *row, None)
        for line_id, row in accepted_rows.items()
    ]
    assert_same_rows(curation.curate_strict_on_arrival(spark, data_dir), expected)


def test_curated_table_query(spark, data_dir):
    expected = [
        (
            stage,
            day,
            len(rows),
            len({row[0] for row in rows} - {None}),
            sum(len(row[2]) for row in rows),
            sum(row[2].count("*") for row in rows),
            bf.mean(get_valid_ratings(rows)),
        )
        for stage, table in (
            ("before", read_table(data_dir, "stored_reviews")),
            ("after", compute_expected_merge(data_dir)),
        )
        for day, rows in bf.group_rows(table, bf.day_of).items()
    ]
    assert_same_rows(curation.curated_table_query(spark, data_dir), expected)


def test_ingest_strict_end_to_end(spark, data_dir):
    def round_half_up(mean: float) -> int:
        return int(Decimal(mean).to_integral_value(ROUND_HALF_UP))

    expected = [
        (
            restaurant,
            count,
            rating,
            round_half_up(length),
            oldest,
            newest,
            round_half_up(age),
            newest >= 0,
        )
        for restaurant, count, rating, length, oldest, newest, age in bf.summarize(
            strict(data_dir)[1]
        )
    ]
    assert_same_rows(curation.ingest_strict_end_to_end(spark, data_dir), expected)


def test_replay_after_schema_change(spark, data_dir):
    def drop_valid_app_version(line: str) -> str:
        record = bf.parse_single_object(line) or {}
        has_valid_version = "appVersion" in record and bf.json_type(
            record["appVersion"]
        ) in ("string", "null")
        other_fields = [
            f"{json.dumps(key)}: {bf.as_written(value)}"
            for key, value in record.items()
            if key != "appVersion"
        ]
        return "{" + ", ".join(other_fields) + "}" if has_valid_version else line

    lines = {
        line[0]: drop_valid_app_version(line[-1])
        for line in read_table(data_dir, "review_lines")
    }
    rows_before_replay = {row[:2]: row for row in strict(data_dir)[1]}
    expected = [
        (
            *row,
            bf.day_of(row),
            {None: "added", row: "unchanged"}.get(
                rows_before_replay.get(row[:2]), "replaced"
            ),
        )
        for row in bf.strict_outcomes(lines, terms(data_dir))[1]
    ]
    assert_same_rows(curation.replay_after_schema_change(spark, data_dir), expected)
