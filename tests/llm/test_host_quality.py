from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewsieve.llm import queries, queries_sql
from reviewsieve.llm.host_quality import (
    ANY_RULE,
    BetaPrior,
    extract_host,
    evaluate_quality_by_host,
)
from reviewsieve.llm.text_measures import MEASURES
from tests.helpers import assert_matches_sql, assert_same_rows, create_df, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def compute_expected_text_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force_on_edge_cases_and_random_text(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "é ", "😋\xa0#", "\n", "\r\n", " ", "<\x85"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40))), "a")
        for n in range(100, 700)
    ]
    rows += [
        (700, "a b c d e", "b"),
        (701, "a b c d e", "b"),
        (702, "a b c d e f\n" * 30_000, "b"),
    ]
    evaluated_df = evaluate_quality_by_host(documents(spark, rows)).documents
    expected = [
        (doc_id, source, *compute_expected_text_metrics(text))
        for doc_id, text, source in rows
    ]
    assert_same_rows(evaluated_df.select("doc_id", "host", *MEASURES), expected)


def test_host_failure_rates_filter_documents_beyond_base_rules(spark):
    """The hosts and their texts are synthetic."""
    texts = {
        "sound": generate_text(1, 40),
        "short": "too short",
        "symbols": f"{generate_text(2, 40)} ##### $$$",
    }
    hosts = {f"plain{n}": {"sound": 40, "short": n % 5} for n in range(40)}
    hosts["hot"] = {"sound": 900, "short": 30, "symbols": 3}
    hosts["spam"] = {"sound": 10, "short": 50}
    hosts["unlucky"] = {"sound": 1, "short": 2}
    hosts["shop"] = {"sound": 40, "symbols": 15}
    hosts[None] = {"sound": 1, "short": 50, "symbols": 20}
    doc_specs = [
        (host, kind)
        for host, kind_counts in hosts.items()
        for kind, count in kind_counts.items()
        for _ in range(count)
    ]
    result = evaluate_quality_by_host(
        documents(
            spark, [(n, texts[kind], host) for n, (host, kind) in enumerate(doc_specs)]
        )
    )

    def should_keep(host: str | None, kind: str) -> bool:
        return (
            kind != "short" and host != "spam" and (host, kind) != ("shop", "symbols")
        )

    assert_same_rows(
        result.documents.select("doc_id", "kept"),
        [(n, should_keep(*row)) for n, row in enumerate(doc_specs)],
    )

    counts = {
        host: (
            sum(kind_counts.values()) - kind_counts["sound"],
            sum(kind_counts.values()),
        )
        for host, kind_counts in hosts.items()
        if host
    }
    failures, sizes = np.array(list(counts.values())).T
    prior = BetaPrior.fit(
        np.mean(failures / sizes), np.var(failures / sizes, ddof=1), np.mean(1 / sizes)
    )
    assert result.priors[ANY_RULE] == pytest.approx(prior)
    posterior_rates = (failures + prior.mean * prior.strength) / (
        sizes + prior.strength
    )
    assert_same_rows(
        result.hosts.select("host", f"rates.{ANY_RULE}"),
        zip(counts, posterior_rates.tolist()),
    )


def test_fit_recovers_prior_from_hosts_of_unequal_size():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 100_000)
    rates = rng.binomial(sizes, rng.beta(2, 18, len(sizes))) / sizes
    assert BetaPrior.fit(
        rates.mean(), rates.var(ddof=1), np.mean(1 / sizes)
    ) == pytest.approx((0.1, 20), rel=0.05)


def test_extracts_host_from_url(spark):
    urls = {
        "https://WWW.Example.org./a?b": "example.org",
        "http://shop.example:80": "shop.example",
        "a b": None,
    }
    actual = create_df(spark, zip([*urls, None]), "url string").select(
        "url", extract_host("url")
    )
    assert_same_rows(actual, [*urls.items(), (None, None)])


def test_empty_input_returns_no_rows(spark):
    result = evaluate_quality_by_host(documents(spark, []))
    assert collect_rows(result.documents) == collect_rows(result.hosts) == []


def test_query_matches_reference_sql_and_keeps_most_documents_passing_base_rules(
    spark, larger_sample_dir
):
    result = queries.quality_verdicts(spark, larger_sample_dir)
    view_sql = f"CREATE VIEW documents AS FROM '{larger_sample_dir}/documents.parquet';"
    assert_matches_sql(
        result.select(*result.columns[:7]),
        larger_sample_dir,
        view_sql + queries_sql.TEXT_MEASURES,
    )
    outcomes = Counter(collect_rows(result.select("base_failed", "kept")))
    assert (
        outcomes[True, True] == 0 < outcomes[True, False]
        and outcomes[False, False] < 0.02 * outcomes[False, True]
    )
