"""Document quality rules that also take the failure rates of the document's host into account.

Failures are counted per host and rule. Rates from a few documents are noisy, so each is shrunk towards the mean across
hosts: a beta prior is fitted to all hosts' rates, and each host is scored by its posterior mean. Only each text's
measures are stored and shuffled, never the text itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    try_parse_url,
    var_samp,
    when,
)

from reviewsieve.functions.columns import any_of
from reviewsieve.llm.frames import Workspace, salted_join
from reviewsieve.llm.text_measures import MEASURES, compute_text_measures

ANY_RULE = "any_rule"

# Bounds on prior strength, as an equivalent number of documents. The minimum stops a single document from determining
# a host's rate; the maximum lets a large host stand out even when all other hosts are alike.
_WEAKEST, _STRONGEST = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Named SQL failure conditions on the output of ``compute_text_measures``, plus host-level thresholds.

    Failing a ``base`` rule drops a document. ``signs`` are weak signals: they drop a document only if its host's rate
    for the same signal exceeds ``suspect_from`` times the mean across hosts. All of a host's documents are dropped if
    both its observed and its shrunk rate of failing any rule exceed ``reject_above``.
    """

    base: Mapping[str, str] = field(
        default_factory=lambda: {
            "too_short": "n_words < 10",
            "repetitive": "100 * n_repeat_words > 20 * n_words",
        }
    )
    signs: Mapping[str, str] = field(
        default_factory=lambda: {
            "many_symbols": "10 * n_symbols > n_words",
            "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
            "word_fragments": "word_chars < 3 * n_words",
        }
    )
    reject_above: float = 0.5
    suspect_from: float = 2.0


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates, given by its ``mean`` and ``strength`` (equivalent number of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(
        cls, mean: float | None, variance: float | None, mean_inverse_size: float | None
    ) -> BetaPrior:
        """Fit the prior by the method of moments, subtracting sampling noise from the variance of the hosts' rates."""
        mean = mean or 0.0
        if not variance or mean in (0.0, 1.0) or mean_inverse_size == 1.0:
            return cls(mean, _STRONGEST)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        return cls(
            mean,
            (
                min(max(1 / correlation - 1, _WEAKEST), _STRONGEST)
                if correlation > 0
                else _STRONGEST
            ),
        )

    def shrunk(self, failures: Column, doc_count: Column) -> Column:
        return (failures + self.mean * self.strength) / (doc_count + self.strength)


class QualityResult(NamedTuple):
    """``documents`` has one row per input row, ``hosts`` one row per host, and ``priors`` one entry per rule.

    Document rows hold ``doc_id``, ``host``, the text measures, ``failed_rules``, ``base_failed``, ``host_rate``,
    ``host_rejected`` and ``kept``. Host rows hold the number of ``documents``, the ``failures`` and shrunk ``rates``
    per rule, the ``rejected`` flag, and the weak signals that the host is flagged for (``suspect_of``).
    """

    documents: DataFrame
    hosts: DataFrame
    priors: dict[str, BetaPrior]


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without ``www.`` or a trailing dot, or null if it has no host."""
    return nullif(
        regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\d*\.|\.$", ""),
        lit(""),
    )


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityResult:
    """Compute text measures, score each host over all its documents, and flag which documents to keep.

    A null text is treated as empty and therefore too short; long texts are measured in full. Documents with a null host
    share no statistics, so only the base rules can drop them. Every duplicate row is counted, ids may be null or
    duplicated, and empty input gives empty output. Extra columns are ignored.
    """
    host_column = col(host) if isinstance(host, str) else host
    doc_measures = docs.select(
        col(id_column).alias("doc_id"),
        struct(host_column.alias("host")).alias("origin"),
        compute_text_measures(text_column).alias("measures"),
    )
    doc_measures = doc_measures.select(
        "doc_id", "origin", "measures.*", monotonically_increasing_id().alias("row")
    )
    workspace = Workspace(docs.sparkSession, "host_quality")
    doc_measures = workspace.save(doc_measures)

    conditions = {
        name: coalesce(expr(rule), lit(False))
        for name, rule in {**rules.base, **rules.signs}.items()
    }
    hosts, priors = _evaluate_hosts(
        doc_measures,
        {**conditions, ANY_RULE: any_of(conditions.values())},
        rules,
        workspace,
    )

    host_results = hosts.select(
        struct("host").alias("origin"),
        col("rates")[ANY_RULE].alias("host_rate"),
        "rejected",
        "suspect_of",
    )
    evaluated = salted_join(
        doc_measures, host_results, ["origin"], ["row"], "left"
    ).select(
        "*",
        _matching_condition_names(conditions).alias("failed_rules"),
        any_of([lit(False), *(conditions[name] for name in rules.base)]).alias(
            "base_failed"
        ),
        coalesce("rejected", lit(False)).alias("host_rejected"),
    )
    matches_host_signal = coalesce(
        arrays_overlap("failed_rules", "suspect_of"), lit(False)
    )
    is_kept = ~(col("base_failed") | col("host_rejected") | matches_host_signal)
    result_columns = [
        "failed_rules",
        "base_failed",
        "host_rate",
        "host_rejected",
        is_kept.alias("kept"),
    ]
    return QualityResult(
        evaluated.select("doc_id", "origin.host", *MEASURES, *result_columns),
        hosts,
        priors,
    )


def _evaluate_hosts(
    doc_measures: DataFrame,
    conditions: Mapping[str, Column],
    rules: QualityRules,
    workspace: Workspace,
) -> tuple[DataFrame, dict[str, BetaPrior]]:
    """Fit the priors and score each host. Hosts are weighted equally, so a very large one cannot dominate a prior."""
    doc_count = col("documents")
    failures = col("failures")
    by_host = doc_measures.filter(col("origin.host").isNotNull()).groupBy(
        col("origin.host").alias("host")
    )
    failure_counts = struct(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    observed_rates = {name: failures[name] / doc_count for name in conditions}
    hosts, moments = workspace.save_and_measure(
        by_host.agg(count("*").alias("documents"), failure_counts.alias("failures")),
        inverse_size=avg(1 / doc_count),
        **{f"mean of {name}": avg(rate) for name, rate in observed_rates.items()},
        **{
            f"variance of {name}": var_samp(rate)
            for name, rate in observed_rates.items()
        },
    )
    priors = {
        name: BetaPrior.fit(
            moments[f"mean of {name}"],
            moments[f"variance of {name}"],
            moments["inverse_size"],
        )
        for name in conditions
    }

    shrunk_rates = {
        name: prior.shrunk(failures[name], doc_count) for name, prior in priors.items()
    }
    suspect_conditions = {
        name: shrunk_rates[name] > rules.suspect_from * priors[name].mean
        for name in rules.signs
    }
    result_columns = {
        "rates": struct(*(rate.alias(name) for name, rate in shrunk_rates.items())),
        "rejected": least(shrunk_rates[ANY_RULE], observed_rates[ANY_RULE])
        > rules.reject_above,
        "suspect_of": _matching_condition_names(suspect_conditions),
    }
    return hosts.withColumns(result_columns), priors


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    ).cast("array<string>")
