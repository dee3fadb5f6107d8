from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, left, lit

from reviewsieve.llm import queries
from reviewsieve.llm.manifest import (
    ManifestLayout,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from tests.helpers import assert_same_rows, create_df, read_table, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS

# All rows are synthetic.
EDGE_CASE_MANIFEST_ROWS = [
    (doc_id, "web", lang, None if text is None else len(text), text)
    for doc_id, text, lang in EDGE_CASE_ROWS
]
EDGE_CASE_MANIFEST_ROWS += [
    (30, None, "", 0, "-"),
    (31, "-", "𝄞", -1, "1:a"),
    (32, "", "￿", 5, "a"),
]


def table(spark, rows: list[tuple]):
    docs = create_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    ).repartition(3)
    return docs.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [
                *CONFLICTING_COLUMN_NAMES,
                "leaf",
                "route",
                "copies",
                "presented",
            ]
        ),
    )


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(level: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Build a Merkle tree in memory and return its root and each leaf's inclusion proof."""
    positions, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(level[start:position]),
                    "".join(level[position + 1 : start + arity]),
                )
            )
        level = [
            sha256(*level[start : start + arity])
            for start in range(0, len(level), arity)
        ]
        positions = [position // arity for position in positions]
    return level[0], proofs


def compute_expected_manifest(
    rows: list[tuple], arity: int = 2
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and an (id, leaf hash, subroot, proof) tuple for each row."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (members, *build_merkle_tree(list(map(leaf_of, members)), arity))
        for _, members in sorted(groups.items())
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in trees], arity
    )
    return root, [
        (row[0], leaf_of(row), subroot, proof + subroot_proof)
        for (members, subroot, proofs), subroot_proof in zip(trees, subroot_proofs)
        for row, proof in zip(members, proofs)
    ]


def compute_expected_audit(rows: list[tuple], audited_rows: list[tuple]) -> list[tuple]:
    (root, proof_rows), audited_leaves, expected = (
        compute_expected_manifest(rows),
        {row[0]: leaf_of(row) for row in audited_rows},
        [],
    )
    for doc_id, leaf, subroot, proof in proof_rows:
        computed_hash = audited_leaves[doc_id]
        for left_siblings, right_siblings in proof:
            computed_hash = sha256(left_siblings, computed_hash, right_siblings)
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                sha256(*map("".join, proof)),
                computed_hash,
                computed_hash == root,
            )
        )
    return expected


def collect_proofs(proofs_df) -> list[tuple]:
    rows = collect_rows(proofs_df.select("doc_id", "leaf", "subroot", "proof"))
    return [(*row[:3], [tuple(step.values()) for step in row[3]]) for row in rows]


@pytest.fixture(scope="module")
def odd_manifest(spark):
    return build_manifest(table(spark, EDGE_CASE_MANIFEST_ROWS))


def test_edge_cases_match_brute_force(odd_manifest):
    root, expected = compute_expected_manifest(EDGE_CASE_MANIFEST_ROWS)
    assert odd_manifest.root == root
    assert_same_rows(collect_proofs(odd_manifest.prove()), expected)


@pytest.mark.parametrize("arity, page_levels", [(2, 2), (3, 2)])
def test_multi_page_trees_match_brute_force_and_deduplicate_pages(
    spark, arity, page_levels
):
    rng = random.Random(arity)
    sizes = [1, 2, 3, 4, 5, 9, 10, 16, 17, 33]
    rows = [
        (rng.randrange(10**6), "web", f"lang {size}", 1, "a")
        for size in sizes
        for _ in range(size)
    ]
    rows += [(7, "web", "hot", 1, "the same row")] * 63
    manifest = build_manifest(
        table(spark, rows), ManifestLayout(arity=arity, page_levels=page_levels)
    )
    root, expected = compute_expected_manifest(rows, arity)
    assert manifest.root == root and len(manifest.pages) > 3
    assert_same_rows(collect_proofs(manifest.prove()), expected)
    page_size = arity**page_levels
    assert (
        manifest.pages[-1].count() <= sum(-(-size // page_size) for size in sizes) + 2
    )


def test_audit_distinguishes_valid_modified_and_unknown_rows(spark, odd_manifest):
    modified = [(4, "web", None, 3, text) for text in ("Two", "Six")]
    unknown = (99, "web", "a", 1, "new")
    audit = odd_manifest.audit(
        table(
            spark,
            [row for row in EDGE_CASE_MANIFEST_ROWS if row[0] != 4]
            + [*modified, unknown],
        )
    )
    actual = collect_rows(
        audit.select("presented", "copies", "verified", col("proof").isNotNull())
    )
    expected_valid = {
        (leaf_of(row), EDGE_CASE_MANIFEST_ROWS.count(row), True, True)
        for row in EDGE_CASE_MANIFEST_ROWS
        if row[0] != 4
    }
    first, second = sorted(map(leaf_of, modified))
    expected_invalid = [
        (first, 1, False, True),
        (second, 1, False, False),
        (leaf_of(unknown), 1, False, False),
    ]
    assert_same_rows(actual, [*expected_valid, *expected_invalid])


def test_stored_manifest_generates_proofs_for_selected_ids(
    spark, odd_manifest, tmp_path
):
    odd_manifest.write(str(tmp_path))
    stored = Manifest.read(spark, str(tmp_path))
    proofs_df = stored.prove(create_df(spark, [(5,), (None,), (99,)], "id long"))
    assert_same_rows(
        proofs_df.select("doc_id", compute_root_from_proof("leaf", "proof")),
        [(5, stored.root), (None, odd_manifest.root)],
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_MANIFEST_ROWS[:1]])
def test_empty_input_has_no_root_and_single_leaf_is_the_root(spark, rows):
    report = queries.manifest_audit(table(spark, rows), table(spark, rows))
    assert_same_rows(
        report, [(1, *[leaf_of(row)] * 3, sha256(), leaf_of(row), True) for row in rows]
    )


def test_audit_report_matches_brute_force(spark, sample_dir):
    docs = queries.load(spark, sample_dir, "documents")
    rows = [
        (n, source, lang, size, text)
        for n, text, lang, source, size in read_table(sample_dir, "documents")
    ]
    truncated_df = docs.withColumn("text", left("text", lit(3000)))
    expected = compute_expected_audit(rows, [(*row[:4], row[4][:3000]) for row in rows])
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(queries.manifest_audit(docs, truncated_df), expected)
