from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from reviewsieve.llm.frames import filter_by_id
from reviewsieve.sources import storage
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import documents

SHUFFLE_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_id_keeps_skewed_keys_spread_across_partitions(spark, how):
    rows = [((None, 7, 1000 + n)[n % 3], f"text {n}") for n in range(900)]
    filter_ids = [None, 1002, 1005, 5]
    docs = documents(spark, rows)
    with storage.session_defaults(spark, SHUFFLE_JOIN_CONFIG):
        filtered_df = filter_by_id(
            docs,
            create_df(spark, zip(filter_ids), "doc_id long"),
            "doc_id",
            how,
            crowded_above=100,
        )
        actual = collect_rows(
            filtered_df.select("doc_id", "text", spark_partition_id())
        )
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in actual],
        [row for row in rows if (row[0] in filter_ids) == (how == "left_semi")],
    )
    assert (
        len({partition_id for doc_id, _, partition_id in actual if doc_id in (None, 7)})
        == 3
    )
