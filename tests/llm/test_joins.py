import pytest
from pyspark.sql.functions import lit

from syncline.llm.joins import hint_lookup_join, stage_salted
from tests.llm.corpus import to_multiset, make_documents_df


def test_salting_spreads_identical_rows_and_is_stable_across_reads(spark):
    salted_df = stage_salted(make_documents_df(spark, [(1, "same", "a")] * 1_000))
    assert max(to_multiset(salted_df).values()) < 150
    assert to_multiset(salted_df.coalesce(1)) == to_multiset(salted_df)


@pytest.mark.parametrize(
    ("values_per_row", "join"),
    [(1, "BroadcastHashJoin"), (1_000, "ShuffledHashJoin"), (100_000, "SortMergeJoin")],
)
def test_join_strategy_depends_on_lookup_size(spark, values_per_row, join):
    joined_df = spark.range(5_000).join(
        hint_lookup_join(spark.range(1_000), lit(values_per_row)), "id", "left_anti"
    )
    assert (
        join in joined_df._jdf.queryExecution().executedPlan().toString()
        and joined_df.count() == 4_000
    )
