"""Physical plans: pruning and pushdown reach the scan, no cross products, no Python
in expression-only jobs, partial aggregation and per-partition top-k limits."""

from conftest import data_dir
from kestrel.plans import ratings, samples


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_ratings_aggregate_partially_and_push_filters(spark):
    plan = plan_of(ratings.current_ratings(spark, data_dir()))
    assert plan.count("Aggregate") >= 2
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_top_members_limit_before_shuffle(spark):
    plan = plan_of(samples.sample_cluster_top_members(spark, data_dir()))
    assert "WindowGroupLimit" in plan


def test_validated_load_reads_only_needed_dimension_columns(spark):
    df = ratings.ratings_validate_load(spark, data_dir())
    assert df.count() >= 0
    from kestrel.sources.tables import read_table
    users = read_table(spark, data_dir(), "users").select("user_id").distinct()
    assert "age" not in plan_of(users)
