"""Check query results against SQL specs and validate plans on sample, edge-case and empty inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.compare import assert_matches_spec
from tillbook.queries.catalog import all_queries, has_specification

QUERIES = all_queries()

# Plans must not contain Cartesian products, nested loop joins or Python UDFs.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def query_checks(spark, start_cases, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    sc = spark.sparkContext
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        # Threads started by a query inherit its Spark local properties.
        if sc.getLocalProperty("test.inputs") == "awkward":
            assert_native_plan(df.select("*"))
        original_init(writer, df)

    def check_query(name: str, inputs: str) -> None:
        sc.setLocalProperty("test.inputs", inputs)
        options = {"database": inputs} if name == "publish_named_tables" else {}
        result_df = QUERIES[name](spark, data_dirs[inputs], **options)
        assert_native_plan(result_df)
        if has_specification(name):
            assert_matches_spec(result_df, name, data_dirs[inputs])
        else:
            result_df.collect()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield start_cases(test_query, check_query)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(query_checks, request, name, inputs):
    query_checks[request.node.name].result()


def test_only_estimation_and_sampling_queries_lack_specs():
    assert {name for name in QUERIES if not has_specification(name)} == {
        "approx_buyer_counts",
        "approx_frequent_values",
        "approx_key_profile",
        "approx_line_value_quantiles",
        "customer_segments",
        "daily_volume_anomalies",
        "estimate_placeholder_prices",
        "predict_missing_category",
        "quarantine_review_sample",
        "suggest_cleaning_rules",
    }
