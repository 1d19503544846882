"""How jobs move their data: what is shuffled, and by which keys, with all broadcasts off."""

import re

import pytest

from facetflow.operators import  quality
from facetflow.plans import queries
from facetflow.sources.tables import Tables


@pytest.fixture
def tables(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield Tables(spark, f"{data_dir}/sf0.001")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanges(df):
    """Input columns and arguments of every shuffle in the plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan)


def test_row_counts_are_exact(spark):
    rows = [(1, 0, k) for k in range(1, 70_000)] + [(1, 0, 5), (1, 0, 65_536), (1, 1, 5), (2, 0, 32_768), (2, 0, 32_769)]
    found = quality.positions_per_file(spark.createDataFrame(rows, "file_id long, sheet_index int, source_row int").repartition(5))
    assert sorted(map(tuple, found.collect())) == [(1, 70_002, 70_000), (2, 2, 2)]


def test_queries_agree_without_broadcasts(spark, tables):
    with_joins = {tuple(r) for r in queries.union_products(spark, tables.base_dir).collect()}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert with_joins == {tuple(r) for r in queries.union_products(spark, tables.base_dir).collect()}
