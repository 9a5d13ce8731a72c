"""A sales and shops star schema, small enough to trace through multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.config import DimensionTable, SemanticTable, SourceTable, StarConfig
from tests.helpers import FIRST, SECOND, create_df

SALES_SCHEMA = "id bigint, id_1 bigint, metric_1 double, partition_time string"
SHOPS_SCHEMA = "id bigint, code1 string, partition_time string"

CONFIG = StarConfig(
    dataset="shop",
    fact=SourceTable(name="sales"),
    dimensions=[DimensionTable(name="shops", foreign_key="id_1", alias="shop")],
    semantic_tables=[
        SemanticTable(name="by_shop", group_by=["shop.code1"]),
        SemanticTable(
            name="large",
            query="SELECT count(*) AS sales FROM IDENTIFIER(:wide_table) WHERE metric_1 > :floor",
            params={"floor": 1},
        ),
    ],
)


def make_shop_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return two hours of sales and shops data, with shop 1's code changing in the second hour."""
    return {
        "sales": create_df(
            spark,
            SALES_SCHEMA,
            (1, 1, 1.0, FIRST),
            (2, 2, 2.0, FIRST),
            (1, 1, 40.0, SECOND),
        ),
        "shops": create_df(
            spark,
            SHOPS_SCHEMA,
            (1, "old", FIRST),
            (2, "two", FIRST),
            (1, "new", SECOND),
        ),
    }
