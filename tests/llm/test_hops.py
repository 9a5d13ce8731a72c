"""Tests that the multistage shuffle routes records to partitions with bounded fan-out and fan-in."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import hops
from starloom.llm.hops import FAN_OUT, multistage_shuffle, plan_first_stage
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    "parts", [1, FAN_OUT, FAN_OUT + 1, FAN_OUT**2, FAN_OUT**2 + 1, 10**8]
)
def test_fan_out_per_sender_is_bounded(parts):
    target_partitions = np.random.default_rng(0).integers(parts, size=200_000)
    shuffle_keys = np.unique(
        plan_first_stage(parts).addresses(target_partitions, sender=12_345)
    )
    assert min(parts, FAN_OUT // 2) <= len(shuffle_keys) <= FAN_OUT


def test_intermediate_stages_combine_records_across_senders(spark, monkeypatch):
    def build_shuffle_table(target_partitions, stage, sender):
        return pa.table(
            {
                "address": stage.addresses(target_partitions, sender),
                "home": target_partitions,
            }
        )

    def combine(table, stage):
        return build_shuffle_table(
            np.unique(table["home"]), stage, table["address"][0].as_py()
        )

    monkeypatch.setattr(hops, "FAN_OUT", 3)
    stage = plan_first_stage(11)
    map_output = pa.concat_tables(
        build_shuffle_table(np.arange(11), stage, sender) for sender in range(60)
    )
    shuffled = multistage_shuffle(
        spark.createDataFrame(map_output.combine_chunks()), "address", stage, combine
    )
    actual = shuffled.agg({"home": "avg", "*": "count"}).select(
        "address", "avg(home)", "count(1)"
    )
    assert_rows_equal(
        actual, [(partition, float(partition), 2) for partition in range(11)]
    )
