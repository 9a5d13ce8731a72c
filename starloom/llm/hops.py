"""Shuffle small records in packed batches, using enough stages to keep the batches full.

A large corpus has millions of logical partitions. If a block sent a batch directly to each one,
every batch would hold about one record, and a record common to all blocks would reach its partition
once per block. Each stage (hop) therefore routes to at most ``FAN_OUT`` partition ranges, like one
pass of a radix sort. Each partition in a range receives batches from a subset of the senders,
combines equal records and forwards the result to narrower ranges. No intermediate partition
receives much more data than a final partition holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from starloom.llm import corpus

FAN_OUT = 4096


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of a shuffle into ``parts`` partitions, routed in ranges of size ``stride``."""

    parts: int
    stride: int

    def addresses(self, target_partitions: np.ndarray, sender: int) -> np.ndarray:
        """Return the next-hop partition IDs for records destined for ``target_partitions``.

        ``sender`` can be any evenly distributed integer that is stable across task retries.
        """
        return target_partitions // self.stride * self.stride + sender % self.stride


def plan_first_stage(partitions: int) -> ShuffleStage:
    """Return the first stage of the shortest plan whose ranges each nest in the prior stage's."""
    remaining = math.ceil(partitions / FAN_OUT)
    scale = 1
    while remaining > FAN_OUT:
        remaining = math.ceil(remaining / FAN_OUT)
        scale = scale * FAN_OUT
    return ShuffleStage(partitions, remaining * scale)


def multistage_shuffle(
    batches: DataFrame,
    address: str,
    hop: ShuffleStage,
    repack: Callable[[pa.Table, ShuffleStage], pa.Table],
) -> GroupedData:
    """Shuffle packed batches to their target partitions and group them by partition.

    The ``address`` column must already hold the partition IDs for ``hop``. ``repack`` takes the
    batches received by one partition and repacks them for the given stage.
    """
    grouped = corpus.group_by_partition(batches, address, hop.parts)
    if hop.stride == 1:
        return grouped
    next_hop = ShuffleStage(hop.parts, math.ceil(hop.stride / FAN_OUT))
    repacked = grouped.applyInArrow(
        lambda table: repack(table, next_hop), batches.schema
    )
    return multistage_shuffle(repacked, address, next_hop, repack)
