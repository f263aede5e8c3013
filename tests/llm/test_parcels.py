"""Tests for shuffling batches of records (parcels) to many shards."""

import numpy as np
import pyarrow as pa

from carecorpus.llm.parcels import (
    FAN_OUT,
    PARCELS,
    ShuffleRoute,
    map_shards,
    stack_fields,
    concat_parcels,
    unpack_records,
)
from tests.support import collect_sorted_rows


def test_fan_out_is_bounded_for_any_shard_count():
    values = np.arange(100_000)
    for num_shards in (80, 50_000, 4_000_000):
        _, parcels = ShuffleRoute(num_shards).deal(
            stack_fields(values), values % num_shards
        )
        assert len(parcels) <= FAN_OUT
        assert sorted(unpack_records(pa.array(parcels), 1)[0]) == values.tolist()


def test_multi_hop_shuffle_routes_mixed_width_records_to_their_shards(table):
    route = ShuffleRoute(60, fan_out=4)
    values = np.arange(600)
    partitioned = [
        route.deal(stack_fields(batch), batch % 50) for batch in np.split(values, 3)
    ]
    partitioned.append(route.deal(stack_fields(values, -values), ~(values % 10)))
    parcels_df = table(list(zip(*concat_parcels(partitioned))), PARCELS).repartition(3)

    def extract_first_field(shard, parcels):
        field_values = unpack_records(parcels, 1)[0].view(np.int64)
        return [shard] * len(field_values), field_values

    routed_df = map_shards(
        extract_first_field, "shard int, number bigint", route.delivered(parcels_df)
    )
    assert collect_sorted_rows(routed_df) == sorted(
        (shard, n) for n in range(600) for shard in (n % 50, ~(n % 10))
    )
