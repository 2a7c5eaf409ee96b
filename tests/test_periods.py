"""Test address validity periods against point-in-time addresses on an irregular registry."""

from datetime import timedelta
from itertools import pairwise

from streetledger.operators.addresses import node_addresses
from streetledger.operators.periods import build_address_history
from tests import tangle
from tests.support import collect_by_object_id, make_registry


def test_address_history_matches_point_in_time_addresses(spark):
    registry = make_registry(spark, tangle.tables())
    periods = sorted(build_address_history(registry).collect())
    for day in tangle.DATES[1] - timedelta(days=1), *tangle.DATES[1:4]:
        actual = [
            (r.objectid, r.address) for r in periods if r.valid_from <= day < r.valid_to
        ]
        expected = collect_by_object_id(
            node_addresses(registry.as_of(day)).dropna(subset="address"), "address"
        )
        assert actual == sorted(expected.items())
    for period, next_period in pairwise(periods):
        if period.objectid == next_period.objectid:
            assert (
                next_period.period_no == period.period_no + 1
                and period.valid_to <= next_period.valid_from
            )
            assert (period.valid_to, period.address) != (
                next_period.valid_from,
                next_period.address,
            )
