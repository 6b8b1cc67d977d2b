"""One dashboard refresh gives the same reports as the single-report jobs, for all and for one airport."""

from __future__ import annotations

import pytest
from helpers import rows_of

from tagtrail.plans import dashboard, inputs
from tagtrail.plans.dashboard import HUB_AIRPORT, build_dashboard


@pytest.fixture(scope="module")
def odd(test_data_root):
    return f"{test_data_root}/odd"


def test_all_airports(spark, odd):
    board = build_dashboard(inputs.bag_state(spark, odd), inputs.airport_locations(spark, odd))
    assert rows_of(board.delayed_lost_rate, True) == rows_of(dashboard.delayed_lost_rate(spark, odd), True)
    assert rows_of(board.status_distribution, True) == rows_of(dashboard.status_distribution(spark, odd), True)
    assert rows_of(board.airport_map_points, True) == rows_of(dashboard.airport_map_points(spark, odd), True)
    assert rows_of(board.airport_distribution, True) == rows_of(dashboard.airport_distribution(spark, odd), True)
    assert rows_of(board.airport_choices, True) == rows_of(dashboard.airport_choices(spark, odd), True)
    assert rows_of(board.located_bags) == rows_of(dashboard.located_bags(spark, odd))


def test_hub_selection(spark, odd):
    board = build_dashboard(inputs.bag_state(spark, odd), inputs.airport_locations(spark, odd), HUB_AIRPORT)
    assert rows_of(board.delayed_lost_rate) == rows_of(dashboard.delayed_lost_rate_at_hub(spark, odd))
    assert rows_of(board.status_distribution, True) == rows_of(dashboard.status_distribution_at_hub(spark, odd), True)
    assert rows_of(board.airport_map_points) == rows_of(dashboard.airport_map_points_at_hub(spark, odd))
    assert rows_of(board.located_bags) == rows_of(dashboard.located_bags_at_hub(spark, odd))
    # The shares and the choice list ignore the selection.
    assert rows_of(board.airport_distribution) == rows_of(dashboard.airport_distribution(spark, odd))
    assert rows_of(board.airport_choices) == rows_of(dashboard.airport_choices(spark, odd))
