"""Scalability tests: connected-component grouping must not broadcast node tables via the driver."""

import pytest

from cardloom.operators import graphs
from cardloom.plans.catalog import links
from cardloom.workspace import materialize
from tests.helpers import assert_rows_equal, create_dataframe, get_executed_plan


@pytest.fixture
def plans(monkeypatch):
    def materialize_spy(df, label):
        executed_plans.append(get_executed_plan(df))
        return materialize(df, label)

    executed_plans = []
    for module in (graphs, links):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return executed_plans


def test_linked_ids_are_grouped_without_broadcast(spark, plans, monkeypatch):
    # Disable task-local graph contraction so that even a short chain takes several iterations.
    monkeypatch.setattr(graphs, "_contract", lambda edges_df, chunk_links: edges_df)
    rows = [(f"c{n}", str(n + offset)) for n in range(4) for offset in (0, 1)] + [
        ("alone", None)
    ]
    groups_df = links.group_linked_ids(
        create_dataframe(spark, "id string, multiverseId string", rows)
    )
    assert_rows_equal(
        groups_df, [(f"c{n}", "c0", 4) for n in range(4)] + [("alone", "alone", 1)]
    )
    assert len(plans) > 3 and not any(
        "Broadcast" in plan for plan in [*plans, get_executed_plan(groups_df)]
    )
