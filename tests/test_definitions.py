"""Reports worked out by hand from the small marketplace."""

from __future__ import annotations

from decimal import Decimal as D

from fixture import write_location
from marketlens.plans import jobs


def test_people_who_moved(spark, scratch):
    found = jobs.customer_state_migration(spark, write_location(spark, scratch)).collect()
    assert sorted(map(tuple, found)) == [("u1", "RJ", 1, 1, False), ("u1", "SP", 1, 1, True)]


def test_revenue_definitions(spark, scratch):
    found = jobs.revenue_definitions_report(spark, write_location(spark, scratch)).collect()
    assert sorted(map(tuple, found)) == [("canceled", D(0), D(0), D(20), D(0)), ("delivered", D(71), D(71), D(73), D(73)),
                                         ("shipped", D(40), D(0), D(44), D(0))]


def test_state_revenue_and_categories(spark, scratch):
    place = write_location(spark, scratch)
    # Orders by the buyer's state: SP has o1, o4 and o5; RJ has o2; MG has o3.
    states = {r.customer_state: (r[1], r[2]) for r in jobs.state_revenue(spark, place).collect()}
    assert states == {"SP": (3, D(75)), "RJ": (1, D(18)), "MG": (1, D(44))}
