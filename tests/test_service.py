"""Headways and arrivals on small made-up logs and lines."""

from __future__ import annotations

from modelrank.plans.service import headways, stop_passings, stops_ahead, usual_legs


def report(time: str, bus: int, trip: str, stop: str = "S") -> str:
    return "\t".join(["40.1", "-73.9", f"2014-08-01 {time}", str(bus), "10", "0", "IN_PROGRESS", "R", trip, "5", stop])


def test_headways_between_buses(spark):
    lines = [report("08:00:00", 1, "a"), report("08:01:00", 1, "a"), report("08:01:00", 1, "a"), report("08:11:00", 2, "b"),
             report("09:01:00", 3, "c"), report("09:01:00", 4, "d"), report("09:05:00", 5, "e", stop="T"), "broken"]
    log = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, src_file string, line string")
    rows = sorted((r.next_stop_id, r.hour, r.n_headways, r.mean_headway_s, r.mean_wait_s) for r in headways(stop_passings(log)).collect())
    assert rows == [("S", 8, 1, 600.0, 300.0), ("S", 9, 2, 1500.0, 1500.0)]
    assert headways(stop_passings(log.limit(0))).count() == 0


def test_arrivals_follow_the_usual_way_until_a_stop_repeats(spark):
    ways = [("a", "b", 10), ("a", "b", 20), ("a", "x", 1), ("b", "d", 7), ("b", "c", 5), ("c", "a", 3), ("d", "a", 1)]
    legs = usual_legs(spark.createDataFrame([("R", 0, *w) for w in ways], "route_id string, direction int, from_stop_id string, to_stop_id string, travel_time_s long"))
    buses = spark.createDataFrame([(1, "R", 0, "a", 100), (2, "R", 0, "x", 100), (3, "R", 1, "a", 100), (4, "R", 0, "d", 50)],
                                  "bus_id int, route_id string, direction int, stop_id string, last_seen long")
    rows = sorted((r.bus_id, r.stops_ahead, r.stop_id, r.eta_s) for r in stops_ahead(buses, legs).collect())
    assert rows == [(1, 1, "b", 15.0), (1, 2, "c", 20.0), (4, 1, "a", 1.0), (4, 2, "b", 16.0), (4, 3, "c", 21.0)]
    assert stops_ahead(buses, legs.limit(0)).count() == stops_ahead(buses.limit(0), legs).count() == 0
