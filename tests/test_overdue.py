"""Waiting bookings that share one state."""

from __future__ import annotations

import pandas as pd

from starmart.streaming.overdue import _follow


class State:
    """Holds what a call leaves for the next one, as Spark does between micro-batches."""

    exists, hasTimedOut, get, wakes, passed = False, False, None, None, 0

    def getCurrentWatermarkMs(self):
        return self.passed

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        self.wakes = at


def test_one_call_follows_many_bookings():
    follow, state = _follow(10), State()
    first = pd.DataFrame([("a", 1, True), ("b", 2, True), ("b", 2, False), ("c", 3, True), ("a", 8, False), ("d", 20, True)], columns=["booking_id", "at_ms", "waits"])
    found = pd.concat(follow((0,), iter([first[:3], first[3:]]), state))
    assert sorted(found.itertuples(index=False, name=None)) == [("b", 2), ("c", 3)]
    assert state.get == (["d"], [20]) and state.wakes == 29
    state.passed = 20
    late_and_new = pd.DataFrame([("d", 15, True), ("e", 25, True), ("d", 31, False)], columns=first.columns)
    assert [r for f in follow((0,), iter([late_and_new]), state) for r in f["booking_id"]] == ["d"]
    state.passed, state.hasTimedOut = 35, True
    assert pd.concat(follow((0,), iter([]), state)).values.tolist() == [["e", 25]] and not state.exists
