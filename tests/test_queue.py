"""The download queue's state; the listed names are made up."""

import datetime as dt

from pyspark.sql import functions as F

from flashgrid.streaming.queue import listed_keys, merge_queue, queue_from_state

REMOTE = "SATA+LI-2-LFL--FD-ARC_{0}_{0}_{0}_0001_0000"
LOCAL = "SATA+LI-2-LFL--FD-BODY_{0}_{0}_{0}_0001_0001.nc"


def test_held_products_leave_the_state_after_a_while(spark):
    def listed(*rows):
        own = [((LOCAL if store == "local" else REMOTE).format(f"{day}000000"), store, dt.datetime.strptime(seen, "%Y%m%d")) for day, store, seen in rows]
        return listed_keys(spark.createDataFrame(own, "file_name string, store string, listed_at timestamp"))

    def days(state):
        # A local name offers every run of eight digits as a date.
        return {r.start_date: r.has_local for r in state.where("start_date LIKE '20250%' AND start_date < '20250400'").collect()}

    first = listed(("20250101", "remote", "20250101"), ("20250101", "local", "20250102"), ("20250105", "remote", "20250105"))
    state = merge_queue(first.limit(0), first)
    assert days(state) == {"20250101": True, "20250105": False}
    state = merge_queue(state, listed(("20250120", "remote", "20250120"), ("20250101", "remote", "20250120")))
    assert days(state) == {"20250101": True, "20250105": False, "20250120": False}
    state = merge_queue(state, listed(("20250301", "remote", "20250301")))
    assert days(state) == {"20250105": False, "20250120": False, "20250301": False}
    assert [r.start_date for r in queue_from_state(state).orderBy(F.col("start_date")).collect()] == ["20250105", "20250120", "20250301"]
