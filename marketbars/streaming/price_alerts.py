"""Price alerts from the tick feed as a checkpointed stream.

An alert is delivered once, to the table ``price_alerts``, when no tick can change it any
more: at the end of a complete feed or, with ``lateness`` set, once it ended more than five
minutes before the newest tick time seen minus ``lateness``. A delivered alert stays as it
is: whatever a rerun or a tick beyond the bound finds in its time is not delivered again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import ntz_literal
from marketbars.operators.price_alerts import BLOCK_MINUTES, price_alerts
from marketbars.operators.ticks import dedup_ticks
from marketbars.streaming.staged_ticks import StagedTickStream

REACH = dt.timedelta(minutes=BLOCK_MINUTES)
OPEN_SINCE = "price_alerts_open_since"


class PriceAlertStream(StagedTickStream):
    def _open_ticks(self) -> DataFrame:
        """Staged ticks that alerts not yet delivered can depend on."""
        ticks, since = self.staged_ticks(), self.warehouse.note(OPEN_SINCE)
        if since:
            since = dt.datetime.fromisoformat(since)
            ticks = ticks.where((F.col("day") >= F.lit(since.date())) & (F.col("ts") >= ntz_literal(since)))
        return dedup_ticks(ticks.drop("day"))

    def _deliver(self, alerts: DataFrame) -> None:
        new, old = alerts.alias("new"), self.warehouse.read("price_alerts").alias("old")
        same_time = (F.col("new.started") <= F.col("old.ended")) & (F.col("new.ended") >= F.col("old.started"))
        fresh = new.join(old, (F.col("new.symbol") == F.col("old.symbol")) & same_time, "left_anti")
        if not fresh.isEmpty():
            self.warehouse.append("price_alerts", fresh)

    def finalize(self) -> None:
        """Deliver every alert that was not delivered yet."""
        self._deliver(price_alerts(self._open_ticks()))

    def _close_until(self, horizon: dt.datetime, arrived: DataFrame) -> None:
        alerts = price_alerts(self._open_ticks()).checkpoint()
        settled = F.col("ended") < ntz_literal(horizon - REACH)
        self._deliver(alerts.where(settled))
        first_open = alerts.where(~settled).agg(F.min("started")).first()[0]
        self.warehouse.set_note(OPEN_SINCE, (min(first_open or horizon, horizon) - REACH).isoformat())
