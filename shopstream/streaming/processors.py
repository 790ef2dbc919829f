"""Keyed state of streaming jobs whose result does not depend on the order of rows within a micro-batch.

Rows reach a processor in chunks and are folded into typed state one chunk at a time, so neither a busy key's micro-batch
nor its whole state is ever held in memory.  What arrives last is told by ``seq``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Rows returned at once.
CHUNK = 10_000


class OfferTable(StatefulProcessor):
    """Per user, the last-arriving row of a user table, which the user's purchases are looked up in as they come.

    Rows are (username, seq, is_user, value, deleted); the value of a purchase is its number."""

    OUTPUT = "seq long, username string, value string, number string"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.user = handle.getValueState("user", "seq long, value string, deleted boolean")
        self.waiting = handle.getListState("waiting", "seq long, number string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = latest = self.user.get() if self.user.exists() else None
        text = lambda value: value if isinstance(value, str) else None
        bought = False
        for chunk in rows:
            changes, buys = chunk[chunk["is_user"]], chunk[~chunk["is_user"]]
            if len(changes):
                last = changes.loc[changes["seq"].idxmax()]
                if latest is None or latest[0] < last["seq"]:
                    latest = (int(last["seq"]), text(last["value"]), bool(last["deleted"]))
            if len(buys):
                self.waiting.appendList([(int(seq), text(number)) for seq, number in zip(buys["seq"], buys["value"])])
                bought = True
        if latest is not before:
            self.user.update(latest)
        if bought:
            if latest is not None and not latest[2]:
                waiting = iter(self.waiting.get())
                while some := list(islice(waiting, CHUNK)):
                    seqs, numbers = zip(*some)
                    yield pd.DataFrame({"seq": seqs, "username": key[0], "value": latest[1], "number": numbers})
            self.waiting.clear()

    def close(self) -> None:
        pass
