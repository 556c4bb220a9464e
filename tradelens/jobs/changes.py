"""Applying the weekly company change files to the stored companies versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.jobs.store import SnapshotStore
from tradelens.operators.changes import apply_company_changes
from tradelens.sources.feeds import Parsed


def load_company_changes(store: SnapshotStore, changes: Parsed) -> DataFrame:
    """Write a new companies version for each change date, in date order.

    Each version is the previous version with that date's insert file and
    then its update file applied. The previous version is the latest one from
    before the change date, so a rerun writes the same versions again and
    never replaces the one it reads. Rejected change
    lines go to the quarantine. Returns the latest version.
    """
    dates = sorted(r[0] for r in changes.good.select("change_date").distinct().collect())
    store.write_quarantine(changes.bad)
    for day in dates:
        previous = store.version("companies", day - dt.timedelta(days=1))
        todays = changes.good.where(F.col("change_date") == F.lit(day))
        store.write_partition(apply_company_changes(previous, todays), "companies", day)
    latest = store.versions("companies")[-1]
    return store.version("companies", latest)
