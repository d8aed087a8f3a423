"""Alerts for well-vegetated sites that are reported bare on their next visit.

Each site's state, its last accepted visit, is a row in a stored table. A micro-batch is evaluated
against that row with running aggregates, which unlike a per-key state function stay in the JVM and
can split a skewed site across tasks. All arrivals are stored too, so a site whose rows arrive out
of entry order can be reprocessed from its full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.functions.scores import total_cover
from fenscope.operators.frames import (
    derive_columns,
    max_row_per_key,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
    union_all,
)
from fenscope.operators.groups import Groups
from fenscope.runtime import checkpoint
from fenscope.schema import SITE
from fenscope.sources.store import Store

# Minimum total cover for a site to count as well vegetated.
WELL_VEGETATED_THRESHOLD = 3

ALERTS_TABLE = "vegetation_loss_alerts"
ARRIVALS_TABLE = "vegetation_arrivals"
LAST_ACCEPTED_TABLE = "last_accepted_visits"


def prepare_arrivals(visits: DataFrame) -> DataFrame:
    """Drop visits with a null site key or visit time and select the columns needed for alerting."""
    valid_visits = drop_null_rows(visits, *SITE, "visit_ts")
    return project(
        valid_visits, *SITE, "row_id", "visit_ts", "received_ts", total=total_cover()
    )


def filter_in_order_visits(arrivals: DataFrame) -> DataFrame:
    """Keep visits dated after all earlier arrivals for their site, adding the ``previous`` accepted visit.

    A null ``received_ts`` marks a visit carried over from earlier batches, which sorts first.
    """
    tiebreakers = "coalesce(~unix_micros(received_ts), 9223372036854775807) AS early, ~row_id AS low"
    latest_visit_agg = ("max", f"struct(visit_ts, {tiebreakers}, row_id, total)")
    with_previous = Groups.measure(arrivals, SITE).apply(
        arrivals,
        lambda windows, df: windows.with_preceding(
            df, ["received_ts", "row_id"], previous=latest_visit_agg
        ),
    )
    return with_previous.filter(
        "previous IS NULL OR visit_ts > previous.visit_ts"
    ).drop("received_ts")


def detect_vegetation_loss(accepted: DataFrame) -> DataFrame:
    """Return the accepted visits that report a previously well-vegetated site as bare."""
    return project(
        accepted.filter(f"total <= 0 AND previous.total >= {WELL_VEGETATED_THRESHOLD}"),
        "row_id",
        *SITE,
        "visit_ts",
        previous_row_id="previous.row_id",
        previous_total="previous.total",
    )


def _union_with_history(store: Store, batch: DataFrame) -> DataFrame:
    """Union a batch with each site's state, or use the site's full history if its rows are out of order."""
    first_entries = summarise(batch, SITE, first_entry="min(entry)")
    states = derive_columns(
        store.read(LAST_ACCEPTED_TABLE).join(first_entries, list(SITE)),
        in_order="entry < first_entry",
    )
    states = checkpoint(states.drop("first_entry"))
    batch_with_state = union_all([batch, states.drop("in_order")])
    out_of_order_sites = states.filter("NOT in_order")
    if out_of_order_sites.isEmpty():
        return batch_with_state
    full_history = null_safe_join(
        store.read(ARRIVALS_TABLE), out_of_order_sites, SITE, "left_semi"
    )
    return null_safe_join(
        batch_with_state, out_of_order_sites, SITE, "left_anti"
    ).unionByName(full_history)


def update_alerts(store: Store, batch: DataFrame) -> None:
    """Upsert a micro-batch, update the alerts for its sites, then update their state.

    This order makes replays idempotent. Before the state update, a replay rewrites the same alerts;
    after it, the batch is treated as out of order and reprocessing gives the same alerts.
    An alert invalidated by an earlier entry is retracted.
    """
    arrivals = checkpoint(derive_columns(batch, entry="struct(received_ts, row_id)"))
    store.upsert(ARRIVALS_TABLE, arrivals, ["row_id"])
    if store.exists(LAST_ACCEPTED_TABLE):
        arrivals = checkpoint(_union_with_history(store, arrivals))
    accepted = checkpoint(filter_in_order_visits(arrivals.drop("entry")))
    bare_visit_ids = arrivals.filter("total <= 0 AND received_ts IS NOT NULL").select(
        "row_id"
    )
    store.upsert(ALERTS_TABLE, detect_vegetation_loss(accepted), bare_visit_ids)
    latest_visits = max_row_per_key(accepted.drop("previous"), SITE, ["visit_ts"])
    store.upsert(
        LAST_ACCEPTED_TABLE,
        latest_visits.join(summarise(arrivals, SITE, entry="max(entry)"), list(SITE)),
        SITE,
    )
