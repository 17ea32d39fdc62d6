"""The loose JSON feed as part of the stored collections.

Accepted documents are appended to a copy of the four collections that the library keeps, each once;
the others go to the quarantine. The extended collections are then ingested like any export.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia import schemas
from emporia.plans.ingest import COLLECTIONS, append_new, ingest
from emporia.plans.warehouse import Warehouse
from emporia.sources.documents import coerce


def append_documents(store: Warehouse, documents: DataFrame) -> DataFrame:
    """Append the accepted documents that ``store`` lacks to its collections; returns the rejected ones.

    ``store`` has the tables of ``schemas.COLLECTION_TABLES``, in which ``from_feed`` marks rows of documents. Appending
    the same documents again changes nothing. Rejected are documents that do not convert or break a rule, and those
    whose collection is none of the four names.
    """
    accepted = []
    for c in COLLECTIONS:
        typed = coerce(documents, c).where("ok").withColumn("from_feed", F.lit(True))
        append_new(store, c, typed, ["_id", "from_feed"])
        accepted.append(typed.select("_id"))
    store.commit()
    return documents.join(reduce(DataFrame.unionByName, accepted), "_id", "left_anti")


def collections(store: Warehouse) -> dict[str, DataFrame]:
    """The stored collections for an ingest. A document comes right after a row that has the same _id."""
    place = F.when(F.col("from_feed"), F.concat("_id", F.lit("~"))).otherwise(F.col("_id"))
    return {c: store.read(c).withColumn("_id", place).drop("from_feed") for c in COLLECTIONS}


def ingest_with_feed(wh: Warehouse, store: Warehouse, documents: DataFrame, run_ts: dt.datetime, run_date: dt.date) -> None:
    """Append the feed to the stored collections, load them, and quarantine rejected documents, in one commit of ``wh``."""
    rejected = append_documents(store, documents)
    rows = rejected.select("collection", "_id", F.lit(None).cast("string").alias("entity_key"),
                           F.array(F.lit("body")).alias("failed_fields"), F.lit(run_ts).cast("timestamp").alias("loaded_at"))
    ingest(wh, collections(store), run_ts, run_date, rejects=rows)


def store_collections(store: Warehouse, frames: dict[str, DataFrame]) -> None:
    """A copy of the exported collections, which documents can be appended to."""
    for c in COLLECTIONS:
        store.stage_replace(c, frames[c].withColumn("from_feed", F.lit(False)))
    store.commit()
