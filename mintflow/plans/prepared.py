"""What many models need of transactions and messages, stored once for all of them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from mintflow.functions import json
from mintflow.operators import writes
from mintflow.plans.users import MESSAGE_FIELDS
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec


@contextmanager
def prepared_sources(src: Sources, folder: str, spec: ChainSpec = HUB) -> Iterator[Sources]:
    """``src`` with successful transactions in buckets by ``tx_id``, and with the bodies of the models' messages parsed.

    Joins on ``tx_id`` then move only the facts, and no body is parsed again.  Repeated
    rows are kept.  ``folder`` must be new.  The buckets are a table of the session's
    catalog until the context ends; run what reads them inside it.
    """
    spark = src.spark
    kinds = (spec.mint_msg_old, spec.burn_msg_old, spec.send_msg, spec.transfer_msg, spec.lock_msg, spec.unlock_msg, spec.claim_msg)
    raw = src.tx_messages.where(F.col("message_type").isin(*kinds))
    others = [c for c in raw.columns if c != "message"]
    messages = writes.write_table(json.with_doc(raw, "message", MESSAGE_FIELDS, *others, name="message"), os.path.join(folder, "tx_messages"))

    name, buckets = f"successes_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    done = src.transactions.where("tx_code = 0").select("tx_id", "block_height", "block_timestamp", "tx_code")
    done.repartition(buckets, "tx_id").write.bucketBy(buckets, "tx_id").sortBy("tx_id").option(
        "path", os.path.join(folder, "successes")).format("parquet").saveAsTable(name)
    try:
        yield src.with_stored(tx_messages=messages, transactions=spark.table(name))
    finally:
        spark.sql(f"DROP TABLE {name}")
