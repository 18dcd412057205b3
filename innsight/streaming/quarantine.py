"""Checks of source rows as they arrive, with running counts of the rejected ones."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.operators import quality
from innsight.operators.facts import BROADCAST_ROWS
from innsight.plans.quarantine import write_quarantine
from innsight.sources.extracts import snapshot
from innsight.sources.schemas import EXTRACT_TABLES, SOURCE_KEYS
from innsight.streaming.streams import WarehouseStream, rows_of

CHECKED = "_checked"


def having_keys(rows: DataFrame, wanted: DataFrame, keys: tuple[str, ...], most: int = BROADCAST_ROWS) -> DataFrame:
    """The rows whose key is among the wanted ones; nulls are equal to each other.

    The wanted keys are counted, and broadcast if they are at most ``most``. Spark's
    estimate would not do: of a stored batch, whose rows are very wide, it takes
    the keys for much smaller than they are.
    """
    wanted = F.broadcast(wanted) if wanted.count() <= most else wanted.hint("merge")
    same = reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys])
    return rows.alias("r").join(wanted.alias("w"), same, "left_semi")


class QuarantineStream(WarehouseStream):
    """Splits arriving rows into clean and rejected ones, batch by batch.

    A batch checks the keys it delivers and those that were rejected before,
    whose missing parents it may bring; other rows are not checked again. Each
    check writes a folder with both outcomes and the counts so far, and counts
    as done once its marker exists. What is checked follows from the landed rows
    alone, so a repeated batch or delivery counts nothing twice.
    """

    def process(self, batch: DataFrame, name: str) -> None:
        rows = self.store(batch, name)
        self.land(rows, name)
        self.check({t: rows_of(rows, t).select(*SOURCE_KEYS[t]) for t in EXTRACT_TABLES})

    def checks(self) -> list[str]:
        """The folders of all finished checks, oldest first."""
        names = self._fs.list_names(f"{self.warehouse}/{CHECKED}")
        return [f"{self.warehouse}/{n.partition('-')[2]}" for n in sorted(names, key=lambda n: int(n.partition("-")[0]))]

    def check(self, arrived: dict[str, DataFrame]) -> None:
        done = self.checks()
        landed = {t: self.landed(t).where(F.col("extracted_at").isNotNull()) for t in EXTRACT_TABLES}
        due = {}
        for table, keys in arrived.items():
            if done:
                rejected = self.spark.read.parquet(f"{done[-1]}/rows/{table}").where("size(rules) > 0")
                keys = keys.unionByName(rejected.select(*SOURCE_KEYS[table]))
            due[table] = snapshot(having_keys(landed[table], keys, SOURCE_KEYS[table]), SOURCE_KEYS[table], None)
        name = uuid.uuid4().hex[:12]
        counts = write_quarantine(self.spark, quality.flag_rejections(due, parents=landed), f"{self.warehouse}/{name}/rows")
        counts.write.parquet(f"{self.warehouse}/{name}/counts")
        self._fs.touch(f"{self.warehouse}/{CHECKED}/{len(done)}-{name}")

    def counts(self) -> DataFrame:
        """Rejected rows per table and rule after the last batch."""
        done = self.checks()
        if not done:
            return self.spark.createDataFrame([], "source_table string, rule string, rows long")
        return self.spark.read.parquet(f"{done[-1]}/counts")
