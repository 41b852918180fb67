"""A stored allocation report that is brought up to date customer by customer.

A run changes the report rows of a customer only if the customer's orders, tier, segment or pool changed. The store
keeps these facts for each customer in an index, and beside them the name of the run that wrote the customer's rows.
An update allocates the orders of changed customers alone and writes their rows; the rows of all others stay where
they are.

The index is written last. A run that stops before has changed nothing for readers, and its leftovers are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.allocation import REPORT_COLUMNS, Allocation
from allotment.operators.sharing import report_of_pools
from allotment.session import checkpointed, dealt
from allotment.sources.sinks import list_names, new_version, read_current, write_version

CHANGE_COLUMNS = [*REPORT_COLUMNS, "change", "copies"]
FACTS = ["priority", "market_segment", "pool", "orders", "units", "checksum", "second_checksum"]


def customer_facts(run: Allocation) -> DataFrame:
    """Per customer, all that its report rows depend on; sums of row hashes stand for its order rows."""
    row = [F.col("week"), F.col("order_id"), F.coalesce(F.col("delivery_date").cast("string"), F.lit("")), F.col("quantity")]
    own = run.orders.groupBy("customer_name").agg(
        F.sum(F.xxhash64(*row).cast("decimal(20,0)")).alias("checksum"),
        F.sum(F.xxhash64(F.lit("second"), *row).cast("decimal(20,0)")).alias("second_checksum"),
    )
    pools = run.pools.select("customer_name", "priority", "market_segment", "pool", F.col("rows").alias("orders"), "units")
    return pools.join(own, "customer_name")


def orders_to_allocate(run: Allocation, facts: DataFrame, changed: DataFrame) -> DataFrame:
    """The orders of changed customers, picked only if that spares at least half of all orders.

    Else all orders are returned, as a shuffle to pick some would cost more than it saves. Their report leaves out the rest.
    """
    every, some = (rows.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0] for rows in (facts, changed))
    if 2 * some > every:
        return run.orders
    return run.orders.join(changed.select("customer_name").hint("shuffle_hash"), "customer_name", "left_semi")


class StoredReport:
    """The report kept under ``root``: the folders ``index`` and ``changes``, and ``rows`` with a folder for each run.

    The first run has no ``changes``: all of its rows are new.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _index(self) -> DataFrame | None:
        return read_current(self.spark, f"{self.root}/index") if list_names(self.spark, f"{self.root}/index") else None

    def _rows(self, owners: DataFrame) -> DataFrame:
        """The stored rows of some customers of the index; only folders that hold any are read."""
        runs = [r.run for r in owners.select("run").distinct().collect()]
        rows = self.spark.read.option("basePath", f"{self.root}/rows").parquet(*[f"{self.root}/rows/v={run}" for run in runs])
        return rows.join(owners.select("customer_name", F.col("run").alias("v")), ["customer_name", "v"]).select(*REPORT_COLUMNS)

    def report(self) -> DataFrame:
        """The report as of the last finished update."""
        return self._rows(self._index())

    def update(self, run: Allocation) -> DataFrame:
        """Store the report of ``run``; returns each row that now occurs more or less often, and by how many ``copies``."""
        facts = checkpointed(customer_facts(run))
        index = self._index()
        version = new_version()
        if index is None:
            stale, new = None, facts
            kept = facts.limit(0).withColumn("run", F.lit(version))
        else:
            same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("customer_name", *FACTS)]
            matched = index.alias("old").join(facts.alias("new"), F.expr("old.customer_name = new.customer_name"))
            for condition in same:
                matched = matched.where(condition)
            kept = checkpointed(matched.select("old.*"))
            stale = checkpointed(index.join(kept, "customer_name", "left_anti"))
            new = checkpointed(facts.join(kept, "customer_name", "left_anti"))
        orders = orders_to_allocate(run, facts, new)
        folder = write_version(report_of_pools(orders, new), f"{self.root}/rows", version)
        counted = self.spark.read.parquet(folder).select(*REPORT_COLUMNS, F.lit(1).alias("n"))
        if stale is not None and not stale.isEmpty():
            counted = counted.unionByName(self._rows(stale).withColumn("n", F.lit(-1)))
        n = F.sum("n")
        changes = dealt(counted, *REPORT_COLUMNS).groupBy(*REPORT_COLUMNS).agg(
            F.when(n > 0, "insert").otherwise("delete").alias("change"), F.abs(n).cast("bigint").alias("copies")
        ).where("copies > 0")
        if index is not None:
            changes = self.spark.read.parquet(write_version(changes, f"{self.root}/changes", version))
        owners = facts.join(new.select("customer_name"), "customer_name", "left_semi").withColumn("run", F.lit(version))
        write_version(kept.unionByName(owners), f"{self.root}/index", version)
        return changes
