"""The inputs of one ERP planning run: the chosen extracts, validated, and the clean master."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.allocation import Allocation
from allotment.sources.extracts import DEMAND, SUPPLY, extract_rows, finished_extracts
from allotment.sources.ingest import (
    classify_demand,
    classify_supply,
    demand_reason,
    typed_order_columns,
    typed_orders,
    typed_supply,
)
from allotment.sources.master import clean_customer_tiers, with_tiers
from allotment.sources.sinks import exists
from allotment.sources.snapshots import (
    latest_snapshot_path,
    read_customer_tiers_csv,
    read_demand_csv,
    read_supply_csv,
)
from allotment.sources.tables import CUSTOMER_TIERS, read_table


class ErpRun:
    """Validated inputs of a run over one demand extract and one supply extract.

    By default the newest finished extract of each table is used, or with ``recency`` the second newest and so
    on. Files are looked up when first used, so a job needs only the tables that it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        demand_file: str | None = None,
        supply_file: str | None = None,
        recency: int = 1,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._recency = recency
        self._files = {DEMAND: demand_file, SUPPLY: supply_file}

    def _file(self, table: str) -> str:
        if self._files[table] is None:
            finished = finished_extracts(self.spark, self.data_dir, table)
            if len(finished) < self._recency:
                raise FileNotFoundError(f"{len(finished)} finished extracts for {table}, {self._recency} needed")
            self._files[table] = finished[self._recency - 1]
        return self._files[table]

    @property
    def demand_file(self) -> str:
        return self._file(DEMAND)

    @property
    def supply_file(self) -> str:
        return self._file(SUPPLY)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return extract_rows(self.spark, self.data_dir, DEMAND, self.demand_file)

    @cached_property
    def raw_supply(self) -> DataFrame:
        return extract_rows(self.spark, self.data_dir, SUPPLY, self.supply_file)

    @cached_property
    def orders(self) -> DataFrame:
        return typed_orders(self.raw_orders)

    @cached_property
    def supply(self) -> DataFrame:
        return typed_supply(self.raw_supply)

    @cached_property
    def classified_orders(self) -> DataFrame:
        return classify_demand(self.raw_orders)

    @cached_property
    def classified_supply(self) -> DataFrame:
        return classify_supply(self.raw_supply)

    @cached_property
    def tiers_raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CUSTOMER_TIERS)

    @cached_property
    def master(self) -> DataFrame:
        return clean_customer_tiers(self.tiers_raw)

    @cached_property
    def enriched(self) -> DataFrame:
        return with_tiers(self.orders, self.master)

    @cached_property
    def tier_weeks(self) -> DataFrame:
        """Ordered units per (priority, week); customers are summed up before they are looked up in the master."""
        per_customer = self.orders.groupBy("customer_name", "week").agg(F.sum("quantity").alias("quantity"))
        tiered = with_tiers(per_customer, self.master)
        return tiered.groupBy("priority", "week").agg(F.sum("quantity").cast("bigint").alias("quantity"))

    def allocation(
        self,
        orders: DataFrame | None = None,
        supply: DataFrame | None = None,
        master: DataFrame | None = None,
        **options,
    ) -> Allocation:
        """An allocation over these inputs, any of them replaced by a stand-in."""
        return Allocation(
            self.orders if orders is None else orders,
            self.supply if supply is None else supply,
            self.master if master is None else master,
            **options,
        )

    @cached_property
    def base(self) -> Allocation:
        return self.allocation()


class CsvRun(ErpRun):
    """Validated inputs of a run over the newest CSV extracts of a folder and a customer master CSV."""

    def __init__(self, spark: SparkSession, snapshot_dir: str, master_csv: str) -> None:
        super().__init__(spark, snapshot_dir)
        self._master_csv = master_csv

    def _file(self, table: str) -> str:
        return latest_snapshot_path(self.spark, self.data_dir, table)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_demand_csv(self.spark, self.demand_file)

    @cached_property
    def raw_supply(self) -> DataFrame:
        return read_supply_csv(self.spark, self.supply_file)

    @cached_property
    def tiers_raw(self) -> DataFrame:
        if not exists(self.spark, self._master_csv):
            raise FileNotFoundError(self._master_csv)
        return read_customer_tiers_csv(self.spark, self._master_csv)


class PooledRun(ErpRun):
    """The orders, supply and customer masters of several order systems as inputs of one run.

    ``systems`` maps a name to each system's inputs; orders carry that name as ``source_table``. Master rows
    of all systems count as one list, so a customer whom two systems list differently is conflicting. A system
    without files of a kind adds no rows; ``FileNotFoundError`` when none has any.
    """

    def __init__(self, systems: dict[str, ErpRun]) -> None:
        self.systems = systems
        self.spark = next(iter(systems.values())).spark

    def _pooled(self, rows: str) -> DataFrame:
        found = []
        for name, run in self.systems.items():
            try:
                found.append(getattr(run, rows).withColumn("source_table", F.lit(name)))
            except FileNotFoundError:
                continue
        if not found:
            raise FileNotFoundError(f"no system has {rows}")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self._pooled("raw_orders")

    @cached_property
    def raw_supply(self) -> DataFrame:
        return self._pooled("raw_supply")

    @cached_property
    def tiers_raw(self) -> DataFrame:
        return self._pooled("tiers_raw").drop("source_table")

    @cached_property
    def orders(self) -> DataFrame:
        return self.raw_orders.where(demand_reason().isNull()).select(*typed_order_columns(), "source_table")

    @cached_property
    def base(self) -> Allocation:
        return self.allocation(ties=["source_table"])


def latest_file_sql(table_name: str, recency: int = 1) -> str:
    """DuckDB SQL naming the ``recency``-th newest finished extract of a table."""
    return f"""SELECT file_name FROM extract_runs
  WHERE table_name = '{table_name}' AND finished
  ORDER BY regexp_extract(file_name, '(\\d{{8}}_\\d{{6}})', 1) DESC NULLS LAST, file_name DESC
  LIMIT 1 OFFSET {recency - 1}"""


def erp_inputs_sql(recency: int = 1, factor_1: float | None = None, factor_2: float | None = None) -> str:
    """DuckDB CTEs over the raw tables: the chosen extracts, typed rows, clean master, enriched orders,
    weekly balance, cap, tier rates, customer pools and the order-level allocation ``report``.

    An independent statement of the same rules, used to check the Spark jobs.
    ``factor_1`` / ``factor_2`` scale the two components' delivery quantities (floored).
    """
    quantity = "trunc(quantity)::BIGINT"
    if factor_1 is not None or factor_2 is not None:
        f1 = 1.0 if factor_1 is None else factor_1
        f2 = 1.0 if factor_2 is None else factor_2
        quantity = (
            f"CASE WHEN product_type = 'Subcomponent_1' THEN floor(trunc(quantity)::DOUBLE * {f1!r})::BIGINT "
            f"WHEN product_type = 'Subcomponent_2' THEN floor(trunc(quantity)::DOUBLE * {f2!r})::BIGINT "
            f"ELSE trunc(quantity)::BIGINT END"
        )
    return f"""WITH
demand_file AS ({latest_file_sql('demand_data', recency)}),
supply_file AS ({latest_file_sql('supply_data', recency)}),
raw_orders AS (SELECT * FROM order_book WHERE source_file = (SELECT file_name FROM demand_file)),
raw_supply AS (SELECT * FROM component_receipts WHERE source_file = (SELECT file_name FROM supply_file)),
orders AS (
  SELECT week,
         coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%m/%d/%y'))::DATE AS delivery_date,
         order_id, Customer AS customer_name, product_type, trunc(quantity)::BIGINT AS quantity
  FROM raw_orders
  WHERE Customer IS NOT NULL AND week IS NOT NULL AND regexp_full_match(week, '\\d{{4}}-W\\d{{2}}')
    AND quantity IS NOT NULL AND quantity >= 0),
supply AS (
  SELECT week,
         coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%m/%d/%y'))::DATE AS delivery_date,
         product_type, {quantity} AS quantity
  FROM raw_supply
  WHERE week IS NOT NULL AND regexp_full_match(week, '\\d{{4}}-W\\d{{2}}') AND quantity IS NOT NULL AND quantity >= 0),
master_versions AS (
  SELECT Customer, count(*) AS n, any_value(Priority) AS p, any_value(Segment) AS s
  FROM (SELECT DISTINCT Customer, Priority, Segment FROM customer_tiers) GROUP BY Customer),
master AS (
  SELECT Customer AS customer_name, coalesce(p, 99)::INT AS priority, coalesce(s, 'Unknown') AS market_segment
  FROM master_versions WHERE n = 1),
enriched AS (
  SELECT o.*, coalesce(m.priority, 99)::INT AS priority, coalesce(m.market_segment, 'Unknown') AS market_segment
  FROM orders o LEFT JOIN master m USING (customer_name)),
balance AS (
  SELECT week,
    sum(CASE WHEN side = 's' AND product_type = 'Subcomponent_1' THEN quantity ELSE 0 END)::BIGINT AS supply_1,
    sum(CASE WHEN side = 's' AND product_type = 'Subcomponent_2' THEN quantity ELSE 0 END)::BIGINT AS supply_2,
    sum(CASE WHEN side = 'd' AND product_type = 'Advanced_Chip' THEN quantity ELSE 0 END)::BIGINT AS demand
  FROM (SELECT week, product_type, quantity, 's' AS side FROM supply
        UNION ALL SELECT week, product_type, quantity, 'd' AS side FROM orders)
  GROUP BY week),
cap AS (
  SELECT coalesce(least(sum(supply_1), sum(supply_2), 2 * sum(demand) - arg_min(demand, week)), 0)::BIGINT AS cap
  FROM balance),
tier_demand AS (
  SELECT priority, count(DISTINCT customer_name)::BIGINT AS customers, count(*)::BIGINT AS orders,
         sum(quantity)::BIGINT AS demand
  FROM enriched GROUP BY priority),
tier_rates AS (
  SELECT *, CASE WHEN demand > 0 THEN allocated::DOUBLE / demand ELSE 1.0 END AS fill_rate
  FROM (SELECT *, least(demand, greatest((SELECT cap FROM cap)
          - coalesce(sum(demand) OVER (ORDER BY priority ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0))::BIGINT AS allocated
        FROM tier_demand)),
pools AS (
  SELECT c.*, floor(c.units::DOUBLE * r.fill_rate)::BIGINT AS pool
  FROM (SELECT priority, customer_name, any_value(market_segment) AS market_segment, count(*)::BIGINT AS orders,
               sum(quantity)::BIGINT AS units
        FROM enriched GROUP BY priority, customer_name) c
  JOIN tier_rates r USING (priority)),
queue AS (
  SELECT e.*, p.pool,
    row_number() OVER q AS position,
    coalesce(sum(e.quantity) OVER (q ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS units_before
  FROM enriched e JOIN pools p USING (priority, customer_name)
  WINDOW q AS (PARTITION BY e.priority, e.customer_name ORDER BY e.week, e.order_id, e.delivery_date NULLS LAST, e.quantity)),
report AS (
  SELECT week, order_id, customer_name, market_segment, priority, quantity,
         least(quantity, greatest(pool - units_before, 0))::BIGINT AS allocated_qty,
         CASE WHEN least(quantity, greatest(pool - units_before, 0)) = quantity THEN 'Full'
              WHEN least(quantity, greatest(pool - units_before, 0)) = 0 THEN 'Unfulfilled' ELSE 'Partial' END AS status
  FROM queue)
"""


ERP_INPUTS_SQL = erp_inputs_sql()
