"""Queries that report how per-client jobs change the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators.relational.changes import union_with_label
from cartweave.plans import clients as jobs
from cartweave.plans.maintenance import store_facts_by_client
from cartweave.queries.season import AS_OF
from cartweave.sources.schemas import FACT_TABLES, PARTITION_COLUMNS, SCHEMAS
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Warehouse

# The largest client, used for dry runs of the jobs.
PILOT_CLIENT_ID = 5


def run_client_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition changes from a nightly run for the pilot client, then for all clients."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.execute(store_facts_by_client, "rehearsal")

    def run_and_report(run_number: int, client_id: int | None) -> DataFrame:
        run_id = f"rehearsal {run_number}"
        output_tables = warehouse.execute(
            jobs.run_client_jobs, run_id, client_id=client_id, run_time=AS_OF
        )
        return _build_partition_report(output_tables).select(
            F.lit(run_number).alias("run"), "*"
        )

    return run_and_report(1, PILOT_CLIENT_ID).union(run_and_report(2, None))


def offboard_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows exported and deleted per table when the pilot client is offboarded."""
    warehouse = Warehouse.scratch(spark, data_dir)
    input_tables = warehouse.tables()
    output_tables = warehouse.execute(
        jobs.offboard_client, "rehearsal", client_id=PILOT_CLIENT_ID
    )
    export_names = {
        name: jobs.get_export_table_name(PILOT_CLIENT_ID, name) for name in SCHEMAS
    }

    def count_rows(name: str) -> DataFrame:
        dfs_by_state = {
            "before": input_tables[name],
            "exported": output_tables[export_names[name]],
            "after": output_tables[name],
        }
        before_count, exported_count, after_count = (
            F.count_if(F.col("state") == state) for state in dfs_by_state
        )
        return union_with_label(
            {state: df.select() for state, df in dfs_by_state.items()}, "state"
        ).agg(
            before_count.alias("rows_before"),
            exported_count.alias("rows_exported"),
            (before_count - after_count).alias("rows_removed"),
            after_count.alias("rows_after"),
        )

    report = union_with_label(
        {
            name: count_rows(name)
            for name in export_names
            if export_names[name] in output_tables
        },
        "table_name",
    )
    return report.select("table_name", *report.columns[:-1])


def _build_partition_report(output_tables: Tables) -> DataFrame:
    fact_dfs = {
        name: output_tables.stored(name).written.select(PARTITION_COLUMNS[name])
        for name in FACT_TABLES
    }
    stored_rows = union_with_label(fact_dfs, "table_name").withColumn(
        "rows_stored", F.lit(1)
    )
    row_counts = output_tables.changed_partitions.unionByName(
        stored_rows, allowMissingColumns=True
    )
    client = F.col("client").alias("client_id")
    month = F.col("month").alias("month_start")
    agg_exprs = (
        F.zeroifnull(F.sum(c)).alias(c)
        for c in row_counts.columns
        if c.startswith("rows_")
    )
    return row_counts.groupBy("table_name", client, month).agg(*agg_exprs)
