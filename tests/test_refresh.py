"""Test that batch refreshes publish the expected tables, preserve managed tables, and can be rerun."""

import csv

import pytest

from tests.books import build_valid_book
from tests.support import to_multiset, connect_duckdb
from tieout.investigations.duplicates import duplicate_sources
from tieout.jobs.layers import publish_layers
from tieout.reports.accounts import account_running_balance
from tieout.reports.workbench import account_detail


def test_republishing_layers_overwrites_tables(spark, tmp_path, dest):
    book = build_valid_book()
    book.unit(1, [1], [1], cycle="B0003")
    publish_layers(spark, book.write(tmp_path / "first"), dest, database="layers")
    assert (
        publish_layers(
            spark,
            build_valid_book().write(tmp_path / "second"),
            dest,
            database="layers",
        ).count()
        == 18
    )
    join_count_df = spark.sql("""
        SELECT count(*) FROM layers.fct_reconciliation
        JOIN staging__stg_accounts USING (account_id)
        LEFT JOIN intermediate__int_recon_rollup USING (account_id, batch_id)
    """)
    assert join_count_df.first()[0] == 18
    assert spark.sql("SHOW PARTITIONS layers.fct_payments").count() == 2


def test_publish_layers_does_not_overwrite_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_account")
    with pytest.raises(ValueError, match="would delete its data"):
        publish_layers(spark, build_valid_book().write(tmp_path), database="taken")
    assert spark.table("taken.dim_account").count() == 3
