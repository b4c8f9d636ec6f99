"""JDBC read options and the shared checkpoint folder."""

import pytest

from coachlens import schemas
from coachlens.session import checkpoint_dir, shared_path
from coachlens.sources.jdbc import custom_schema, read_jdbc


def test_custom_schema_declares_every_column():
    text = custom_schema(schemas.CRM_MEETINGS)
    assert text.startswith("id STRING, date_time_c TIMESTAMP_NTZ, customer_c STRING")
    assert text.count(",") == len(schemas.CRM_MEETINGS.fields) - 1


def test_unreachable_database_fails_before_any_output(spark):
    with pytest.raises(Exception):
        read_jdbc(spark, "jdbc:unknown://nowhere/db", "customers", schemas.CRM_CUSTOMERS,
                  partition_column="total_meetings_c", lower_bound=0, upper_bound=100,
                  num_partitions=4)


def test_shared_paths_live_under_the_session_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    assert shared_path(spark, "reports").startswith(base)
