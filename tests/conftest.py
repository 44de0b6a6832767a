import os
import tempfile

import pytest
from pyspark.sql import SparkSession

FEED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "country",
    "status",
    "sales_channel",
    "note",
)

FEED_SCHEMA = "line_id bigint, file_name string, line_no int, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def make_feed(spark, rows, file_name="f1.csv"):
    """A feed frame from dicts of content values; line ids follow list order."""
    records = []
    for i, row in enumerate(rows):
        records.append(
            (
                row.get("line_id", i),
                row.get("file_name", file_name),
                row.get("line_no", i + 2),
                *[row.get(c) for c in FEED_COLUMNS],
            )
        )
    return spark.createDataFrame(records, FEED_SCHEMA)


def order(order_id="O-1", **values):
    """A valid order line; keyword arguments override single fields."""
    base = {
        "order_id": order_id,
        "order_date": "2024-09-17",
        "customer_id": "K0815",
        "product_id": "T-77",
        "product_name": "Oolong",
        "category": "Tea",
        "quantity": "4",
        "unit_price": "6.35",
        "country": "PT",
        "status": "completed",
        "sales_channel": "web",
        "note": None,
    }
    base.update(values)
    return base
