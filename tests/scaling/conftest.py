from threading import Lock

import pytest

from ledgerloom.sources.store import Transaction
from tests.support import configured, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_write = Transaction._write
    stdout_lock = Lock()

    def capture_plan(transaction, name, df, partition_by):
        with stdout_lock:
            plans[name] = get_physical_plan(df)
        return original_write(transaction, name, df, partition_by)

    monkeypatch.setattr(Transaction, "_write", capture_plan)
    return plans
