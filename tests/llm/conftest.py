import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks: these tests compete with Spark's threads for CPU, so timings are unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    database=None,
)
settings.load_profile("untimed")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
