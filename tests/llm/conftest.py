import pytest


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    """Use fewer shuffle partitions, since the test corpora are tiny and each Python task has a fixed overhead."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", 3)
