import os

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use few partitions for the tiny test corpora and disable automatic broadcast joins."""
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    configure({"spark.sql.leafNodeDefaultParallelism": 3})


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
