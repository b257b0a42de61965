from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from phrasemill.runtime.frames import create_literal_df
from phrasemill.runtime.session import create_session, run_concurrently
from phrasemill.sources.sequence_files import DEFLATE, write_ngram_records
from phrasemill.sources.stop_lists import stopwords_of
from tests import corpora
from tests.tiny_corpus import BIGRAMS, STOP_WORDS, UNIGRAMS

pytest.register_assert_rewrite("tests.comparing")

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}
_FAILURE_KEY = pytest.StashKey[Exception | None]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Queries over a few rows finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": (
            "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
    }
    session = create_session("phrasemill-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""

    def set_conf(key: str, value: object) -> None:
        previous = spark.conf.get(key, None)
        stack.callback(
            partial(spark.conf.set, value=previous) if previous else spark.conf.unset,
            key,
        )
        spark.conf.set(key, value)

    with ExitStack() as stack:
        yield set_conf


@pytest.fixture
def for_all_cases(request, spark) -> Callable[[Callable[..., None]], None]:
    """Run ``check(**params)`` concurrently for all selected cases and report the current one.

    Query planning dominates the runtime on small inputs, so running cases in parallel saves minutes.
    """

    def capture_failure(
        check: Callable[..., None], case: pytest.Item
    ) -> Exception | None:
        try:
            return check(**case.callspec.params)
        except Exception as failure:
            return failure

    def run(check: Callable[..., None]) -> None:
        if _FAILURE_KEY not in request.node.stash:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            failures = run_concurrently(
                spark, [partial(capture_failure, check, case) for case in cases]
            )
            for case, failure in zip(cases, failures):
                case.stash[_FAILURE_KEY] = failure
        if failure := request.node.stash[_FAILURE_KEY]:
            raise failure

    return run


@pytest.fixture
def at_scale(setting) -> None:
    """Treat every table as large, so that small inputs exercise the cluster-scale code paths."""
    for key, value in LARGE_SCALE_CONF.items():
        setting(key, value)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, called as ``table(schema, rows)``."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the medium-sized sample corpus."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the corpus sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("awkward"), **corpora.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the two non-empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_files(spark, tmp_path_factory) -> tuple[str, str]:
    """Write the tiny corpus as multi-part SequenceFiles, compressing only the bigrams."""
    base_dir = tmp_path_factory.mktemp("tiny")
    for name, values, codec in (
        ("unigrams", UNIGRAMS, None),
        ("bigrams", BIGRAMS, DEFLATE),
    ):
        records = create_literal_df(
            spark, enumerate(values), "record_key bigint, value string"
        )
        write_ngram_records(records.coalesce(3), f"{base_dir}/{name}", codec)
    return f"{base_dir}/unigrams", f"{base_dir}/bigrams"


@pytest.fixture(scope="session")
def tiny_stop(spark) -> DataFrame:
    return stopwords_of(spark, STOP_WORDS)
