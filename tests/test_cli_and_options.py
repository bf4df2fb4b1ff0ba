"""Command-line runner and broker option building."""

import pytest

from streamlens import cli
from streamlens.sources.topics import kafka_options


def test_kafka_options():
    assert kafka_options("b:9092", topic="company") == {
        "kafka.bootstrap.servers": "b:9092", "startingOffsets": "earliest", "subscribe": "company"}
    assert kafka_options("b:9092", topics=["topic_x1", "topic_x2"])["subscribe"] == "topic_x1,topic_x2"
    opts = kafka_options("b:9092", pattern="topic_x.*", starting_offsets="latest", max_offsets_per_trigger=1000)
    assert opts["subscribePattern"] == "topic_x.*" and opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    with pytest.raises(ValueError):
        kafka_options("b:9092", topic="a", pattern="b")


def test_cli_resolves_and_runs_a_job(spark, sf001, scratch):
    from streamlens.jobs import votes
    assert cli.resolve("votes.vote_daily_winner") is votes.vote_daily_winner
    with pytest.raises(SystemExit):
        cli.resolve("vote_daily_winner")
    cli.main(["votes.vote_daily_winner", sf001, "--out", f"{scratch}/winners"])
    assert spark.read.parquet(f"{scratch}/winners").count() == votes.vote_daily_winner(spark, sf001).count()


def test_publishing_jobs_hand_the_frame_to_the_broker_sink(spark, sf001, scratch):
    from streamlens.jobs import companies

    # With a broker address the job goes through Spark's Kafka sink; the
    # connector is not on this classpath, so reaching it is what is checked.
    with pytest.raises(Exception, match="(?i)kafka"):
        companies.topic_relay(spark, sf001, work=scratch, servers="localhost:1")
