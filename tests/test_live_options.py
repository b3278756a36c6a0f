"""Option mapping of the live sources (no broker or socket is opened)."""

from tidewater.sources.live import kafka_options


def test_kafka_options_map_consumer_settings():
    opts = kafka_options(
        "b1:9092,b2:9092,b3:9092",
        ["feed-text"],
        group_id="wordcount-main",
        auto_offset_reset="latest",
        consumer={"enable.auto.commit": "true", "value.deserializer": "x", "session.timeout.ms": 10000},
    )
    assert opts["subscribe"] == "feed-text"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.group.id"] == "wordcount-main"
    assert opts["kafka.session.timeout.ms"] == "10000"
    assert not any("deserializer" in k or "auto.commit" in k for k in opts)
