"""Publishing to a topic kept as files."""

import pytest

from airlake.sources.topic import publish, read_topic


def refuse_bad():
    def send(key, value):
        if key == b"bad":
            raise ConnectionError("refused")

    return send


@pytest.fixture()
def messages(spark):
    # Made-up messages: one busy key, one that the broker refuses, and repeats.
    keys = ["busy"] * 60 + [f"k{i}" for i in range(30)] + ["bad"] * 5 + ["None", "None"]
    return spark.createDataFrame([(i, k.encode(), f"v{i % 80}".encode()) for i, k in enumerate(keys)], "poll_id long, key binary, value binary").repartition(7)


def test_refused_messages_are_lost_alone_and_offsets_have_no_gaps(spark, scratch, messages):
    for start in (0, 1):
        rows = publish(messages, f"{scratch}/topic", refuse_bad).collect()
        assert len(rows) == 97
        assert all((r["partition"] is None) == (r["offset"] is None) == (r["key"] == b"bad") == (not r["sent"]) for r in rows)
        sent = [r for r in rows if r["sent"]]
        places = {}
        for r in sent:
            places.setdefault(r["partition"], []).append(r["offset"])
        assert len({(r["key"], r["partition"]) for r in sent}) == len({r["key"] for r in sent})
        for offsets in places.values():
            assert sorted(offsets) == list(range(start * len(offsets), (start + 1) * len(offsets)))
    stored = read_topic(spark, f"{scratch}/topic").collect()
    assert sorted((r["key"], r["value"]) for r in stored) == sorted((r["key"], r["value"]) for r in sent * 2)
    assert len({(r["partition"], r["offset"]) for r in stored}) == 2 * 92


def test_without_a_broker_every_message_is_sent(spark, scratch, messages):
    assert publish(messages, f"{scratch}/topic").where("sent").count() == 97
    assert publish(messages.limit(0), f"{scratch}/topic").count() == 0
