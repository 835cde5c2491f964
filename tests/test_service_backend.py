"""The service backend's call order against a stub client; no live service is involved."""

import os
import time

import pytest

from tests import stub_service

from msgstream.sources.source import register
from msgstream.sources.table import MessageTable


def test_each_pull_is_landed_before_it_is_acknowledged_and_replays_from_the_landing(spark, scratch):
    stub = f"{scratch}/stub"
    stub_service.fill(stub, 17)
    register(spark)
    opts = {
        "projectId": "proj", "subscriptionId": "sub", "jsonKey": "/made/up/key.json", "backend": "service",
        "maxMessages": "7", "numPartitions": "2", "path": f"{scratch}/landed",
        "clientFactory": "tests.stub_service:make_client", "stubDir": stub,
    }
    q = (spark.readStream.format("msgstream").options(**opts).load().writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(processingTime="200 milliseconds").start())
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline:
        if sum(c[3] for c in stub_service.calls(stub) if c[0] == "pull") >= 17 and len(q.recentProgress) >= 4:
            break
        time.sleep(0.5)
    time.sleep(1)
    q.stop()
    out = spark.read.parquet(f"{scratch}/out")
    assert sorted(r.messageId for r in out.collect()) == sorted(str(1000 + i) for i in range(17))
    assert out.select("messageId").distinct().count() == 17
    log = stub_service.calls(stub)
    acked = [a for c in log if c[0] == "ack" for a in c[2]]
    assert sorted(acked) == sorted(f"ack-{i}" for i in range(17))
    assert all(c[2] in (3, 4) for c in log if c[0] == "pull")
    landed = MessageTable(f"{scratch}/landed")
    assert landed.available() >= 17
    files = [f for f in landed.layout()]
    assert all(os.path.basename(f.path).startswith("part-") for f in files)


def test_publishing_from_executors_returns_confirmed_ids_once(spark, scratch):
    from msgstream.sources.service import publish_to_service

    stub = f"{scratch}/pub"
    os.makedirs(stub)
    df = spark.createDataFrame([(f"p{i}".encode(),) for i in range(25)], "payload binary").repartition(3)
    settings = {"clientFactory": "tests.stub_service:make_publisher", "stubDir": stub, "jsonKey": "/made/up/key.json"}
    ids = publish_to_service(df, "projects/made-up/topics/t", f"{scratch}/ids", settings, chunk=4)
    assert ids.count() == 25 and ids.select("message_id").distinct().count() == 25
    assert ids.count() == 25
    with open(f"{stub}/published.jsonl") as f:
        assert len(f.readlines()) == 25


def test_a_retried_task_reads_its_landing_and_pulls_nothing(scratch):
    from msgstream.sources.service import Pull, land_and_read
    from msgstream.sources.source import _Settings

    stub = f"{scratch}/stub2"
    stub_service.fill(stub, 9)
    settings = _Settings(
        {"projectId": "proj", "subscriptionId": "sub", "jsonKey": "/made/up/key.json", "backend": "service",
         "maxMessages": "6", "numPartitions": "2", "path": f"{scratch}/landed2",
         "clientFactory": "tests.stub_service:make_client", "stubDir": stub},
        "msgstream", None,
    )
    task = Pull(batch=0, part=1, share=3, settings=settings)
    first = [r for b in land_and_read(task) for r in b.column("messageId").to_pylist()]
    again = [r for b in land_and_read(task) for r in b.column("messageId").to_pylist()]
    assert first == again == ["1000", "1001", "1002"]
    log = stub_service.calls(stub)
    assert [c[0] for c in log] == ["pull", "ack", "ack"]
    assert log[1][2] == log[2][2] == ["ack-0", "ack-1", "ack-2"]


def _task(scratch, stub):
    from msgstream.sources.service import Pull
    from msgstream.sources.source import _Settings

    options = {
        "projectId": "proj", "subscriptionId": "sub", "jsonKey": "/made/up/key.json", "backend": "service", "maxMessages": "6",
        "numPartitions": "2", "path": f"{scratch}/landed", "clientFactory": "tests.stub_service:make_client", "stubDir": stub,
    }
    return Pull(batch=0, part=1, share=3, settings=_Settings(options, "msgstream", None))


def _ids(batches):
    return [i for b in batches for i in b.column("messageId").to_pylist()]


def test_what_an_overtaken_attempt_pulled_is_never_acknowledged(scratch, monkeypatch):
    from msgstream.sources import service

    stub = f"{scratch}/stub"
    stub_service.fill(stub, 9)
    task, plain, winner = _task(scratch, stub), service.client_for, []

    def overtake():
        monkeypatch.setattr(service, "client_for", plain)
        winner.extend(_ids(service.land_and_read(task)))

    monkeypatch.setattr(service, "client_for", lambda settings: stub_service.OvertakenClient(stub, overtake))
    assert _ids(service.land_and_read(task)) == winner == ["1003", "1004", "1005"]
    calls = stub_service.calls(stub)
    assert {a for c in calls if c[0] == "ack" for a in c[2]} == {"ack-3", "ack-4", "ack-5"}
    assert [c[2:] for c in calls if c[0] == "extend"] == [[["ack-0", "ack-1", "ack-2"], 0]]


def test_a_retry_acknowledges_what_an_interrupted_attempt_landed(scratch, monkeypatch):
    from msgstream.sources import service

    stub = f"{scratch}/stub"
    stub_service.fill(stub, 9)
    task = _task(scratch, stub)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(service, "client_for", lambda settings: stub_service.InterruptedClient(stub))
        service.land_and_read(task)
    assert _ids(service.land_and_read(task)) == ["1000", "1001", "1002"]
    assert [c for c in stub_service.calls(stub) if c[0] == "ack"] == [["ack", "projects/proj/subscriptions/sub", ["ack-0", "ack-1", "ack-2"]]]


def test_one_pull_per_subscription_lands_before_it_acknowledges(spark, scratch):
    from msgstream.sources.service import pull_subscriptions_once

    stubs = f"{scratch}/stub"
    stub_service.fill(stubs, 9)
    names = spark.createDataFrame([("projects/p/subscriptions/a",), ("projects/p/subscriptions/b",), ("projects/p/subscriptions/c",)], "subscription string")
    rows, pulled = pull_subscriptions_once(names, f"{scratch}/landed", lambda: stub_service.StubClient(stubs), max_messages=5)
    got = {(r.subscription, r.ack_id) for r in rows.collect()}
    assert pulled == len(got) == 9 and {a for _, a in got} == {f"ack-{i}" for i in range(9)}
    calls = stub_service.calls(stubs)
    assert sorted(c[3] for c in calls if c[0] == "pull") == [0, 4, 5]
    assert {(c[1], a) for c in calls if c[0] == "ack" for a in c[2]} == got
    assert len([c for c in calls if c[0] == "ack"]) == 2


@pytest.mark.parametrize("fails", [False, True])
def test_slow_landings_extend_the_deadline_and_failed_ones_release(scratch, monkeypatch, fails):
    from msgstream.sources import service

    stub = f"{scratch}/stub"
    stub_service.fill(stub, 9)
    task, land = _task(scratch, stub), service._land

    def slow(*args):
        time.sleep(0.3)
        if fails:
            raise OSError("made up for the test")
        land(*args)

    monkeypatch.setattr(service, "RENEW_EVERY_S", 0.1)
    monkeypatch.setattr(service, "_land", slow)
    ids = ["ack-0", "ack-1", "ack-2"]
    if fails:
        with pytest.raises(OSError):
            service.land_and_read(task)
    else:
        assert _ids(service.land_and_read(task)) == ["1000", "1001", "1002"]
    calls = [c for c in stub_service.calls(stub) if c[0] != "pull"]
    assert calls[0] == ["extend", "projects/proj/subscriptions/sub", ids, service.EXTEND_TO_S]
    assert calls[-1] == (["extend", "projects/proj/subscriptions/sub", ids, 0] if fails else ["ack", "projects/proj/subscriptions/sub", ids])


def _published(stub):
    with open(f"{stub}/published.jsonl") as f:
        return sorted(f.read().splitlines())


def test_a_stream_is_published_once_though_tasks_and_batches_run_again(spark, scratch):
    import pyarrow as pa

    from msgstream.sources.topic_sink import TopicWriter, published_ids

    stub = f"{scratch}/pub"
    os.makedirs(stub)
    register(spark)
    rows = spark.createDataFrame([(f"p{i}".encode(), i) for i in range(25)], "payload binary, n int").repartition(3)
    rows.write.parquet(f"{scratch}/in")
    options = {"clientFactory": "tests.stub_service:make_publisher", "stubDir": stub, "topic": "t", "path": f"{scratch}/ids", "chunk": "4"}
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    writer = stream.writeStream.format("msgstreamPublish").options(**options)
    for checkpoint in ("a", "b"):  # with a new checkpoint, every batch is replayed
        query = writer.option("checkpointLocation", f"{scratch}/{checkpoint}").start()
        query.processAllAvailable()
        query.stop()
        ids = published_ids(spark, f"{scratch}/ids").collect()
        assert len(_published(stub)) == len(ids) == len({r.message_id for r in ids}) == 25
        assert {r.payload for r in ids} == {f"p{i}".encode() for i in range(25)}

    batches = [pa.record_batch({"payload": pa.array([b"x%d" % i for i in range(10)], pa.binary())})]
    task = TopicWriter(options, ["payload"])
    assert [task.send(iter(batches), "7", 0).messages for _ in range(2)] == [10, 0]
    os.unlink(next(f"{scratch}/ids/batch=7/{f}" for f in os.listdir(f"{scratch}/ids/batch=7") if f.startswith("part-00000-000001")))
    assert task.send(iter(batches), "7", 0).messages == 4
    with pytest.raises(ValueError, match="payload is null"):
        task.send(iter([pa.record_batch({"payload": pa.array([None], pa.binary())})]), "8", 0)
