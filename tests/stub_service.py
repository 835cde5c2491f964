"""A stub message service for the service backend: canned messages in a folder, calls recorded as files.

All messages, ids and key paths here are made up for the tests.
"""

import datetime as dt
import fcntl
import json
import os


class StubClient:
    def __init__(self, folder):
        self.folder = folder

    def pull(self, subscription, max_messages):
        with open(os.path.join(self.folder, "lock"), "a+") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            with open(os.path.join(self.folder, "queue.json")) as f:
                queue = json.load(f)
            taken, rest = queue[:max_messages], queue[max_messages:]
            with open(os.path.join(self.folder, "queue.json"), "w") as f:
                json.dump(rest, f)
            with open(os.path.join(self.folder, "calls.log"), "a") as f:
                f.write(json.dumps(["pull", subscription, max_messages, len(taken)]) + "\n")
        return [(m["ack"], m["id"], m["data"].encode(), dt.datetime.fromtimestamp(m["t"], dt.timezone.utc)) for m in taken]

    def acknowledge(self, subscription, ack_ids):
        with open(os.path.join(self.folder, "calls.log"), "a") as f:
            f.write(json.dumps(["ack", subscription, sorted(ack_ids)]) + "\n")

    def extend(self, subscription, ack_ids, seconds):
        with open(os.path.join(self.folder, "calls.log"), "a") as f:
            f.write(json.dumps(["extend", subscription, sorted(ack_ids), seconds]) + "\n")

    def release(self, subscription, ack_ids):
        self.extend(subscription, ack_ids, 0)

    def close(self):
        pass


def make_client(settings):
    return StubClient(settings.raw["stubdir"])


class OvertakenClient(StubClient):
    """While it pulls, another attempt of the same task pulls and lands first."""

    def __init__(self, folder, overtake):
        super().__init__(folder)
        self.overtake = overtake

    def pull(self, subscription, max_messages):
        taken = super().pull(subscription, max_messages)
        self.overtake()
        return taken


class InterruptedClient(StubClient):
    """Ends before it has acknowledged anything."""

    def acknowledge(self, subscription, ack_ids):
        raise ConnectionError("made up for the test")


def fill(folder, n):
    os.makedirs(folder, exist_ok=True)
    msgs = [{"ack": f"ack-{i}", "id": str(1000 + i), "data": f"message {i}", "t": 1772409600 + i} for i in range(n)]
    with open(os.path.join(folder, "queue.json"), "w") as f:
        json.dump(msgs, f)


def calls(folder):
    path = os.path.join(folder, "calls.log")
    if not os.path.exists(path):
        return []
    with open(path) as f:
        return [json.loads(line) for line in f]


class StubPublisher:
    """Records published payloads and hands out sequential made-up ids."""

    def __init__(self, folder):
        self.folder = folder

    def publish(self, topic, payloads):
        with open(os.path.join(self.folder, "lock"), "a+") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            path = os.path.join(self.folder, "published.jsonl")
            n = sum(1 for _ in open(path)) if os.path.exists(path) else 0
            with open(path, "a") as f:
                for p in payloads:
                    f.write(json.dumps([topic, p.decode("utf-8", "replace")]) + "\n")
        return [str(900000 + n + i) for i in range(len(payloads))]

    def close(self):
        pass


def make_publisher(settings):
    return StubPublisher(settings["stubdir"])
