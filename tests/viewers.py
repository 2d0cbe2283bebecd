"""Synthetic viewer events for tests, and a sequential reference implementation of sessionization."""

import copy
import json
import random
from datetime import UTC, datetime
from itertools import groupby

from winnowry.sources.sessions import ITEM_ENTRY_FIELDS, LIST_FIELDS

START_TS = 1_615_000_000

# Synthetic title ids that cover parsing, escaping and sorting edge cases.
TITLES = [
    "1",
    "10",
    "2",
    "11971e5",
    "a,b",
    "é",
    "{x}",
    "[1]",
    '"q"',
    "1.50",
    "=",
    "\\",
    " ",
    "\U0001f3ac",
    "～",
]


def make_event_line(user, session, ts, event_type, **payload):
    created_at = datetime.fromtimestamp(ts, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps(
        {
            "user": user,
            "sessionID": session,
            "createdAt": created_at,
            "type": event_type,
            "payload": payload,
        }
    )


def to_log_rows(lines, first_id=1):
    received_at = datetime.fromtimestamp(START_TS, UTC)
    return [
        (line_id, "web-1", received_at, line)
        for line_id, line in enumerate(lines, start=first_id)
    ]


def random_log(seed, n_lines=400):
    """Generate log rows skewed to one user, with interleaved sessions, tied timestamps and two heavily duplicated lines."""
    rng = random.Random(seed)

    def random_titles():
        return rng.choices([*TITLES, None], k=rng.randrange(4))

    def random_line():
        offset = rng.randrange(120)
        item = rng.choice(TITLES)
        event_type, payload = rng.choice(
            [
                *[("Play", {"itemId": item, "marker": rng.randrange(100)})] * 4,
                ("Hover", {"item_id": item}),
                ("ItemPage", {"itemId": item}),
                ("AddToQueue", {"itemId": item}),
                ("Rate", {"itemId": item, "rating": rng.randint(0, 5)}),
                (
                    "WriteReview",
                    {"itemId": item, "rating": rng.randint(1, 5), "length": offset},
                ),
                (
                    "Home",
                    {
                        "popular": random_titles(),
                        "recommended": random_titles(),
                        "recent": random_titles(),
                    },
                ),
                ("Search", {"results": random_titles()}),
                ("Recommendations", {"recs": random_titles()}),
                (
                    "Account",
                    {
                        "subAction": "parentalControls",
                        "new": rng.choice(["kid", "adult", "Kid"]),
                    },
                ),
                (
                    rng.choice(
                        [
                            "Login",
                            "Logout",
                            "Queue",
                            "VerifyPassword",
                            "Stop",
                            "Ping",
                            "Rate",
                        ]
                    ),
                    {},
                ),
                (rng.choice(["Account", "Ping", "Ping"]), {"subAction": "changePlan"}),
            ]
        )
        session = "ABA"[offset // 40] if rng.random() < 0.95 else "C"
        return make_event_line(
            rng.choice("7777789"), session, START_TS + offset, event_type, **payload
        )

    lines = [random_line() for _ in range(n_lines)]
    lines += [
        make_event_line("7", "B", START_TS + 50, "Play", itemId="1", marker=5)
    ] * (n_lines // 4)
    lines += [
        make_event_line(
            "7", "A", START_TS + 9, "Account", subAction="parentalControls", new="kid"
        )
    ] * (n_lines // 8)
    rng.shuffle(lines)
    return to_log_rows(lines, first_id=2**33)


def _new_record(fact, run, segment, kid):
    key_fields = {
        "user_id": fact["user_id"],
        "run": run,
        "segment": segment,
        "session_id": fact["session_id"],
    }
    timestamps = {"start_ts": fact["ts"], "end_ts": fact["ts"]}
    return (
        key_fields
        | timestamps
        | {"kid": kid}
        | {name: [] for name in (*LIST_FIELDS, *ITEM_ENTRY_FIELDS)}
    )


def _apply_fact(record, fact):
    kind = fact["kind"]
    record["end_ts"] = fact["ts"]
    if kind in ITEM_ENTRY_FIELDS:
        entry = {
            name: fact[name]
            for name in ("item", "marker", "rating", "length")
            if fact[name] is not None
        }
        other_entries = [
            existing for existing in record[kind] if existing["item"] != fact["item"]
        ]
        record[kind] = sorted([*other_entries, entry], key=lambda e: e["item"])
    elif kind in LIST_FIELDS:
        record[kind] += [fact["item"]] if fact["items"] is None else fact["items"]
    elif kind != "parental":
        action_names = {
            "queue_view": "reviewedQueue",
            "verify": "verifiedPassword",
            "account": fact["detail"],
        }
        record["actions"].append(action_names.get(kind, kind))
    if kind in ("account", "verify"):
        record["kid"] = False


def replay_facts(facts):
    """Replay facts sequentially and return the final session records and a snapshot after each fact."""
    records, snapshots = [], []
    sorted_facts = sorted(
        facts,
        key=lambda f: (f["user_id"], f["ts"], f["session_id"], f["line_id"], f["kind"]),
    )
    for _, user_facts in groupby(sorted_facts, key=lambda fact: fact["user_id"]):
        run = 0
        for position, fact in enumerate(user_facts, start=1):
            if position == 1 or fact["session_id"] != records[-1]["session_id"]:
                run += 1
                records.append(_new_record(fact, run, 0, None))
            if fact["kind"] == "parental":
                records[-1]["kid"] = fact["detail"] != "kid"
                records.append(
                    _new_record(
                        fact, run, records[-1]["segment"] + 1, fact["detail"] == "kid"
                    )
                )
            _apply_fact(records[-1], fact)
            snapshots.append(copy.deepcopy(records[-1]) | {"position": position})
    return records, snapshots
