"""A small edge-case dataset for query tests. All text, including malformed text, is synthetic.

The data is skewed: one topic, one user, one parent message and one text each account for about
a third of the rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import timestamp_at

STOP_WORDS = ["the", "a", "of", "t", "don", "isn't"]
COMMON_WORDS = ["today", "nice", "very_much", "42"]
TOPIC_WORDS = {
    "cats": ["purr", "whisker", "tail", "nap"],
    "Cats": ["purr", "whisker", "musical", "stage"],
    "dögs": ["bark", "tail", "leash", "café"],
    "news.world": ["vote", "storm", "½", "price"],
    'say "hi"': ["hello", "wave", "stage"],
    "": ["void", "nap"],
}
EDGE_CASE_TEXTS = [
    "",
    "THE of a!",
    "🔥🔥",
    "Café ta​il, don’t\tbark\nnice",
    "púrr x² purr purr purr purr",
    "日本語 unheard",
    "everywhere",
    "orphaned",
    "broken textual",
]
MALFORMED_LINES = [
    "",
    " \t ",
    "not json",
    "null",
    "17",
    '"text"',
    "{}",
    '[{"subreddit": "cats", "body": "purr", "text": "purr", "lang": "en"}]',
    '{"subreddit": "cats", "body": "purr", "text": "purr", "lang": "en"',
    '{"subreddit": "cats", "body": "purr", "text": "purr", "lang": "en"} tail',
    '{"subreddit": "cats", "body": "purr", "text": "purr", "lang": "en"}{}',
    "{'subreddit': 'cats', 'body': 'purr', 'text': 'purr', 'lang': 'en'}",
    '{"subreddit": "cats", "body": 5, "text": 5, "lang": "en"}',
    '{"subreddit": ["cats"], "body": "purr", "text": "purr", "lang": ["en"]}',
    '{"inner": {"subreddit": "cats", "body": "purr", "text": "purr", "lang": "en"}}',
    '{"id": "7", "created_utc": 1.5, "subreddit": "cats", "body": "", "text": "", "lang": "en"}',
    '{"id": 8, "user": "me", "entities": {"hashtags": 1}, "timestamp_ms": 5, "text": "nap"}',
]
MALFORMED_RESHARES = [{}, {"id": 5, "user": "me"}, {"id": "5"}, [{"id": 5}], 5]
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "posts": {
        "post_id": pa.int64(),
        "subreddit": pa.string(),
        "body": pa.string(),
        "author_id": pa.int64(),
        "created_at": TIMESTAMP_TYPE,
        "votes": pa.int64(),
    },
    "post_lines": {
        "line_id": pa.int64(),
        "dump_name": pa.string(),
        "raw_line": pa.string(),
    },
    "messages": {
        "record_id": pa.int64(),
        "receiver": pa.int32(),
        "received_at": TIMESTAMP_TYPE,
        "message_id": pa.int64(),
        "created_at": TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "user_info": pa.struct({"name": pa.string(), "followers_count": pa.int64()}),
        "lang": pa.string(),
        "text": pa.string(),
        "hashtags": pa.list_(pa.string()),
        "kind": pa.string(),
        "parent_id": pa.int64(),
        "parent_user_id": pa.int64(),
    },
    "message_lines": {
        "line_id": pa.int64(),
        "archive_name": pa.string(),
        "raw_line": pa.string(),
    },
    "message_judgements": {
        "judgement_id": pa.int64(),
        "message_id": pa.int64(),
        "subreddit": pa.string(),
    },
    "stored_index": {"word": pa.string(), "counts": pa.string()},
    "stored_totals": {"subreddit": pa.string(), "word_count": pa.int64()},
    "stored_snapshots": {"category": pa.string(), "content": pa.string()},
    "stop_words": {"word": pa.string()},
}


def write_edge_case_dataset(folder: Path, seed: int = 1) -> None:
    """Write all tables of the edge-case dataset to ``folder``."""
    chance = random.Random(seed)
    write_dataset(
        folder,
        posts=_make_posts(chance),
        post_lines=_lines(chance, ["dump b", "dump/a=1", "Dump%"], _make_post_object),
        messages=_messages(chance),
        message_lines=_lines(chance, ["first", "second"], _make_message_object),
        stored_index=_make_index(chance),
        stored_totals=[
            ("cats", 90_000),
            ("Cats", 15_001),
            ("dögs", 200_000),
            ("news.world", 15_000),
            ('say "hi"', 16_000),
            ("", 20_000),
            ("unindexed", 0),
        ],
        stored_snapshots=[
            ("tweet_count_web", '{"b": 0, "dögs": 1, "a": 7, "B": 7, "dögs": 7}'),
            ("empty", "{}"),
            ("fractional", '{"a": 1, "b": 1.5}'),
            ("cut", '{"a": 1'),
        ],
        stop_words=[(word,) for word in STOP_WORDS],
        message_judgements=_make_judgements(chance),
    )


def write_dataset(folder: Path, **tables: list[tuple]) -> None:
    """Write the given tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )


def _skewed_choice(chance: random.Random, hot_value, other_value):
    return hot_value if chance.random() < 1 / 3 else other_value


def _maybe_null(chance: random.Random, value):
    return None if chance.random() < 0.06 else value


def _random_topic(chance: random.Random) -> str:
    return _skewed_choice(chance, "cats", chance.choice(list(TOPIC_WORDS)))


def _random_text(chance: random.Random, topic: str) -> str:
    if chance.random() < 0.15:
        return chance.choice(EDGE_CASE_TEXTS)
    word_pool = TOPIC_WORDS[topic] * 3 + COMMON_WORDS + STOP_WORDS
    return " ".join(chance.choices(word_pool, k=chance.randint(1, 7))).capitalize()


def _make_posts(chance: random.Random) -> list[tuple]:
    first_day = datetime(2023, 12, 18, tzinfo=UTC)
    posts = [(0, "quiet", "the of", 1, first_day, 1)]
    for _ in range(400):
        topic = _random_topic(chance)
        created_at = first_day + timedelta(hours=6 * chance.randrange(4 * 42))
        values = (
            topic,
            _random_text(chance, topic),
            chance.randrange(8),
            created_at,
            chance.randint(-3, 5),
        )
        posts.append(
            (chance.randrange(300), *(_maybe_null(chance, value) for value in values))
        )
    return posts + posts[:20]


def _messages(chance: random.Random) -> list[tuple]:
    # A self-reply, a cycle with a child outside it, and a long chain whose root has no record.
    parent_ids = {1: 1, 2: 3, 3: 2, 4: 3} | {n: n + 1 for n in range(10, 30)} | {30: -5}
    messages = []
    for message_id in range(1, 500):
        # Coarse timestamps produce ties and gaps of exactly 10, 30 and 60 minutes.
        created_offset = chance.choice(
            [0, 1, 6, 7, 11]
        ) * 86_400 + 600 * chance.randrange(12)
        parent_id = chance.choice(
            [None, _skewed_choice(chance, 100, chance.randrange(40, 520))]
        )
        parent_id = None if message_id == 100 else parent_ids.get(message_id, parent_id)
        user_id = _skewed_choice(chance, 1, chance.randrange(2, 25))
        for _ in range(chance.choice([1, 1, 1, 1, 2, 3])):
            name = _maybe_null(chance, chance.choice(["Ann", "ann", "Émile", "Zed"]))
            user_info = {
                "name": name,
                "followers_count": _maybe_null(chance, chance.randrange(4) * 50),
            }
            hashtags = chance.choices(
                ["Nap", "nap", "É", "", None, " x"], k=chance.randrange(4)
            )
            nullable_values = (
                timestamp_at(created_offset + chance.choice([0, 0, 0, 0.5])),
                user_id,
                user_info,
                chance.choice(["en"] * 8 + ["EN", "es"]),
                _skewed_choice(
                    chance,
                    "Purr purr, nice tail",
                    _random_text(chance, _random_topic(chance)),
                ),
                hashtags,
            )
            messages.append(
                (
                    chance.randrange(10**12),
                    chance.randrange(3),
                    timestamp_at(
                        created_offset
                        + chance.choice([0, 0, 0, 600, 1_800, 90_000, -600])
                    ),
                    message_id,
                    *(_maybe_null(chance, value) for value in nullable_values),
                    (
                        "original"
                        if parent_id is None
                        else chance.choice(["reply", "reshare"])
                    ),
                    parent_id,
                    parent_id
                    and _maybe_null(
                        chance, _skewed_choice(chance, 2, chance.randrange(25))
                    ),
                )
            )
    return messages


def _make_judgements(chance: random.Random) -> list[tuple]:
    topics = [*TOPIC_WORDS, "cats", "cats", "unheard of", None]
    return [
        (
            judgement_id,
            _skewed_choice(chance, 100, chance.randrange(520)),
            chance.choice(topics),
        )
        for judgement_id in range(900)
    ]


def _make_post_object(chance: random.Random) -> dict:
    topic = _random_topic(chance)
    epoch_seconds = 1_706_500_000 + chance.randrange(10**6)
    return {
        "id": chance.randrange(100),
        "subreddit": topic,
        "body": _random_text(chance, topic),
        "created_utc": chance.choice([epoch_seconds, str(epoch_seconds), "soon"]),
        "crosspost": {"subreddit": "elsewhere", "body": "nested"},
    }


def _make_message_object(chance: random.Random) -> dict:
    target_id = _skewed_choice(chance, 5, chance.randrange(100))
    target_user_id = _maybe_null(chance, chance.randrange(9))
    if chance.random() < 0.1:
        return {
            "delete": {
                "status": {"id": chance.choice([target_id, target_id, str(target_id)])}
            }
        }
    reply = {"in_reply_to_status_id": target_id, "in_reply_to_user_id": target_user_id}
    reshared = chance.choice(
        [{"id": target_id, "user": {"id": target_user_id}}] * 5 + MALFORMED_RESHARES
    )
    return {
        **chance.choice([{}, reply]),
        **chance.choice([{}, {"retweeted_status": reshared}]),
        "id": chance.randrange(100),
        "text": _random_text(chance, _random_topic(chance)),
        "lang": chance.choice(["en", "en", "en", "en-gb"]),
        "timestamp_ms": str(1_709_510_400_000 + chance.randrange(10**9)),
        "user": {
            "id": chance.randrange(9),
            "name": _maybe_null(chance, "Zoë 🙂"),
            "followers_count": chance.choice([0, 10, 10, 500, 2.5, "7", None]),
            "lang": "fr",
        },
        "entities": {"hashtags": [{"text": "Nap"}] * chance.randrange(3)},
    }


def _lines(chance: random.Random, source_names: list[str], make_object) -> list[tuple]:
    lines = MALFORMED_LINES * 2
    for _ in range(200):
        fields = [
            (key, _maybe_null(chance, value))
            for key, value in make_object(chance).items()
        ]
        chance.shuffle(fields)
        line = json.dumps(dict(fields), ensure_ascii=chance.random() < 0.5)
        lines.append(
            chance.choice(["", "", " \t"]) + line + chance.choice(["", "", "\t "])
        )
    return [
        (line_id, chance.choice(source_names), line)
        for line_id, line in enumerate(lines + lines[-9:])
    ]


def _make_index(chance: random.Random) -> list[tuple]:
    counts: dict[str, dict[str, float]] = {}
    for topic, topic_words in TOPIC_WORDS.items():
        for word in topic_words + chance.sample(COMMON_WORDS, 2):
            counts.setdefault(word, {})[topic] = chance.choice(
                [0.25, 0.125, 1e-05, 0.0]
            )
    counts["everywhere"] = dict.fromkeys([*TOPIC_WORDS, "unindexed"], 0.5)
    counts["orphaned"] = {"no total": 1}
    edge_cases = {
        "wave": '{"cats": 0.5, "Cats": 1E-2, "cats": 0.25}',
        "broken": '{"cats": 0.5',
        "textual": '{"cats": 0.5, "Cats": "0.5"}',
        "storm": '{"cats": null}',
        "vote": "{}",
        "leash": "[0.5]",
        "void": "",
    }
    return list(
        (
            {word: json.dumps(entry) for word, entry in counts.items()} | edge_cases
        ).items()
    )
