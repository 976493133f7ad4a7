"""Generate small landing tables with a high density of edge cases.

All chat messages, names, addresses and corrupted payloads are synthetic. Values are sampled
from small pools, so ties, duplicates and exact boundary values are common.
"""

import json
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from moodwire.schemas import EMOTIONS, TABLES

FILES_PER_TABLE = 3

_CHANNELS = ["hot"] * 8 + ["Hot", "a b", "", "é", "\U0001f600", "\uffee", None]
_CHATTERS = (
    ["bot"] * 8 + ["Ann", "ann", "ÉVA", "x_1", "", None] + [f"u{n}" for n in range(12)]
)
_EMOTE_NAMES = [
    "Wave",
    "wave!",
    ":)",
    ".*",
    "\\o/",
    "7",
    "gg",
    "Été",
    "...",
    "two words",
    "",
    None,
]
_TOKENS = [
    *filter(None, _EMOTE_NAMES),
    "WAVE",
    "Wave?!",
    "GG.",
    "été",
    "love",
    "LOVE",
    "hate",
    "don't",
]
_TOKENS += ["plain", "words", "süß", "wow2wow", "日本"] * 3
_SEPARATORS = [" "] * 6 + ["\t", "\x0b", "\n", "\u00a0", "  "]
_EDGE_CASE_MESSAGES = [None, "", " ", "\u00a0\x1f", "\u200b", "love " * 150] + [
    "chant"
] * 8
_EDGE_CASE_MESSAGES += ["@bot hi"] * 6 + [
    "@ANN",
    "@éva, no",
    "@x_1!",
    "@",
    " @bot",
    "@u1 @u2",
]
_FLAGS = ("is_subscriber", "is_mod", "is_vip", "is_broadcaster")
_BASE_TIMESTAMPS = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 26, tzinfo=UTC),
    datetime(2024, 3, 28, tzinfo=UTC),
    datetime(2024, 3, 29, 20, 55, tzinfo=UTC),
    datetime(2024, 3, 31, 1, tzinfo=UTC),
]
_OFFSET_SECONDS = [*range(-180, 181, 30), -900, -600, -300, 300, 900, 2700]
_EXTRA_RESPONSE_CHOICES = [{"message": {"content": "other"}}, {"message": "other"}, 5]
_LEXICON = [
    ("love", 0.75, "happy"),
    ("hate", -1.0, "angry"),
    ("wow", 0.25, "surprised"),
    ("süß", 0.5, "happy"),
    ("gg", 0.5, "neutral"),
    ("don't", -0.5, "sad"),
    ("Plain", 1.0, "sad"),
]


class _TableGenerator(random.Random):
    def time(self) -> datetime:
        jitter = self.choice([0, 0, 0, 0, 1, -1, 999])
        return self.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(_OFFSET_SECONDS), microseconds=jitter
        )

    def content(self) -> str | None:
        if self.random() < 0.45:
            return self.choice(_EDGE_CASE_MESSAGES)
        tokens = self.choices(_TOKENS, k=self.randint(1, 4))
        return "".join(token + self.choice(_SEPARATORS) for token in tokens)

    def message(self) -> dict:
        return {
            **{flag: self.choice([True, False, False, False, None]) for flag in _FLAGS},
            "channel": self.choice(_CHANNELS),
            "chatter_name": self.choice(_CHATTERS),
            "content": self.content(),
        }

    def scores(self) -> dict:
        return {
            "sentiment": self.choice(
                [-1, -0.9, -0.5, -0.1, 0, 0.1, 0.3, 1, 1.5, -3, None]
            ),
            "emotion": self.choice(
                [*EMOTIONS, *["happy"] * 6, "Happy", "a b/é!~", "", None]
            ),
        }

    def wire_message(self) -> dict:
        timestamps = [
            "29-03-2024 20:54:59",
            "31-02-2024 10:00:00",
            "9-3-2024 1:02:03",
            "today",
            None,
        ]
        mistyped_fields = self.choice(
            [{}] * 6 + [{"content": 7}, {"is_mod": "true"}, {"is_vip": 1}]
        )
        extra_fields = self.choice(
            [{}, {"tip": 2.5}, {"tip": "5"}, {"reply": {"host": []}}, {'a"b': [1]}]
        )
        return {
            **self.message(),
            "timestamp": self.choice(timestamps),
            **mistyped_fields,
            **extra_fields,
        }

    def text(self, value: object) -> str | None:
        serialized = json.dumps(value, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.9:
            return serialized
        return self.choice(
            [
                None,
                "",
                "null",
                "42",
                serialized[:-1],
                f"{serialized} and more",
                f"[{serialized}",
            ]
        )

    def value(self, value: object) -> bytes | None:
        text = self.text(value)
        return None if text is None else text.encode()

    def status(self) -> int | None:
        return self.choice([200] * 8 + [401, 500, None])

    def redelivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 40
        return self.sample(with_duplicates, len(with_duplicates))

    def chat_event(self, event_id: int) -> dict:
        message = self.message()
        author = {"display_name": message["chatter_name"], **message}
        return {
            "event_id": event_id,
            "channel": self.choice([{"name": message["channel"]}] * 9 + [None]),
            "timestamp": self.choice([self.time()] * 9 + [None]),
            "author": self.choice([author] * 9 + [None, {}]),
            "content": message["content"],
        }

    def request(self, request_id: int) -> dict:
        transport_fields = {
            "http": self.choice(
                [{"method": "POST"}] * 7 + [{"method": "post"}, {}, "POST", None]
            ),
            "host": self.choice([{"ip": "192.0.2.1"}, {"ip": "192.0.2.2"}, "name"]),
            "@version": "1",
        }
        payload = self.text(transport_fields | self.wire_message())
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "payload": payload,
        }

    def record(self, message_id: int) -> dict:
        return {
            "message_id": message_id,
            "key": self.choice([None, b"k"]),
            "value": self.value(self.wire_message()),
            "topic": self.choice(["general", "other"]),
            "partition_no": self.choice([0, 0, 1]),
            "record_offset": self.choice([0, 2**40]) + self.randrange(80),
            "timestamp": self.time(),
        }

    def model_response(self, response_id: int, record: dict) -> dict:
        scores = self.scores() | self.choice(
            [{}] * 5 + [{"sentiment": "0.5"}, {"sentiment": "NaN"}]
        )
        choices = [
            {"message": {"content": self.text(scores)}},
            self.choice(_EXTRA_RESPONSE_CHOICES),
        ]
        usage = self.choice(
            [{"prompt_tokens": 80, "completion_tokens": 9}] * 4 + [{}, None]
        )
        latency_us = self.choice(
            [-1, 0, 999, 1000, 120_000_000, 120_000_001, 4_000_000_000]
        )
        return {
            "response_id": response_id,
            "message_id": self.choice([record["message_id"]] * 9 + [-999]),
            "received_at": record["timestamp"] + timedelta(microseconds=latency_us),
            "status": self.status(),
            "body": self.text(
                {"choices": self.choice([choices] * 9 + [[]]), "usage": usage}
            ),
        }

    def scored_record(self, record_id: int) -> dict:
        iso_time = self.time().isoformat(timespec="milliseconds").replace("+00:00", "Z")
        fields = (
            self.message()
            | self.scores()
            | {"timestamp": self.choice([iso_time] * 9 + ["soon"])}
        )
        return {
            "record_id": record_id,
            "message_id": self.choice([self.randrange(1100, 1300)] * 9 + [None]),
            "published_at": self.time(),
            "value": self.value(
                {name: value for name, value in fields.items() if value is not None}
            ),
        }

    def packed_score(self, score_id: int) -> dict:
        score = self.choice(
            ["0.5", "-1", " .25 ", "5e-1", "1.00000001", "1f", "NaN", "None", ""]
        )
        suffix = self.choice(
            [", happy", ", sad", ", angry, sad", ",happy", ",  sad", ", Happy", ""]
        )
        return {
            "score_id": score_id,
            "message_id": self.randrange(1150, 1220),
            "scored_at": self.choice(_BASE_TIMESTAMPS),
            "packed": self.choice([score + suffix] * 9 + [None]),
        }

    def provider_response(self, response_id: int) -> dict:
        provider = self.choice(
            ["lookup", "channel", "global", "third_party", "third_party"]
        )
        names = self.choices(_EMOTE_NAMES, k=self.randint(0, 4))
        entries = [
            {"id": self.choice([str(self.randrange(4000)), "", None]), "name": n}
            for n in names
        ]
        entries.insert(
            0, self.choice([{"id": "1", "name": "Wave"}] * 6 + [None, 5, {"id": "2"}])
        )
        emotes = self.choice([entries] * 8 + [[], None, "none"])
        body = {"data": emotes}
        if provider == "third_party":
            body = {"emote_set": {"emotes": emotes}}
        return {
            "response_id": response_id,
            "fetched_at": self.time(),
            "channel": self.choice(_CHANNELS[:-1]),
            "provider": provider,
            "status": self.status(),
            "body": self.text(body),
        }

    def dictionary_file(self, file_id: int) -> dict:
        names = self.choices([*_EMOTE_NAMES, 7], k=self.randint(0, 5))
        body = self.choice([self.text(names)] * 5 + ['{"names": ["Wave"]}', '["Wave"'])
        return {
            "file_id": file_id,
            "written_at": self.time(),
            "channel": "hot",
            "body": body,
        }

    def tables(self) -> dict[str, list[dict]]:
        records = [self.record(message_id) for message_id in range(-20, 400)]
        history = [
            {
                "message_id": message_id,
                "timestamp": timestamp,
                **self.message(),
                **self.scores(),
            }
            for message_id, timestamp in enumerate(self.nearly_sorted_times(1200))
        ]
        history[5]["sentiment"] = float("nan")
        emotes = [
            (self.choice(_CHANNELS[5:]), self.choice(_EMOTE_NAMES)) for _ in range(30)
        ]
        return {
            "chat_events": self.redelivered([self.chat_event(n) for n in range(200)]),
            "ingest_requests": [self.request(n) for n in range(200)],
            "chat_records": self.redelivered(records),
            "model_responses": [
                self.model_response(n, self.choice(records)) for n in range(700)
            ],
            "message_history": history,
            "enriched_records": self.redelivered(
                [self.scored_record(n) for n in range(300)]
            ),
            "packed_scores": [self.packed_score(n) for n in range(400)],
            "provider_responses": [self.provider_response(n) for n in range(250)],
            "watched_channels": [
                {"channel": c, "added_at": _BASE_TIMESTAMPS[1]}
                for c in [*_CHANNELS, "x", " HOT"]
            ],
            "emote_dictionary": [
                {
                    "channel": channel,
                    "provider": self.choice(["channel", "global"]),
                    "name": name,
                }
                for channel, name in [
                    *emotes,
                    (None, "Wave"),
                    (None, "Wave"),
                    ("hot", "Wave"),
                ]
            ],
            "dictionary_files": [self.dictionary_file(n) for n in range(40)],
            "sentiment_lexicon": [
                {"word": w, "score": s, "emotion": e} for w, s, e in _LEXICON
            ],
        }

    def nearly_sorted_times(self, count: int) -> list[datetime]:
        timestamps = [self.time() for _ in range(count)]
        delays = [0] * 12 + [150, 600, 400_000]
        return sorted(
            timestamps, key=lambda ts: ts + timedelta(seconds=self.choice(delays))
        )


def write_table(data_dir: Path, table_name: str, batches: list[list[dict]]) -> None:
    """Append one file per batch to a landing table, setting mtimes so streams read them in order."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(table_dir.iterdir()))):
        staging_path = data_dir / "draft"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])),
            staging_path,
        )
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        staging_path.rename(table_dir / f"part-{file_index}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all landing tables, each split into ``FILES_PER_TABLE`` files."""
    for name, rows in _TableGenerator(seed).tables().items():
        batch_size = -(-len(rows) // FILES_PER_TABLE)
        write_table(
            data_dir,
            name,
            [rows[i : i + batch_size] for i in range(0, len(rows), batch_size)],
        )
