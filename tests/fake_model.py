"""A fake model service for tests. Scores are derived from a checksum of the text."""

import json
from collections.abc import Callable

from moodwire.scorers import checksum_scorer


def fake_endpoint(url: str) -> Callable[[dict], dict]:
    """Return an ``HttpEndpoint`` stub that responds in the hosted model's format."""

    def handle_request(request: dict) -> dict:
        sentiment, emotion = checksum_scorer(request["messages"][-1]["content"][:100])
        content = json.dumps({"sentiment": sentiment, "emotion": emotion})
        return {"choices": [{"message": {"content": content}}]}

    return handle_request


def make_response_row(
    response_id: int, message_id: int, received_at, sentiment: float, emotion: str
) -> dict:
    """Build a ``model_responses`` row with a valid reply."""
    content = json.dumps({"sentiment": sentiment, "emotion": emotion})
    body = json.dumps({"choices": [{"message": {"content": content}}]})
    ids = {"response_id": response_id, "message_id": message_id}
    return ids | {"received_at": received_at, "status": 200, "body": body}
