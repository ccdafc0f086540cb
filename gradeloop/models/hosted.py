"""A client for hosted models that speak the widespread chat-completions protocol."""

import json
import os
import urllib.request
from collections.abc import Callable

from gradeloop.models.live import CompletionFn
from gradeloop.models.shipping import register_module_by_value

register_module_by_value(__name__)


def chat_endpoint(
    url: str, model_name: str, *, key_variable: str | None = None, timeout: float = 60
) -> Callable[[], CompletionFn]:
    """Return a `connect` function for `LiveModel` that posts each prompt to `url`.

    `key_variable` names the environment variable that holds the API key. It is read on the
    executors, so the key is never part of a task, a plan or a log.
    """

    def connect() -> CompletionFn:
        key = os.environ[key_variable] if key_variable else None

        def complete(prompt: str) -> str | None:
            body = {
                "model": model_name,
                "messages": [{"role": "user", "content": prompt}],
            }
            request = urllib.request.Request(
                url, json.dumps(body).encode(), {"Content-Type": "application/json"}
            )
            if key:
                request.add_unredirected_header("Authorization", f"Bearer {key}")
            with urllib.request.urlopen(request, timeout=timeout) as response:
                choices = json.load(response)["choices"]
            return choices[0]["message"].get("content") if choices else None

        return complete

    return connect
